"""Ingest arriving segments with Structured Streaming.

Segments (``file_id, line_no, data, landed_at``) come from any streaming source,
in any order. Micro-batches only append: each parses its segments, since every
rule of the line format is judged on a segment's own bytes, and adds them to
tables through file sinks. A sink's checkpoint and commit log keep every arrived
row exactly once over stops and restarts.

A segment that is delivered again is one more row under the same key (file_id,
line_no). Reading removes it, so results don't depend on when anything arrives,
and no streaming state grows with the data:

* :func:`current_records` and :func:`current_quarantine` hold each line once;
* :func:`file_summary` counts per file over the distinct segments;
* :func:`sorted_files` puts each file's records in sort order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineorder.functions import lines as L
from lineorder.operators.parse import parse_segments
from lineorder.operators.positions import with_positions

SEGMENT_SCHEMA = "file_id BIGINT, line_no BIGINT, data BINARY, landed_at TIMESTAMP"

RECORDS = "records"
QUARANTINE = "quarantine"
SEGMENTS = "segments"
# Columns of the tables that the sinks append to.
TABLES = {
    RECORDS: "file_id BIGINT, line_no BIGINT, number BIGINT, text STRING",
    QUARANTINE: "file_id BIGINT, line_no BIGINT, outcome STRING, data BINARY",
    SEGMENTS: "file_id BIGINT, line_no BIGINT, outcome STRING, segment_bytes BIGINT, landed_at TIMESTAMP",
}


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream Parquet drops of segments from a landing folder and its subfolders, oldest first."""
    return (spark.readStream.schema(SEGMENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
            .parquet(landing))


def start_ingest(segments: DataFrame, store: str, checkpoints: str, tables: tuple[str, ...] = tuple(TABLES),
                 available_now: bool = True) -> list[StreamingQuery]:
    """Start a sink for each of ``tables`` under ``store``; returns their queries."""
    parsed = parse_segments(segments)
    rows = {
        RECORDS: parsed.where(F.col("outcome") == L.RECORD).select("file_id", "line_no", "number", "text"),
        QUARANTINE: parsed.where(F.col("outcome").isin(*L.BAD_OUTCOMES)).select("file_id", "line_no", "outcome", "data"),
        SEGMENTS: parsed.select("file_id", "line_no", "outcome", F.col("segment_bytes").cast("long"), "landed_at"),
    }
    queries = []
    for name in tables:
        writer = rows[name].writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoints, name))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(os.path.join(store, name)))
    return queries


def _arrived(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(os.path.join(store, name))


def current_records(spark: SparkSession, store: str) -> DataFrame:
    """Every record that has arrived, once: file_id, line_no, number, text."""
    return _arrived(spark, store, RECORDS).dropDuplicates(["file_id", "line_no"])


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every bad line that has arrived, once: file_id, line_no, outcome, data."""
    return _arrived(spark, store, QUARANTINE).dropDuplicates(["file_id", "line_no"])


def file_summary(spark: SparkSession, store: str) -> DataFrame:
    """Per-file counts over the distinct segments so far, and when the last row of the file landed."""
    segments = _arrived(spark, store, SEGMENTS).groupBy("file_id", "line_no").agg(
        F.min("outcome").alias("outcome"), F.min("segment_bytes").alias("segment_bytes"), F.max("landed_at").alias("landed_at"))
    return segments.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("outcome") == L.RECORD).alias("records"),
        F.count_if(F.col("outcome").isin(*L.BAD_OUTCOMES)).alias("bad_lines"),
        F.bool_or(F.col("outcome") == L.INCOMPLETE_TAIL).alias("tail"),
        F.sum("segment_bytes").alias("bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def sorted_files(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """The records so far of the files in ``files`` (file_id), in sort order: file_id, pos, number, text.

    Positions are worked out on reading: a late record moves all that follow it, so storing them would
    mean writing a file anew for every batch that touches it.
    """
    records = current_records(spark, store).join(files, "file_id", "left_semi")
    return with_positions(records, order_by=["text", "number"], within=["file_id"], tie_break=["line_no"]) \
        .select("file_id", "pos", "number", "text")
