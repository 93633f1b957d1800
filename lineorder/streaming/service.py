"""A sort service: requests, files and segments arrive as streams, and each request is answered once.

A request sees exactly what had landed when it was submitted, whatever has arrived since. So an answer depends neither on how
the streams are cut into batches nor on when the service gets to it. The streams only append to tables; a job
then answers the requests whose time the streams have reached.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineorder.functions import lines as L
from lineorder.operators.parse import parse_segments
from lineorder.plans.requests import OK, ORDER, with_status
from lineorder.plans.sizing import attach_small, durable, partitions_for
from lineorder.sources.versions import hadoop_path, write_version
from lineorder.streaming.ingest import SEGMENT_SCHEMA

#: What arrives, as the streams have it.
ARRIVALS = {
    "requests": "request_id BIGINT, input_path STRING, output_path STRING, submitted_at TIMESTAMP",
    "files": "file_id BIGINT, path STRING, landed_at TIMESTAMP",
    "segments": SEGMENT_SCHEMA,
}
OUTPUTS = "outputs"
ANSWERS = "answers"
ANSWER = "request_id BIGINT, status STRING, exit_code INT, records BIGINT, bytes BIGINT"


def start_arrivals(streams: dict[str, DataFrame], store: str, checkpoints: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append each stream (requests, files, segments) to its table under ``store``; each row exactly once over stops."""
    queries = []
    for name, rows in streams.items():
        columns = [c.split()[0] for c in ARRIVALS[name].split(", ")]
        writer = rows.select(*columns).writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoints, name))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(os.path.join(store, name)))
    return queries


def answer_requests(spark: SparkSession, store: str, until: datetime | None = None) -> None:
    """Answer all requests submitted at or before ``until`` that have no answer yet, and write the sorted lines of the ok ones.

    ``until`` is a time up to which all files and segments have arrived; without it, all have. Outputs are written first and
    answers last, so a request whose answer is missing after a stop is served anew, and its output replaced.
    """
    arrived = {name: spark.read.schema(schema).parquet(os.path.join(store, name)) for name, schema in ARRIVALS.items()}
    due = arrived["requests"].where(F.col("submitted_at") <= until) if until else arrived["requests"]
    fs, answered_before = hadoop_path(spark, os.path.join(store, ANSWERS))
    if fs.exists(answered_before):
        due = due.join(answers(spark, store), "request_id", "left_anti")
    due = durable(due.dropDuplicates(["request_id"]))
    waiting = due.count()
    if not waiting:
        return
    files = arrived["files"].withColumnRenamed("path", "input_path")
    landed = files.join(due.select("request_id", "input_path", "submitted_at"), "input_path").where("landed_at <= submitted_at")
    inputs = durable(landed.groupBy("request_id", "submitted_at").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")))
    parsed = parse_segments(arrived["segments"]).select("file_id", "line_no", "landed_at", "outcome", "number", "text")
    seen = attach_small(parsed, inputs, ["file_id"], row_bound=waiting).where("landed_at <= submitted_at")
    size = L.canonical_byte_length(F.col("number"), F.col("text"))
    lines = seen.select("request_id", "line_no", "outcome", size.alias("size")).dropDuplicates(["request_id", "line_no"])
    totals = lines.groupBy("request_id").agg(F.bool_or(F.col("outcome").isin(*L.BAD_OUTCOMES)).alias("_bad"), F.count_if(F.col("outcome") == L.RECORD).alias("_records"), F.sum("size").alias("_bytes"))
    known = due.join(inputs.select("request_id", F.col("file_id").alias("input_file_id")), "request_id", "left").join(totals, "request_id", "left")
    written = F.when(F.col("status") == OK, F.coalesce("_bytes", F.lit(0).cast("long")))
    answered = durable(with_status(known).select("request_id", "status", "exit_code", "records", written.alias("bytes")))
    _write_outputs(seen.where(F.col("outcome") == L.RECORD), answered.where(F.col("status") == OK).select("request_id"), waiting, os.path.join(store, OUTPUTS))
    answered.write.mode("append").parquet(os.path.join(store, ANSWERS))


def _write_outputs(records: DataFrame, ok: DataFrame, waiting: int, target: str) -> None:
    order = ["request_id", *ORDER, "line_no"]
    lines = attach_small(records, ok, ["request_id"], "left_semi", row_bound=waiting).select(*order)
    ranged = lines.repartitionByRange(partitions_for(lines), *order).dropDuplicates(order).sortWithinPartitions(*order)
    write_version(ranged.select("request_id", L.canonical_line(F.col("number"), F.col("text")).alias("value")), ok, target, ["request_id"], "text", lineSep=L.CRLF)


def answers(spark: SparkSession, store: str) -> DataFrame:
    """The answers so far: request_id, status, exit_code, and the records and bytes of the output (null unless ok)."""
    return spark.read.schema(ANSWER).parquet(os.path.join(store, ANSWERS))
