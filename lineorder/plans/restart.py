"""A sort of all unsorted records that keeps its finished slices when it is stopped.

The first step stores bounds that cut the sort order into slices. As every later run cuts at the same bounds, a
slice that one run has finished fits those of another. Each task sorts one slice and puts its file in place
when it is complete, and a restarted job shuffles only the records of slices that have no file yet.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators.parse import parse_segments
from lineorder.operators.positions import with_positions
from lineorder.plans.common import UNSORTED, record_rows
from lineorder.plans.sizing import attach_small, durable, partitions_for, scratch_folder
from lineorder.sources.plainfiles import finished_parts, write_parts
from lineorder.sources.tables import Tables
from lineorder.sources.versions import hadoop_path, is_committed

BOUNDS = "bounds"
SLICES = "slices"
#: What orders records and tells any two of them apart, so that a hot text is cut too.
KEY = ["text", "number", "file_id", "line_no"]
#: Records drawn for each slice: slices then differ in size by about a tenth.
DRAWN_PER_SLICE = 100
SLICE_NAME = "part-%07d"


def choose_bounds(records: DataFrame, slices: int, rows: int) -> DataFrame:
    """First keys of all slices but the first, for slices of nearly equal size. ``rows`` bounds the number of records."""
    drawn = records.select(*KEY).sample(min(1.0, DRAWN_PER_SLICE * slices / max(1, rows)))
    ranked = with_positions(drawn, order_by=KEY, total_col="drawn")
    slice_of = [F.floor((F.col("pos") - back) * slices / F.col("drawn")) for back in (1, 2)]
    return ranked.where((F.col("pos") > 1) & (slice_of[0] > slice_of[1])).select(*KEY)


def _in_slices(records: DataFrame, bounds: list[tuple], wanted: list[int]) -> DataFrame:
    """The records of the ``wanted`` slices, with ``slice``."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in KEY), strict=True)
            numbers = pa.array([bisect_right(bounds, key) for key in keys], pa.int32())
            yield batch.append_column("slice", numbers).filter(pa.compute.is_in(numbers, pa.array(wanted, pa.int32())))

    return records.select(*KEY).mapInArrow(route, "text string, number long, file_id long, line_no long, slice int")


def restartable_sort(spark: SparkSession, folder: str, work: str, output: str, slices: int | None = None, at_most: int | None = None) -> bool:
    """Sort all unsorted records into ``output``, going on from what an earlier run with the same ``work`` folder finished.

    ``output`` appears whole or not at all: CR LF part files, whose name order is the sort order. ``at_most`` limits
    the slices that this run sorts, for example to fit a nightly window. Returns whether the output is there. ``slices`` is
    chosen by input size unless given, and stays as the first run had it.
    """
    if is_committed(spark, output):
        return True
    t = Tables(spark, folder)
    records = record_rows(t, UNSORTED)
    stored, parts = os.path.join(work, BOUNDS), os.path.join(work, SLICES)
    if not is_committed(spark, stored):
        choose_bounds(records, slices or partitions_for(records), t.raw_lines.count()).write.mode("overwrite").parquet(stored)
    bounds = sorted(tuple(r) for r in spark.read.parquet(stored).select(*KEY).collect())  # one key for each slice
    finished = finished_parts(parts)
    open_slices = [n for n in range(len(bounds) + 1) if SLICE_NAME % n not in finished]
    chosen = open_slices[:at_most]
    if chosen:
        placed = _in_slices(records, bounds, chosen).repartitionById(len(bounds) + 1, "slice")
        ordered = placed.dropDuplicates(["slice", *KEY]).sortWithinPartitions("slice", *KEY)
        line = F.concat(L.canonical_line(F.col("number"), F.col("text")), F.lit(L.CRLF)).cast("binary")
        write_parts(ordered.select(F.format_string(SLICE_NAME, "slice").alias("path"), line.alias("data")), parts)
    if len(chosen) < len(open_slices):
        return False
    _publish(spark, parts, output)
    return True


def _publish(spark: SparkSession, parts: str, output: str) -> None:
    """Mark the finished slices as complete and give their folder its final name."""
    fs, source = hadoop_path(spark, parts)
    _, target = hadoop_path(spark, output)
    if fs.exists(target):
        raise FileExistsError(f"{output} exists without a finished sort in it")
    fs.create(hadoop_path(spark, os.path.join(parts, "_SUCCESS"))[1], True).close()
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not publish {parts} as {output}")


def read_sorted_output(spark: SparkSession, output: str) -> DataFrame:
    """The records of a sorted output, numbered in the order of its files: pos, number, text.

    Lines are counted per file split, so nothing but these counts is shuffled.
    """
    split = ["part", "block_start"]
    lines = parse_segments(spark.read.option("lineSep", L.CRLF).text(output).select(
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(F.col("value").cast("binary"), F.lit(bytearray(L.CRLF.encode()))).alias("data"),
        F.lit(0).alias("line_no"),
    ))
    counts = durable(lines.groupBy(*split).agg(F.count("*").alias("rows"), F.min("row").alias("first")))
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    begins = counts.select(*split, "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    placed = attach_small(lines, begins, split, row_bound=counts.count())
    return placed.select((F.col("before") + F.col("row") - F.col("first") + 1).alias("pos"), "number", "text")


def restart_sort_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all unsorted records in two runs, where the second goes on from the first one's slices; returns pos, number, text."""
    with scratch_folder(spark) as scratch:
        work, output = os.path.join(scratch, "work"), os.path.join(scratch, "output")
        if not restartable_sort(spark, folder, work, output, at_most=2):
            restartable_sort(spark, folder, work, output)
        return durable(read_sorted_output(spark, output))
