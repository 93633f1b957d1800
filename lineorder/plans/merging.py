"""Stored sort outputs that late records are merged into.

An output is stored in slices of bounded size, and a small table keeps the first record and the size of each. A
late record goes to the slice that its place falls in. Only such slices are read and written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators.parse import records_of
from lineorder.operators.positions import with_positions
from lineorder.plans import requests as Q
from lineorder.plans.jobs import read_written_lines
from lineorder.plans.sizing import attach_small, durable, partitions_for, scratch_folder
from lineorder.sources.tables import Tables
from lineorder.sources.versions import write_version

SLICE_RECORDS = 1 << 20
SLICE = ["request_id", "slice"]


def not_above(ascending: Column, value: Column) -> Column:
    """How many values of an ascending array are not above ``value``, by binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(31))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when((step <= F.size(ascending) - at) & (F.get(ascending, at + step - 1) <= value), at + step).otherwise(at))


def _write_slices(rows: DataFrame, settled: DataFrame, store: str, order: list[str]) -> None:
    ranged = rows.repartitionByRange(partitions_for(rows), *SLICE, *order).sortWithinPartitions(*SLICE, *order)
    write_version(ranged.select(*SLICE, L.canonical_line(F.col("number"), F.col("text")).alias("value")), settled, store, SLICE, "text", lineSep=L.CRLF)


def request_arrivals(t: Tables, requests: DataFrame) -> DataFrame:
    """The records of each request's input (request_id, line_no, number, text), with ``late``: landed after the request was submitted.

    A record that was delivered repeatedly counts once, from its earliest arrival.
    """
    files = requests.select("request_id", F.col("input_file_id").alias("file_id"), "submitted_at")
    rows = attach_small(records_of(t.parsed).select("file_id", "line_no", "landed_at", "number", "text"), files, ["file_id"], row_bound=t.request_count)
    once = rows.groupBy("request_id", "line_no", "submitted_at", "number", "text").agg(F.min("landed_at").alias("landed_at"))
    return once.select("request_id", "line_no", "number", "text", (F.col("landed_at") > F.col("submitted_at")).alias("late"))


def store_first_outputs(arrivals: DataFrame, requests: DataFrame, store: str, slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Store the sorted records that were there in time, in slices; returns request_id, slice, first (its first record) and records."""
    ranked = with_positions(arrivals.where("not late"), order_by=Q.ORDER, within=["request_id"], tie_break=["line_no"])
    sliced = ranked.withColumn("slice", F.floor((F.col("pos") - 1) / slice_records))
    slices = durable(sliced.groupBy(*SLICE).agg(F.min(F.struct("text", "number")).alias("first"), F.count("*").alias("records")))
    every = requests.select("request_id", F.lit(0).cast("long").alias("slice")).union(slices.select(*SLICE)).distinct()
    _write_slices(sliced, every, store, ["pos"])
    return slices


def merge_late(arrivals: DataFrame, slices: DataFrame, store: str) -> DataFrame:
    """Merge the late records into the stored outputs; returns each with its place: request_id, pos, number, text.

    Among equal records, late ones come last. Slices without late records are neither read nor written.
    """
    spark = arrivals.sparkSession
    bounds = slices.groupBy("request_id").agg(F.sort_array(F.collect_list("first")).alias("firsts"))  # one record for each slice
    late = arrivals.where("late").join(bounds, "request_id", "left")
    place = F.greatest(F.coalesce(not_above(F.col("firsts"), F.struct("text", "number")), F.lit(0)) - 1, F.lit(0)).cast("long")
    late = durable(late.select("request_id", place.alias("slice"), "number", "text", F.lit(True).alias("late"), "line_no"))
    touched = late.select(*SLICE).distinct()
    stored = read_written_lines(spark, store, "request_id BIGINT, slice BIGINT").join(touched, SLICE, "left_semi")
    together = late.unionByName(stored.select(*SLICE, "number", "text", F.lit(False).alias("late"), F.lit(0).cast("long").alias("line_no")))
    merged = with_positions(together, order_by=[*Q.ORDER, "late"], within=SLICE, tie_break=["line_no"])
    _write_slices(merged, touched, store, ["pos"])
    sizes = slices.select(*SLICE, "records").union(late.groupBy(*SLICE).agg(F.count("*").alias("records"))).groupBy(*SLICE).agg(F.sum("records").alias("records"))
    earlier = Window.partitionBy("request_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(*SLICE, F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("begin"))
    return merged.where("late").join(begins, SLICE).select("request_id", (F.col("begin") + F.col("pos")).alias("pos"), "number", "text")


def merge_late_segments(spark: SparkSession, folder: str, store: str | None = None, slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Store each output path's last sort result as of its request, then merge in the records that landed later.

    Returns the late records with their place in the updated output. Without ``store``, outputs are removed at the end.
    """
    if store is None:
        with scratch_folder(spark) as scratch:
            return durable(merge_late_segments(spark, folder, scratch, slice_records))
    t = Tables(spark, folder)
    winners = durable(Q.last_writers(Q.ok_requests(t)))
    arrivals = request_arrivals(t, winners)
    slices = store_first_outputs(arrivals, winners, store, slice_records)
    return merge_late(arrivals, slices, store)
