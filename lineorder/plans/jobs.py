"""Jobs that write files: sort-request outputs, their verification, generated files.

Outputs live in a store folder as versioned file tables (``sources/versions``):

* ``<store>/requests``, by request_id: each ok request's own sorted output,
  kept so it can be verified;
* ``<store>/outputs``, by output_path: what each output path holds once all
  requests have run (the last submitted ok request wins).

Writing a key again replaces all of its lines, also when nothing is left of
them. A failed request leaves its output path as it was.
Rows are range-partitioned on (key, text, number) and sorted inside each task,
so within a partition folder the part files in name order are the sorted lines.
Sorted input files and sorted runs are single files, each written by one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators.parse import parse_segments
from lineorder.plans import requests as Q
from lineorder.plans.generation import GENERATOR_SEED, request_plan
from lineorder.operators.generate import generate_records
from lineorder.plans.sizing import durable, partitions_for, scratch_folder
from lineorder.sources.tables import Tables
from lineorder.sources.textfiles import line_order_checks, restore_line_ends, scan_columns
from lineorder.sources.versions import read_current, write_version

REQUEST_OUTPUTS = "requests"
PATH_OUTPUTS = "outputs"
GENERATED = "generated"


def _write_sorted_lines(df: DataFrame, settled: DataFrame, key: str | list[str], target: str,
                        tie_break: tuple[str, ...] = ("line_no",), drop_copies: bool = True, one_file: bool = False) -> None:
    """Write (keys, number, text, tie-break columns) as CR LF lines, one folder per key value, in sort order.

    The new lines replace those of every key in ``settled``.
    Rows equal in the keys, text, number and ``tie_break`` are copies. They fall
    in one range partition, so ``drop_copies`` removes them there, with no
    exchange of their own. ``one_file`` has one task write all lines of a key, as a single file.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [*keys, "text", "number", *tie_break]
    n = partitions_for(df)
    ranged = df.repartition(n, *keys) if one_file else df.repartitionByRange(n, *order)
    if drop_copies:
        ranged = ranged.dropDuplicates(order)
    ordered = ranged.sortWithinPartitions(*order)
    out = ordered.select(*keys, L.canonical_line(F.col("number"), F.col("text")).alias("value"))
    write_version(out, settled, target, keys, "text", lineSep=L.CRLF)


def write_sort_outputs(spark: SparkSession, folder: str, store: str, ok: DataFrame | None = None) -> DataFrame:
    """Run every ok sort request and publish the last writer of each output path.

    ``ok`` may pass the ok requests if they are known. Returns one row per output path:
    output_path, request_id, requests, records.
    """
    t = Tables(spark, folder)
    ok = durable(Q.ok_requests(t)) if ok is None else ok
    # Copies of an input line are removed inside each write's range exchange.
    recs = Q.request_records(t, ok)
    _write_sorted_lines(recs.select("request_id", "line_no", "number", "text"),
                        t.sort_requests.select("request_id"), "request_id", os.path.join(store, REQUEST_OUTPUTS))
    winners = Q.last_writers(ok).select("output_path", "request_id", "requests", "records")
    published = recs.join(winners.select("request_id", "output_path"), "request_id")
    _write_sorted_lines(published.select("output_path", "line_no", "number", "text"),
                        winners.select("output_path"), "output_path", os.path.join(store, PATH_OUTPUTS))
    return winners


def read_written_lines(spark: SparkSession, root: str, keys: str) -> DataFrame:
    """Current lines of a written table with their location and parse.

    ``keys`` lists the partition columns with their types. A file cut before
    its last CR LF ends in an ``incomplete_tail``.
    """
    raw = read_current(spark, root, "value STRING", keys, "text", at_scan=scan_columns(), lineSep=L.CRLF)
    lines = restore_line_ends(raw, len(raw.inputFiles()))
    return parse_segments(lines.withColumn("line_no", F.lit(0).cast("long")))


def verify_outputs(spark: SparkSession, folder: str, store: str, ok: DataFrame | None = None) -> DataFrame:
    """Per ok request: records in and out, bad output lines, inversions and multiset equality."""
    t = Tables(spark, folder)
    requests = durable(Q.ok_requests(t)) if ok is None else ok
    ok = requests.select("request_id", F.col("records").alias("records_in"))
    written = read_written_lines(spark, os.path.join(store, REQUEST_OUTPUTS), "request_id BIGINT")
    good = written.where(F.col("outcome") == L.RECORD)
    bad = written.where(F.col("outcome") != L.RECORD).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("bad_out"))
    order = line_order_checks(good.select("request_id", "file_path", "block_start", "row_in_block",
                                          "number", "text"), group="request_id")
    expected = Q.request_records(t, requests).dropDuplicates(["request_id", "line_no"]) \
        .groupBy("request_id", "number", "text").agg(F.count(F.lit(1)).alias("_in"))
    actual = good.groupBy("request_id", "number", "text").agg(F.count(F.lit(1)).alias("_out"))
    differ = (expected.join(actual, ["request_id", "number", "text"], "full_outer")
              .where(F.coalesce("_in", F.lit(0)) != F.coalesce("_out", F.lit(0)))
              .select("request_id").distinct().withColumn("_differs", F.lit(True)))
    zero = F.lit(0).cast("long")
    return (ok.join(order, "request_id", "left").join(bad, "request_id", "left").join(differ, "request_id", "left")
            .select("request_id", "records_in",
                    F.coalesce("records", zero).alias("records_out"),
                    F.coalesce("bad_out", zero).alias("bad_out"),
                    F.coalesce("inversions", zero).alias("inversions"),
                    (~F.coalesce("_differs", F.lit(False))).alias("same_records")))


def verify_sort_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sort requests into a fresh store under the checkpoint folder and verify what was written."""
    ok = durable(Q.ok_requests(Tables(spark, folder)))
    with scratch_folder(spark) as store:
        write_sort_outputs(spark, folder, store, ok)
        return durable(verify_outputs(spark, folder, store, ok))


def write_generated_files(spark: SparkSession, folder: str, store: str, seed: int = GENERATOR_SEED) -> DataFrame:
    """Generate every valid request's file into the table ``<store>/generated``, by output_path.

    Returns the generator's report per request: records, bytes, duplicate_hits.
    """
    t = Tables(spark, folder)
    plan = request_plan(t)
    rows = durable(generate_records(spark, plan, seed))
    # The last request for a path wins, as each run replaces the file.
    paths = plan.groupBy("output_path").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    out = rows.join(paths, "request_id")
    n = partitions_for(out)
    ordered = (out.repartitionByRange(n, "output_path", "request_id", "seq")
               .sortWithinPartitions("output_path", "request_id", "seq"))
    write_version(ordered.select("output_path", L.canonical_line(F.col("number"), F.col("text")).alias("value")),
                  paths.select("output_path"), os.path.join(store, GENERATED), ["output_path"], "text",
                  lineSep=L.CRLF)
    return rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("records"),
                                          F.sum("record_bytes").cast("long").alias("bytes"),
                                          F.count_if("from_pool").alias("duplicate_hits"))


RECORDS_TABLE = "records"
RECORDS_COLUMNS = "line_no BIGINT, path STRING, role STRING, number BIGINT, text STRING"
QUARANTINE_TABLE = "quarantine"
QUARANTINE_COLUMNS = "line_no BIGINT, outcome STRING, data BINARY"


def load_line_files(spark: SparkSession, folder: str, warehouse: str, file_ids: list[int] | None = None) -> None:
    """Load files into the tables ``<warehouse>/records`` and ``<warehouse>/quarantine``, by file.

    Loading a file again replaces all of its rows in both tables, so a
    corrected file leaves nothing in quarantine, and a run restarted after a
    stop leaves each file's rows exactly once. ``file_ids`` limits the load to
    some files. Read the tables with :func:`read_loaded_records` and
    :func:`read_quarantine`.
    Segments are range-partitioned on (file_id, line_no): copies meet in one
    task, and a file holding a third of all lines is spread over many tasks.
    """
    from lineorder.plans.records import ingest_line_files

    t = Tables(spark, folder)
    recs = ingest_line_files(spark, folder)
    bad = t.parsed.where(F.col("outcome").isin(*L.BAD_OUTCOMES)).select("file_id", "line_no", "outcome", "data")
    if file_ids is None:
        loaded = t.line_files.select("file_id").union(t.raw_lines.select("file_id"))
    else:
        loaded = spark.createDataFrame([(i,) for i in file_ids], "file_id BIGINT")
        recs = recs.where(F.col("file_id").isin(file_ids))
        bad = bad.where(F.col("file_id").isin(file_ids))
    for frame, name in ((recs, RECORDS_TABLE), (bad.dropDuplicates(["file_id", "line_no"]), QUARANTINE_TABLE)):
        n = partitions_for(frame)
        write_version(frame.repartitionByRange(n, "file_id", "line_no"), loaded, os.path.join(warehouse, name),
                      ["file_id"], "parquet")


def read_loaded_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """The records of every loaded file: file_id, line_no, path, role, number, text."""
    return read_current(spark, os.path.join(warehouse, RECORDS_TABLE), RECORDS_COLUMNS, "file_id BIGINT", "parquet")


def read_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """The bad lines of every loaded file: file_id, line_no, outcome and the raw bytes."""
    return read_current(spark, os.path.join(warehouse, QUARANTINE_TABLE), QUARANTINE_COLUMNS, "file_id BIGINT",
                        "parquet")


def export_sorted(spark: SparkSession, folder: str, dst: str, single_file: bool = False, quarantine: str | None = None) -> None:
    """Write all unsorted records, in sort order, as canonical CR LF lines under ``dst``.

    Part files in name order are the sorted lines (one file with
    ``single_file``). A null field or a CR in a text fails the job, and
    ``dst`` may not be a folder the records are read from.
    The bad lines of the same files go to the Parquet folder ``quarantine``,
    if given, as file_id, line_no, outcome and their bytes.
    """
    from lineorder.plans.common import UNSORTED, keep_role, record_rows
    from lineorder.sources.textfiles import sort_records, write_records

    t = Tables(spark, folder)
    if quarantine:
        bad = keep_role(t.parsed.where(F.col("outcome").isin(*L.BAD_OUTCOMES)), t, UNSORTED)
        bad.select("file_id", "line_no", "outcome", "data").dropDuplicates(["file_id", "line_no"]).write.mode("overwrite").parquet(quarantine)
    recs = record_rows(t, UNSORTED)
    keys = ["file_id", "line_no"]
    ordered = sort_records(recs.dropDuplicates(keys), tie_break=tuple(keys))
    write_records(ordered.select("number", "text"), dst, single_file)


def parts_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per part file of a sorted CR LF output under ``path``, to audit it without a re-sort.

    Per part: its index, lines, bytes, bad lines, the first and last record
    with their place in the file, and the ties and inversions between
    neighbouring records inside the part. ``ordered`` holds when the part
    has no bad line and no inversion, and its first record is not before the
    last record of the part before it. The files are read twice (counts, and
    neighbour checks per split); the part-to-part check runs on the manifest
    itself, one row per part.
    """
    from lineorder.sources.textfiles import read_lines

    lines = parse_segments(read_lines(spark, path).withColumn("line_no", F.lit(0).cast("long")))
    record = F.col("outcome") == L.RECORD
    at = F.when(record, F.struct("block_start", "row_in_block"))
    parts = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("data")).cast("long").alias("bytes"),
        F.count_if(~record).alias("bad_lines"),
        F.min_by(F.struct("number", "text"), at).alias("_first"),
        F.max_by(F.struct("number", "text"), at).alias("_last"))
    checks = line_order_checks(
        lines.where(record).select(F.col("file_path").alias("part_file"), "file_path", "block_start",
                                   "row_in_block", "number", "text"), group="part_file")
    index = F.regexp_extract(F.element_at(F.split("file_path", "/"), -1), r"part-(\d+)", 1).try_cast("long")
    zero = F.lit(0).cast("long")
    joined = (parts.join(checks.withColumnRenamed("part_file", "file_path").drop("records"), "file_path", "left")
              .withColumn("part", index)
              .withColumn("ties", F.coalesce("ties", zero)).withColumn("inversions", F.coalesce("inversions", zero)))
    # The previous part's last record; the window holds one row per part file.
    before = F.lag(F.struct(F.col("_last.text"), F.col("_last.number"))).over(
        Window.orderBy("part", "file_path"))
    first = F.struct(F.col("_first.text"), F.col("_first.number"))
    starts_after = F.coalesce(F.col("_before") <= first, F.lit(True))
    return (joined.withColumn("_before", before)
            .select("part", "file_path", "lines", "bytes", "bad_lines",
                    F.col("_first.number").alias("first_number"), F.col("_first.text").alias("first_text"),
                    F.col("_last.number").alias("last_number"), F.col("_last.text").alias("last_text"),
                    "ties", "inversions",
                    ((F.col("bad_lines") == 0) & (F.col("inversions") == 0) & starts_after).alias("ordered")))


def export_parts_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sorted records into a fresh folder under the checkpoint folder and list its parts."""
    with scratch_folder(spark) as dst:
        export_sorted(spark, folder, dst)
        return durable(parts_manifest(spark, dst))


def write_byte_shards(spark: SparkSession, folder: str, dst: str, shard_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Write the sorted output as consecutive shards of about ``shard_bytes``: ``dst/shard=<n>/``.

    A line goes to shard floor(start_offset / shard_bytes) + 1. The range
    exchange on the shard number keeps every shard in one task, so each
    shard folder holds one file. Shard numbers have ten digits in folder
    names, so names sort in shard order. Returns
    the per-shard report (rows, bytes, first and last position).
    """
    from lineorder.plans.sorting import sorted_lines

    lines = sorted_lines(Tables(spark, folder)).withColumn(
        "shard", (F.floor(F.col("start_offset") / shard_bytes) + 1).cast("long"))
    lines = durable(lines)
    n_shards = int(lines.agg(F.coalesce(F.max("shard"), F.lit(1))).first()[0])
    (lines.repartitionByRange(max(1, n_shards), "shard").sortWithinPartitions("shard", "pos")
     .select(F.format_string("%010d", "shard").alias("shard"),
             L.canonical_line(F.col("number"), F.col("text")).alias("value"))
     .write.mode("overwrite").option("lineSep", L.CRLF).partitionBy("shard").text(dst))
    return lines.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum("byte_length").alias("bytes"),
                                      F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))


def write_sorted_files(spark: SparkSession, folder: str, dst: str) -> DataFrame:
    """Sort each unsorted file without bad lines into the table ``dst``; returns the files that failed.

    A file that has turned bad since an earlier run loses its old output.
    """
    from lineorder.operators.parse import files_with_bad_lines
    from lineorder.plans.common import UNSORTED, record_rows
    from lineorder.plans.sizing import attach_small
    from lineorder.plans.sorting import sort_failures

    t = Tables(spark, folder)
    bad = files_with_bad_lines(t.parsed).select("file_id")
    recs = attach_small(record_rows(t, UNSORTED), bad, ["file_id"], "left_anti", row_bound=t.file_count)
    _write_sorted_lines(recs.select("file_id", "line_no", "number", "text"), t.line_files.select("file_id"),
                        "file_id", dst, one_file=True)
    return sort_failures(spark, folder)


def write_sorted_runs(spark: SparkSession, folder: str, dst: str) -> None:
    """Store each byte-sized run of each valid sort request in the table ``dst``, by request_id and run."""
    t = Tables(spark, folder)
    runs = Q.request_runs(t)
    # The runs hold each record once already.
    _write_sorted_lines(runs.select("request_id", "run", "line_no", "number", "text"),
                        t.sort_requests.select("request_id"), ["request_id", "run"], dst, drop_copies=False, one_file=True)


def write_merged_batches(spark: SparkSession, folder: str, dst: str) -> None:
    """Merge the sorted runs of each batch into one ordered output in the table ``dst``, by batch_id."""
    from lineorder.plans.common import SORTED, record_rows
    from lineorder.plans.sizing import attach_small

    t = Tables(spark, folder)
    batches = t.line_files.where((F.col("role") == SORTED) & F.col("batch_id").isNotNull()) \
        .select("file_id", "batch_id")
    recs = attach_small(record_rows(t), batches, ["file_id"], row_bound=t.file_count)
    # Files of one batch share line numbers, so a line is told apart by (file_id, line_no).
    _write_sorted_lines(recs.select("batch_id", "file_id", "line_no", "number", "text"), batches.select("batch_id"),
                        "batch_id", dst, tie_break=("file_id", "line_no"))
