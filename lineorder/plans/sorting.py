"""Named queries that order records: global sort, per-file sorts, merges and order checks.

The sort order is text by its bytes, then number. Spark's default string
collation compares UTF-8 bytes, and folded text is ASCII, so ``orderBy("text",
"number")`` is exactly that order. Copies of a segment (file_id, line_no) are
removed inside the range exchange of the sort itself, and those two columns
also break ties so that a single hot record is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators.locate import locate
from lineorder.operators.parse import files_with_bad_lines
from lineorder.operators.positions import with_positions
from lineorder.operators.sequence import in_line_order
from lineorder.plans.common import SORTED, UNSORTED, keep_role, record_rows
from lineorder.plans.sizing import attach_small, durable
from lineorder.sources.tables import Tables

ORDER = ["text", "number"]
COPY_KEY = ["file_id", "line_no"]
FIRST_K = 1000
SHARDS = 100
SHARD_BYTES = 64 * 1024 * 1024
APPROX_SAMPLE_ROWS = 200_000
APPROX_SEED = 7


def sorted_records(t: Tables, role: str | None = UNSORTED, **kwargs) -> DataFrame:
    """Records of files with ``role`` in sort order, copies removed, with ``pos``."""
    return with_positions(record_rows(t, role), order_by=ORDER, distinct_on=COPY_KEY, **kwargs)


def sort_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the unsorted files as one ordered dataset, numbered from 1."""
    return sorted_records(Tables(spark, folder)).select("pos", "number", "text")


def sorted_lines(t: Tables) -> DataFrame:
    """Sorted unsorted-file records with pos, byte_length and start_offset of their canonical line."""
    recs = record_rows(t, UNSORTED).withColumn(
        "byte_length", L.canonical_byte_length(F.col("number"), F.col("text")))
    return with_positions(recs, order_by=ORDER, distinct_on=COPY_KEY, running={"start_offset": "byte_length"})


def export_sorted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The globally sorted records as canonical lines with byte sizes and start offsets."""
    return sorted_lines(Tables(spark, folder)).select(
        "pos", L.canonical_line(F.col("number"), F.col("text")).alias("line"), "byte_length", "start_offset")


def locate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each pool text's lines stand in the globally sorted file, or would stand if there are none."""
    t = Tables(spark, folder)
    size = L.canonical_byte_length(F.col("number"), F.col("text"))
    found = locate(record_rows(t, UNSORTED), t.text_pool, COPY_KEY, size)
    return t.text_pool.select("pool_id", "text").join(found, "text", "left").select("pool_id", "text", "records", "first_pos", "start_offset", "bytes")


def first_k_records(spark: SparkSession, folder: str, k: int = FIRST_K) -> DataFrame:
    """The first k records of the global order, without sorting or shuffling the whole input.

    Each task keeps its k' smallest rows and one task merges them (Spark's
    top-k); copies of a segment are then removed inside those k' rows. If
    copies left fewer than k records, k' doubles and the top-k runs again, so
    the result is exact however many copies there are.
    """
    t = Tables(spark, folder)
    rows = record_rows(t, UNSORTED)
    keys = [*ORDER, *COPY_KEY]
    wanted = 2 * k
    while True:
        # At most ``wanted`` rows: stored once, then counted and reused without another scan.
        top = durable(rows.orderBy(*keys).limit(wanted))
        kept = top.dropDuplicates(COPY_KEY)
        counts = top.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct(*[F.col(c) for c in COPY_KEY]).alias("records")).first()
        if counts["records"] >= k or counts["rows"] < wanted:
            break
        wanted *= 2
    first = kept.orderBy(*keys).limit(k)
    pos = F.row_number().over(Window.orderBy(*keys)).cast("long")
    return first.select(pos.alias("pos"), "number", "text")


def min_record(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest record of the unsorted files; no row when there is none."""
    t = Tables(spark, folder)
    smallest = record_rows(t, UNSORTED).agg(F.min(L.record_key()).alias("m"))
    return smallest.where(F.col("m").isNotNull()).select(F.col("m.number").alias("number"),
                                                         F.col("m.text").alias("text"))


def min_record_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest record of every file that has records."""
    t = Tables(spark, folder)
    return (record_rows(t).groupBy("file_id").agg(F.min(L.record_key()).alias("m"))
            .select("file_id", F.col("m.number").alias("number"), F.col("m.text").alias("text")))


def range_boundaries(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """First and last record of each of ``shards`` equal-count slices of the global order."""
    t = Tables(spark, folder)
    ranked = sorted_records(t, total_col="_n")
    shard = ((F.col("pos") * shards + F.col("_n") - 1) / F.col("_n")).cast("long")
    first = F.min_by(F.struct("number", "text"), "pos")
    last = F.max_by(F.struct("number", "text"), "pos")
    return (ranked.withColumn("shard", shard.cast("int"))
            .groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), first.alias("f"), last.alias("l"))
            .select("shard", "rows", F.col("f.number").alias("first_number"), F.col("f.text").alias("first_text"),
                    F.col("l.number").alias("last_number"), F.col("l.text").alias("last_text")))


def sorted_shards_by_bytes(spark: SparkSession, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Consecutive shards of about ``shard_bytes`` of the sorted output file."""
    lines = sorted_lines(Tables(spark, folder))
    shard = (F.floor(F.col("start_offset") / shard_bytes) + 1).cast("long")
    return (lines.withColumn("shard", shard).groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("byte_length").cast("long").alias("bytes"),
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
        F.min_by("text", "pos").alias("first_text"), F.max_by("text", "pos").alias("last_text")))


def approx_range_boundaries(spark: SparkSession, folder: str, shards: int = SHARDS,
                            sample_rows: int = APPROX_SAMPLE_ROWS, seed: int = APPROX_SEED) -> DataFrame:
    """Estimated upper records of ``shards`` equal-count slices, from a key-hashed sample.

    Each record is kept with probability about ``sample_rows / n`` by a hash of
    its (file_id, line_no), so copies of a segment are kept or dropped
    together and only the sample needs copy removal; no exchange touches the
    full data. The s-th bound is the sample record at the rank nearest to s * m / shards
    of the m sampled records, and at least 1; the last bound is the exact maximum.
    """
    from lineorder.plans.common import uniform01

    t = Tables(spark, folder)
    rows = record_rows(t, UNSORTED)
    n = rows.agg(F.count(F.lit(1)).alias("n"))
    fraction = F.least(F.lit(1.0), F.lit(float(sample_rows)) / n.scalar())
    sample = rows.where(uniform01(seed, "file_id", "line_no") < fraction)
    ranked = with_positions(sample, order_by=ORDER, distinct_on=COPY_KEY, total_col="_m")
    # A record answers for the shards whose rank is nearest to its own: several in a small sample, none for most.
    per_half = F.lit(float(shards)) / (2 * F.col("_m"))
    lowest = F.when(F.col("pos") == 1, 1).otherwise(F.ceil((2 * F.col("pos") - 1) * per_half)).cast("int")
    highest = F.least(F.lit(shards), F.ceil((2 * F.col("pos") + 1) * per_half)).cast("int") - 1
    picks = (ranked.select("number", "text", lowest.alias("_lowest"), highest.alias("_highest")).where("_lowest <= _highest")
             .select(F.explode(F.sequence("_lowest", "_highest")).alias("shard"), F.col("number").alias("upper_number"), F.col("text").alias("upper_text")))
    top = rows.agg(F.max(L.record_key()).alias("m")).where(F.col("m").isNotNull()).select(
        F.lit(shards).alias("shard"), F.col("m.number").alias("upper_number"), F.col("m.text").alias("upper_text"))
    return picks.unionByName(top)


def sort_each_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each unsorted file without bad lines sorted on its own, numbered from 1 per file."""
    t = Tables(spark, folder)
    bad = files_with_bad_lines(t.parsed).select("file_id")
    recs = attach_small(record_rows(t, UNSORTED), bad, ["file_id"], "left_anti", row_bound=t.file_count)
    return with_positions(recs, order_by=ORDER, within=["file_id"], distinct_on=["line_no"],
                          group_bound=t.file_count).select("file_id", "pos", "number", "text")


def sort_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Unsorted files the per-file sort rejects, with the first bad line and why."""
    t = Tables(spark, folder)
    failing = keep_role(files_with_bad_lines(t.parsed), t, UNSORTED)
    return attach_small(failing, t.line_files.select("file_id", "path"), ["file_id"], "left",
                        row_bound=t.file_count).select("file_id", "path", "first_bad_line_no", "first_bad_outcome")


def merge_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of sorted runs, all their records as one ordered sequence."""
    t = Tables(spark, folder)
    batches = t.line_files.where((F.col("role") == SORTED) & F.col("batch_id").isNotNull()) \
        .select("file_id", "batch_id")
    recs = attach_small(record_rows(t), batches, ["file_id"], row_bound=t.file_count)
    return with_positions(recs, order_by=ORDER, within=["batch_id"], distinct_on=COPY_KEY,
                          group_bound=t.file_count).select("batch_id", "pos", "number", "text")


def merge_all_sorted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every sorted file's records as one global ordered sequence."""
    return sorted_records(Tables(spark, folder), role=SORTED).select("pos", "number", "text")


def _neighbours(t: Tables) -> DataFrame:
    """Records of sorted files with their predecessor in line order."""
    recs = record_rows(t, SORTED)
    paired = in_line_order(recs, within=["file_id"], order="line_no", predecessor=["number", "text"])
    here = F.struct("text", "number")
    before = F.struct("prev_text", "prev_number")
    has_prev = F.col("prev_line_no").isNotNull()
    return (paired.withColumn("_tie", has_prev & (before == here))
            .withColumn("_inversion", has_prev & (before > here)))


def check_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per sorted file: records, ties and inversions between neighbouring records."""
    t = Tables(spark, folder)
    counts = _neighbours(t).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_tie").alias("ties"),
        F.count_if("_inversion").alias("inversions"))
    files = t.line_files.where(F.col("role") == SORTED).select("file_id")
    zero = F.lit(0).cast("long")
    return files.join(counts, "file_id", "left").select(
        "file_id", F.coalesce("records", zero).alias("records"), F.coalesce("ties", zero).alias("ties"),
        F.coalesce("inversions", zero).alias("inversions"),
        (F.coalesce("inversions", zero) == 0).alias("is_sorted"))


def list_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Every neighbouring pair of records out of order in the sorted files."""
    t = Tables(spark, folder)
    return _neighbours(t).where("_inversion").select(
        "file_id", "line_no", "number", "text", "prev_line_no", "prev_number", "prev_text")
