"""Named queries about segments, records and files of a store snapshot.

Each function takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators import profile as P
from lineorder.operators.parse import distinct_segments, files_with_bad_lines, records_of
from lineorder.operators.positions import with_positions
from lineorder.operators.sequence import leading_rows
from lineorder.plans.common import UNSORTED, record_rows, uniform01, unique_records
from lineorder.plans.sizing import attach_small
from lineorder.sources.tables import Tables

LIMIT_BYTES_SIZE = 65536
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17
INJECT_RATIO = 0.05
INJECT_SEED = 29
HEAVY_HITTER_SHARE = 0.01


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct segment with its outcome, and number and text for records."""
    t = Tables(spark, folder)
    return distinct_segments(t.parsed.select("file_id", "line_no", "outcome", "number", "text"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Strict reading: files with any bad line yield nothing; others number their records by line."""
    t = Tables(spark, folder)
    bad = files_with_bad_lines(t.parsed).select("file_id")
    recs = record_rows(t)
    good = attach_small(recs, bad, ["file_id"], "left_anti", row_bound=t.file_count)
    return with_positions(good, order_by=["line_no"], within=["file_id"], distinct_on=["line_no"],
                          group_bound=t.file_count, pos_col="seq") \
        .select("file_id", "seq", "line_no", "number", "text")


def ingest_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records table: every record of every file, with the file's path and role."""
    t = Tables(spark, folder)
    files = t.line_files.select("file_id", "path", "role")
    recs = unique_records(t)
    return attach_small(recs, files, ["file_id"], "left", row_bound=t.file_count).select(
        "file_id", "line_no", "path", "role", "number", "text")


def read_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Files the strict reader rejects, with their first bad line and its outcome."""
    t = Tables(spark, folder)
    return attach_small(files_with_bad_lines(t.parsed), t.line_files.select("file_id", "path"), ["file_id"],
                        "left", row_bound=t.file_count).select("file_id", "path", "first_bad_line_no",
                                                               "first_bad_outcome")


def incomplete_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's last segment that lacks CR LF, its size, and whether it repeats an earlier line.

    A file with other line ends is a single segment, so a tail can be a whole
    file: joins carry its length and SHA-256 in place of its bytes.
    """
    t = Tables(spark, folder)
    segs = t.raw_lines.select("file_id", "line_no", "data")
    last = segs.groupBy("file_id").agg(F.max("line_no").alias("line_no"))
    crlf = F.lit(bytearray(b"\r\n"))
    tails = (attach_small(segs, last, ["file_id", "line_no"], "left_semi", row_bound=t.file_count)
             .where(~L.byte_chars(F.col("data")).endswith(L.CRLF))
             .select("file_id", "line_no", F.octet_length("data").cast("long").alias("byte_length"),
                     F.sha2(F.concat("data", crlf), 256).alias("_whole"))
             .dropDuplicates(["file_id", "line_no"]))
    probe = tails.select("file_id", F.col("line_no").alias("_tail_no"), (F.col("byte_length") + 2).alias("_length"), "_whole")
    repeats = (attach_small(segs, probe, ["file_id"], row_bound=t.file_count, text_bytes=64)
               .where((F.col("line_no") < F.col("_tail_no")) & (F.octet_length("data") == F.col("_length"))
                      & (F.sha2("data", 256) == F.col("_whole")))
               .select("file_id").distinct().withColumn("_seen", F.lit(True)))
    return (attach_small(tails, repeats, ["file_id"], "left", row_bound=t.file_count)
            .select("file_id", "line_no", "byte_length",
                    F.coalesce("_seen", F.lit(False)).alias("same_as_earlier")))


def fold_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose text changes when non-ASCII bytes fold to '?', with the original bytes."""
    t = Tables(spark, folder)
    recs = records_of(t.parsed).where(L.has_high_bytes(F.col("raw_text")))
    return distinct_segments(recs.select("file_id", "line_no", "raw_text", "text")).select(
        "file_id", "line_no", L.chars_to_bytes(F.col("raw_text")).alias("raw_text"),
        F.col("text").alias("folded_text"), L.count_high_bytes(F.col("raw_text")).cast("int").alias("replaced"))


def format_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical line of every distinct record, and its size with CR LF."""
    t = Tables(spark, folder)
    return P.format_lines(unique_records(t)).select("file_id", "line_no", "line", "byte_length")


def with_byte_length(spark: SparkSession, folder: str) -> DataFrame:
    """Digit count and canonical on-disk size of every distinct record."""
    t = Tables(spark, folder)
    return P.with_byte_length(unique_records(t)).select("file_id", "line_no", "number", "digits", "byte_length")


def rewrite_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose canonical line differs from their input bytes, and why."""
    t = Tables(spark, folder)
    recs = records_of(t.parsed)
    line = L.canonical_line(F.col("number"), F.col("text"))
    changed = recs.where(F.col("body") != line).select(
        "file_id", "line_no",
        F.when(L.has_high_bytes(F.col("raw_text")), F.lit("non_ascii")).otherwise(F.lit("number_form")).alias("change"),
        L.chars_to_bytes(F.col("body")).alias("raw"), line.alias("line"))
    return distinct_segments(changed)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Segments, bytes and first line per file and outcome."""
    t = Tables(spark, folder)
    segs = distinct_segments(t.parsed.select("file_id", "line_no", "outcome", "segment_bytes"))
    counted = segs.groupBy("file_id", "outcome").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("segment_bytes").alias("bytes"),
        F.min("line_no").alias("first_line_no"))
    paths = t.line_files.select("file_id", "path")
    return attach_small(counted, paths, ["file_id"], "left", row_bound=t.file_count).select(
        "file_id", "path", "outcome", "segments", F.col("bytes").cast("long"), "first_line_no")


def file_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line-end profile of every listed file, including files without segments."""
    t = Tables(spark, folder)
    segs = distinct_segments(t.parsed.select(
        "file_id", "line_no", "has_crlf", "bare_lf", "bare_cr", "has_bom", "outcome", "segment_bytes"))
    per_file = segs.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if("has_crlf").alias("crlf_segments"),
        F.sum("bare_lf").alias("bare_lf"),
        F.sum("bare_cr").alias("bare_cr"),
        F.bool_or("has_bom").alias("has_bom"),
        (~F.max_by("has_crlf", "line_no")).alias("tail"),
        F.count_if(F.col("outcome") == L.RECORD).alias("records"),
        F.sum("segment_bytes").alias("bytes"),
    )
    files = t.line_files.select("file_id", "path")
    joined = files.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "file_id", "path",
        F.coalesce("segments", zero).alias("segments"),
        F.coalesce("crlf_segments", zero).alias("crlf_segments"),
        F.coalesce("bare_lf", zero).cast("long").alias("bare_lf"),
        F.coalesce("bare_cr", zero).cast("long").alias("bare_cr"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.coalesce("tail", F.lit(False)).alias("tail"),
        ((F.coalesce("bare_lf", zero) > 0) & (F.coalesce("crlf_segments", zero) == 0)).alias("lf_only"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("bytes", zero).cast("long").alias("bytes"),
    )


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file record statistics with the file's role."""
    t = Tables(spark, folder)
    prof = P.file_profile(unique_records(t))
    roles = t.line_files.select("file_id", "role")
    return attach_small(prof, roles, ["file_id"], "left", row_bound=t.file_count).select(
        "file_id", "role", "records", "distinct_texts", "empty_texts", "min_text_len", "max_text_len",
        "min_number", "max_number", "zero_numbers")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, canonical bytes and pool-text records of the unsorted files.

    Each record's size and pool hit are computed before copies are removed,
    so the copy-removal exchange carries two small columns, not the text.
    """
    t = Tables(spark, folder)
    pool = t.text_pool.select("text").distinct().withColumn("_hit", F.lit(True))
    recs = attach_small(record_rows(t, UNSORTED), pool, ["text"], "left", row_bound=t.pool_count)
    facts = recs.select("file_id", "line_no",
                        L.canonical_byte_length(F.col("number"), F.col("text")).alias("_bytes"),
                        F.coalesce("_hit", F.lit(False)).alias("_hit"))
    return facts.dropDuplicates(["file_id", "line_no"]).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if("_hit").alias("pool_hits"),
    )


def limit_bytes(spark: SparkSession, folder: str, size: int = LIMIT_BYTES_SIZE) -> DataFrame:
    """Per unsorted file, the shortest leading run of records whose canonical bytes reach ``size``."""
    sized = P.with_byte_length(record_rows(Tables(spark, folder), UNSORTED))
    return leading_rows(sized, "file_id", "line_no", "byte_length", size).select("file_id", "line_no", "start_offset", "byte_length")


def pool_usage(spark: SparkSession, folder: str) -> DataFrame:
    """For every pool row, the records of all files whose text is that pool text.

    Each pool text stands for its smallest pool id on the small side, so the
    copy-removal exchange and the count carry that id, not the text.
    """
    t = Tables(spark, folder)
    pool = t.text_pool.select("pool_id", "text")
    reps = pool.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("pool_id").alias("_rep"))
    hits = attach_small(record_rows(t, cols=("text",)), reps, ["text"], "inner", row_bound=t.pool_count)
    counts = (hits.select("file_id", "line_no", "_rep").dropDuplicates(["file_id", "line_no"])
              .groupBy("_rep").agg(F.count(F.lit(1)).alias("records")))
    return (pool.join(reps, "text", "left").join(counts, "_rep", "left")
            .select("pool_id", "text", F.coalesce("records", F.lit(0).cast("long")).alias("records")))


def text_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct text of the unsorted records: count and number range."""
    return P.text_frequency(unique_records(Tables(spark, folder), UNSORTED))


def top_repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent texts of the unsorted records."""
    return P.top_texts(unique_records(Tables(spark, folder), UNSORTED, cols=("text",)), 100)


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """(number, text) values occurring in two or more unsorted records."""
    return P.exact_duplicates(unique_records(Tables(spark, folder), UNSORTED))


def duplicate_share_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per unsorted file, the share of records whose text repeats inside the file."""
    return P.duplicate_share(unique_records(Tables(spark, folder), UNSORTED, cols=("text",)))


def text_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Power-of-two histogram of folded text lengths of the unsorted records.

    Lengths are taken before copies are removed, so the exchange carries no text.
    """
    lengths = record_rows(Tables(spark, folder), UNSORTED, cols=("text",)).select(
        "file_id", "line_no", F.octet_length("text").cast("long").alias("text_bytes"))
    return P.length_histogram(lengths.dropDuplicates(["file_id", "line_no"]), length_col="text_bytes")


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact record count and estimated distinct texts of the unsorted records.

    One scan: copies are removed over the key with a 64-bit hash of the text
    in place of the text, so the exchange carries three longs per record; the
    sketch then counts distinct hashes. Copies of a segment share its text, and
    the smallest hash per key keeps the choice deterministic.
    """
    rows = record_rows(Tables(spark, folder), UNSORTED, cols=("text",))
    keyed = rows.groupBy("file_id", "line_no").agg(F.min(F.xxhash64("text")).alias("text_hash"))
    return P.approx_distinct_texts(keyed, text_col="text_hash")


def heavy_hitter_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts holding at least 1% of the unsorted records."""
    return P.heavy_hitters(unique_records(Tables(spark, folder), UNSORTED, cols=("text",)), HEAVY_HITTER_SHARE)


def sample_records(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample of the unsorted records; each record's draw depends only on its key and the seed."""
    t = Tables(spark, folder)
    recs = record_rows(t, UNSORTED).where(uniform01(seed, "file_id", "line_no") < fraction)
    return recs.dropDuplicates(["file_id", "line_no"]).select("file_id", "line_no", "number", "text")


def inject_duplicates(spark: SparkSession, folder: str, ratio: float = INJECT_RATIO,
                      seed: int = INJECT_SEED) -> DataFrame:
    """Unsorted records where a random share take a uniformly chosen pool text."""
    from lineorder.operators.generate import inject_pool_texts

    t = Tables(spark, folder)
    recs = unique_records(t, UNSORTED)
    return inject_pool_texts(recs, t.text_pool, ratio, seed, key_cols=("file_id", "line_no")) \
        .select("file_id", "line_no", "number", "text", "from_pool")
