"""Aggregations that describe a records table (``number``, ``text`` and more).

All of them aggregate with map-side partial aggregation, so a text held by a
tenth of the rows is pre-counted in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineorder.functions import lines as L


def text_frequency(records: DataFrame) -> DataFrame:
    """Per distinct text: records, distinct_numbers, min_number, max_number."""
    return records.groupBy("text").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("number").alias("distinct_numbers"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def text_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("text").agg(F.count(F.lit(1)).alias("records"))


def top_texts(records: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent texts, ties by text bytes, with rank and share of all records.

    Only k rows per task reach the final single-task merge (top-k), and the
    grand total is a scalar subquery, not a join.
    """
    total = records.agg(F.count(F.lit(1)).alias("n"))
    top = text_counts(records).orderBy(F.col("records").desc(), F.col("text").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("text").asc()))
    return top.select(rank.cast("int").alias("rank"), "text", "records",
                      (F.col("records") / total.scalar()).alias("share"))


def heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Texts holding at least ``share`` of all records, with their counts.

    Counts are exact (partial aggregation makes them as cheap as a sketch), so
    every bound of an approximate heavy-hitter report holds.
    """
    total = records.agg(F.count(F.lit(1)).alias("n"))
    return (text_counts(records)
            .where(F.col("records") >= F.lit(share) * total.scalar())
            .select("text", F.col("records").alias("est_records")))


def exact_duplicates(records: DataFrame) -> DataFrame:
    """(number, text) values present in at least two records: copies and files holding them."""
    return (records.groupBy("number", "text")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("files"))
            .where(F.col("copies") >= 2))


def duplicate_share(records: DataFrame) -> DataFrame:
    """Per file: records, records whose text repeats inside the file, and their share."""
    per_text = records.groupBy("file_id", "text").agg(F.count(F.lit(1)).alias("n"))
    return (per_text.groupBy("file_id")
            .agg(F.sum("n").alias("records"),
                 F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("repeated"))
            .select("file_id", F.col("records").cast("long"), F.col("repeated").cast("long"),
                    (F.col("repeated") / F.col("records")).alias("share")))


def length_histogram(records: DataFrame, length_col: str | None = None) -> DataFrame:
    """Text byte lengths in power-of-two buckets: 0 for empty, k for 2^(k-1) <= L < 2^k.

    ``length_col`` names a precomputed length column; by default ``text`` is measured.
    """
    length = F.col(length_col).cast("long") if length_col else F.octet_length("text").cast("long")
    bucket = F.when(length == 0, F.lit(0)).otherwise(F.length(F.bin(length))).cast("int")
    counted = (records.select(length.alias("L"), bucket.alias("bucket"))
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("records"), F.sum("L").alias("bytes")))
    # Powers of two below 2^53 are exact in a double.
    low = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("bucket") - 1))
    high = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("bucket")) - 1)
    return counted.select("bucket", low.cast("long").alias("min_len"), high.cast("long").alias("max_len"),
                          "records", F.col("bytes").cast("long"))


def approx_distinct_texts(records: DataFrame, rsd: float = 0.01, text_col: str = "text") -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct texts (relative std. error ``rsd``).

    ``text_col`` may hold the text or any 64-bit hash of it: equal texts give
    equal values either way, so the estimate counts the same groups.
    """
    return records.agg(F.count(F.lit(1)).alias("records"),
                       F.approx_count_distinct(text_col, rsd).cast("long").alias("distinct_texts"))


def file_profile(records: DataFrame) -> DataFrame:
    """Per file: counts, distinct and empty texts, text length and number ranges."""
    tlen = F.octet_length("text")
    return records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("text").alias("distinct_texts"),
        F.count_if(tlen == 0).alias("empty_texts"),
        F.min(tlen).cast("int").alias("min_text_len"),
        F.max(tlen).cast("int").alias("max_text_len"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.count_if(F.col("number") == 0).alias("zero_numbers"),
    )


def with_byte_length(records: DataFrame) -> DataFrame:
    """Add ``digits`` (sign excluded) and ``byte_length`` (canonical line plus CR LF, sign included)."""
    return (records.withColumn("digits", L.digit_count(F.col("number")))
            .withColumn("byte_length", L.canonical_byte_length(F.col("number"), F.col("text"))))


def format_lines(records: DataFrame) -> DataFrame:
    """Add the canonical ``line`` and its ``byte_length`` including CR LF."""
    line = L.canonical_line(F.col("number"), F.col("text"))
    return records.withColumn("line", line).withColumn(
        "byte_length", (F.octet_length("line") + F.lit(len(L.CRLF))).cast("long"))
