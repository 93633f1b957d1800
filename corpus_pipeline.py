"""From raw documents to a training mix, in five stages that each write what they keep.

Each stage takes (spark, docs, folder) and returns a DataFrame, written as Parquet and read again as
the next stage's documents, so no stage is worked out again for a later one. Decisions
are joined back by the place of a row in these files, as ids may be missing or repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineorder.llm.decontamination import find_contamination
from lineorder.llm.lines import drop_shared_lines
from lineorder.llm.mixing import mix_sources
from lineorder.llm.near_duplicates import near_duplicate_groups
from lineorder.llm.quality import keep_good
from lineorder.plans.sizing import checkpoint_folder


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a hash of the file and the place in it: the same however often and in whatever splits the files are read."""
    return docs.withColumn("__row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that mostly repeat themselves or have next to no words."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that ten or more documents share only in the first of them; a document that had no others stays, empty."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = drop_shared_lines(docs, keep_first=True, carry=others)
    return kept.select("doc_id", F.col("kept_text").alias("text"), *others, F.char_length("kept_text").cast("long").alias("n_chars")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = _with_row_key(docs)
    groups = near_duplicate_groups(rows, doc_id="__row").select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "__row")
    first = rows.select("__row", order.alias("order")).join(groups, "__row").groupBy("component_id").agg(F.min("order")["__row"].alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _with_row_key(docs)
    found = find_contamination(rows, items, doc_id="__row").where("n_hit > 0").select(F.col("doc_id").alias("__row"))
    return rows.join(found, "__row", "left_anti").select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources have their target weights.

    Adds ``epoch``, which numbers a document's copies from 1, and ``take_words``, the words to take from
    this copy: all of them but where a source's budget ends. A document without an id is placed by its text.
    """
    rows = _with_row_key(docs)
    placed = rows.withColumn("__id", F.coalesce("doc_id", F.xxhash64("text")))
    plan = mix_sources(placed, doc_id="__id", carry=("__row",)).where("taken > 0")
    copies = plan.select("__row", "size", "taken", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))).alias("epoch"))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    return rows.join(copies, "__row").select(*docs.columns, "epoch", F.least("size", left).alias("take_words"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; their results lie in a new folder beside the checkpoints."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage{number}")
        docs = spark.read.parquet(f"{target}/stage{number}")
    return docs
