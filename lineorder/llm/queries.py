"""Named queries over a folder of Parquet tables; each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineorder.llm import decontamination, language_model, lines, mixing, quality, quality_model, repeats, substrings, tokens
from lineorder.llm.lexical_search import rank_documents
from lineorder.llm.near_duplicates import near_duplicate_groups


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 or more words that an earlier one holds."""
    kept = repeats.drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it is over a context of 512."""
    return tokens.count_tokens(table(spark, folder, "documents"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats itself, and whether it passes the quality rules."""
    return quality.repetition_rules(table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    kept = lines.drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mixing.mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items hold too, and which items."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 85 % of four-word shingles in common."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle=4, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under a model that a seventh of them has no part in."""
    docs = table(spark, folder, "documents")
    return language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand in two places."""
    kept = substrings.drop_repeated_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of two thirds of all ids."""
    docs = table(spark, folder, "documents").withColumn("length_band", F.floor(F.log2(F.col("n_chars") + 1)))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_model.fit_quality_model(docs, table(spark, folder, "labels").where(~held_out), "quality", metadata=("length_band",))
    scored = quality_model.score_quality(docs, model, metadata=("length_band",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
