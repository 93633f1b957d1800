"""Texts as integers that keep the sort order, with the dictionary that turns them back."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineorder.plans.common import record_rows
from lineorder.plans.sizing import attach_small, checkpoint_folder, durable, partitions_for
from lineorder.sources.tables import Tables

_RANKED = "file_id long, line_no long, number long, text string, part int, rank long"


def _rank_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct texts of a sorted partition from 1; each text stays only in the first row that has it."""
    part, last, seen = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        text = batch.column("text")
        if not len(text):
            continue
        new = pa.concat_arrays([pa.array([text[0].as_py() != last]), pc.not_equal(text[1:], text[:-1])])
        rank = pc.add(pc.cumulative_sum(new.cast(pa.int64())), seen)
        last, seen = text[-1].as_py(), rank[-1].as_py()
        ids = [batch.column(c) for c in ("file_id", "line_no", "number")]
        texts = pc.if_else(new, text, pa.scalar(None, text.type))
        yield pa.RecordBatch.from_arrays([*ids, texts, pa.array([part] * len(text), pa.int32()), rank], names=["file_id", "line_no", "number", "text", "part", "rank"])


def text_codes(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``text_code`` to each record (file_id, line_no, number, text): the rank of its text among all distinct texts.

    Copies of a record count once. ``text`` stays in one row for each code, which makes the dictionary, and is
    null in the others. The records are range-partitioned once, where a hot text spreads over several tasks; what
    joins the partitions is one row for each.
    """
    order = ["text", "file_id", "line_no"]
    n = partitions or partitions_for(records)
    ranged = records.select(*order, "number").repartitionByRange(n, *order).dropDuplicates(order).sortWithinPartitions(*order)
    ranked = durable(ranged.mapInArrow(_rank_texts, _RANKED))
    parts = ranked.where("text is not null").groupBy("part").agg(F.max("rank").alias("texts"), F.min("text").alias("first"), F.max("text").alias("last"))
    by_part = Window.orderBy("part")
    # The first text of a partition may be the last one of the partition before.
    shared = parts.select("part", "texts", F.coalesce(F.lag("last").over(by_part) == F.col("first"), F.lit(False)).cast("long").alias("shared"))
    before = F.coalesce(F.sum(F.col("texts") - F.col("shared")).over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = attach_small(ranked, shared.select("part", "shared", before.alias("before")), ["part"], row_bound=n)
    text = F.when(F.col("rank") > F.col("shared"), F.col("text"))
    return placed.select("file_id", "line_no", "number", (F.col("before") + F.col("rank") - F.col("shared")).alias("text_code"), text.alias("text"))


def encode_texts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All records with their text as an integer: file_id, line_no, number, text_code.

    Codes run from 1 without gaps, and sort as the texts do. The dictionary (text_code, text) is written as Parquet to
    ``<root>/dictionary``, which must not exist yet; without ``root``, to a new folder beside the checkpoints.
    """
    coded = text_codes(record_rows(Tables(spark, folder)))
    root = root or f"{checkpoint_folder(spark)}/encoded-{uuid.uuid4().hex}"
    coded.where("text is not null").select("text_code", "text").write.parquet(os.path.join(root, "dictionary"))
    return coded.drop("text")
