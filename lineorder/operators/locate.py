"""Where texts stand, or would stand, among sorted lines, without sorting these.

The texts looked up cut the order into stretches: each text itself, and what lies between two of them. Every
line is counted in its stretch, so what leaves a task is one row for each stretch, and sums over the earlier
stretches give each text's place.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the texts that one pass over the lines looks up, on average.
BLOCK_BYTES = 32 << 20


def _stretch(texts: list[str]):
    """For a line's text, 2 i - 1 if it is the i-th of ``texts``, and 2 i between the i-th and the next."""

    def place(lines: pd.Series) -> pd.Series:
        at = [bisect_right(texts, line) for line in lines]
        return pd.Series([2 * i - (i > 0 and texts[i - 1] == line) for i, line in zip(at, lines, strict=True)], dtype="int64")

    return F.pandas_udf(place, "long")


def locate(lines: DataFrame, texts: DataFrame, key: list[str], byte_length: Column) -> DataFrame:
    """Per distinct text: text, records, first_pos, start_offset and bytes among the sorted ``lines``.

    ``lines`` has a ``text`` and columns ``key``, equal only in copies of a line, which count once. Texts compare
    by their UTF-8 bytes. For one that no line has, first_pos and start_offset tell where it would stand. Null texts are left out.
    """
    asked = texts.select("text").where("text is not null").distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // BLOCK_BYTES + 1
    found = [_locate_block(lines, asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), key, byte_length) for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _locate_block(lines: DataFrame, asked: DataFrame, key: list[str], byte_length: Column) -> DataFrame:
    texts = sorted(r.text for r in asked.collect())  # BLOCK_BYTES of texts
    placed = lines.select(*key, _stretch(texts)("text").alias("stretch"), byte_length.alias("_bytes")).dropDuplicates(key)
    counts = placed.groupBy("stretch").agg(F.count("*").alias("records"), F.sum("_bytes").alias("bytes"), F.lit(None).cast("string").alias("text"))
    marks = lines.sparkSession.createDataFrame([(2 * i + 1, 0, 0, text) for i, text in enumerate(texts)], "stretch long, records long, bytes long, text string")
    stretches = counts.union(marks).groupBy("stretch").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"), F.max("text").alias("text"))
    # Two rows for each text looked up.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("records", "bytes")]
    return stretches.select("text", "records", (before[0] + 1).alias("first_pos"), before[1].alias("start_offset"), "bytes").where("text is not null")
