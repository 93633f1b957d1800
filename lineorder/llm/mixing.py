"""Mixing sources to target weights, exactly and without a random order of the whole corpus.

Each source has a budget of words. Its documents get hash-random keys, and the mix takes them in key
order until the budget is spent, starting over where a source has to repeat. A running sum over a
whole source would be one task's work, so keys are cut into ranges: sums of the ranges say where each
one begins, and running sums are taken within ranges only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineorder.plans.sizing import durable

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_EPOCHS = 3
#: Key ranges per source: a source of 10 billion documents has 2.4 million in each.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's target to rows (source, source_size).

    Targets share the sum of all sizes by weight. None exceeds ``max_epochs`` times its source; what is
    over goes to the others by weight. So each target is the smaller of its cap and a common level
    times its weight. Sources reach their caps in the order of cap / weight, which gives the level from
    running sums. There is one row for each source here.
    """
    by_name, by_cap = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("reach", F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs)).withColumn("reach", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weights_left).withColumn("full", F.col("reach") <= F.col("level"))
    final = F.min(F.when(~F.col("full"), F.struct("reach", "level"))).over(everything)["level"]
    return level.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 0,
                doc_id: str = "doc_id", source: str = "source", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Say how many words the mix takes from each document.

    Returns a row for each row of ``docs``: doc_id, source, size (words), source_size, target, taken
    (words taken, repeats counted) and the columns in ``carry``. Taken words of a source add up to its
    target, rounded; the document at which a budget ends is taken in part, from its start. The choice
    depends on ``seed``, the id and the size only, so a rerun agrees. Rows that agree in all of these
    may change places. A null text has no words, and a null source is a source of its own, the last.
    """
    key = F.xxhash64(F.lit(seed), docs[doc_id])
    sized = durable(docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), word_count(docs[text]).alias("size"), key.alias("key"), *carry)
                    .withColumn("range", F.shiftright("key", 64 - RANGE_BITS)))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.withColumn("begin", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).drop("range_size")
    plan = begins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select("b.source", "range", "begin", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", F.asc_nulls_last("doc_id"), "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
    whole = F.expr("coalesce(cast(round(target) as long) div nullif(source_size, 0), 0L)")
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("begin") - F.col("inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"), *carry)
