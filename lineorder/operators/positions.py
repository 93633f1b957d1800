"""Positions and running totals in sort order, without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task, and a window partitioned by file or request does the same for a group
that holds a third of the data. Instead:

1. range-partition on (group, order, tie-breakers) into a fixed number of
   partitions, so even one huge group or one hot text is split across tasks;
2. sort each partition; the physical row index inside a partition comes from
   ``monotonically_increasing_id`` (or from a vectorised pass when running
   byte totals are needed as well);
3. checkpoint the tagged rows, so that counting and numbering read the very
   same partitions;
4. count rows (and sum weights) per (partition, group): at most
   ``partitions + groups`` rows, with the index of each group's first row;
5. running sums over that small table give, per (partition, group), the rows
   of the group in earlier partitions;
6. join the small table back on (partition, group) and add the index.

The join key holds one partition's rows at most, so it cannot skew, and the
small table is broadcast only under a proven row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineorder.plans.sizing import attach_small, durable, partitions_for

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def with_positions(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    distinct_on: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    partitions: int | None = None,
    group_bound: int | None = None,
    pos_col: str = "pos",
    total_col: str | None = None,
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``pos`` (1-based) in ``order_by`` order inside each ``within`` group.

    ``distinct_on`` names columns that identify copies (for example
    ``file_id, line_no``); copies are removed inside the same exchange, with no
    shuffle of their own. ``tie_break`` columns only split runs of equal keys
    across partitions. ``total_col`` adds the group's row count. ``running``
    maps an output column to a weight column: the output is the sum of the
    weight over all earlier rows of the group (a start offset).

    ``group_bound`` is an upper bound on the number of groups; when it and the
    partition count are small enough the offsets table is broadcast, else it
    is joined by a shuffle on (partition, group), which cannot skew because a
    key holds at most one partition's rows.
    """
    within = list(within)
    keys = list(dict.fromkeys([*within, *order_by, *distinct_on, *tie_break]))
    n = partitions or partitions_for(df)
    ranged = df.repartitionByRange(n, *keys)
    if distinct_on:
        # A range partitioning on these keys already clusters each key, so
        # this aggregation adds no exchange.
        ranged = ranged.dropDuplicates(keys)
    ordered = ranged.sortWithinPartitions(*keys)
    weights = dict(running or {})

    if weights:
        tagged = _tag_with_running_sums(ordered, weights)
    else:
        rid = F.monotonically_increasing_id()
        tagged = (ordered.withColumn("_rid", rid)
                  .withColumn("_part", F.shiftright("_rid", _INDEX_BITS).cast("int"))
                  .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_INDEX_MASK)))
                  .drop("_rid"))
    # The counts below and the rows they number must come from one and the
    # same range exchange: the partitioner samples with an RDD-specific seed,
    # so two exchanges may cut differently. A reliable checkpoint fixes the
    # partitions once and also cuts the lineage for executor loss.
    tagged = durable(tagged)

    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")]
    for out, weight in weights.items():
        aggs += [F.sum(weight).alias(f"_sum_{out}"), F.min_by(f"_run_{out}", "_idx").alias(f"_first_{out}")]
    counts = tagged.groupBy("_part", *within).agg(*aggs)

    earlier = (Window.partitionBy(*within) if within else Window).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    for out in weights:
        offsets = offsets.withColumn(f"_wb_{out}", F.coalesce(F.sum(f"_sum_{out}").over(earlier), F.lit(0)))
    if total_col:
        whole = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
        offsets = offsets.withColumn("_total", F.sum("_n").over(whole))
    keep = ["_part", *within, "_before", "_first"]
    keep += [c for o in weights for c in (f"_wb_{o}", f"_first_{o}")]
    keep += ["_total"] if total_col else []
    offsets = offsets.select(*keep)

    bound = n + (group_bound if within else 0) if (group_bound is not None or not within) else None
    joined = attach_small(tagged, offsets, ["_part", *within], row_bound=bound)
    out = joined.withColumn(pos_col, F.col("_before") + F.col("_idx") - F.col("_first") + 1)
    for o in weights:
        out = out.withColumn(o, (F.col(f"_wb_{o}") + F.col(f"_run_{o}") - F.col(f"_first_{o}")).cast("long"))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    drop = ["_part", "_idx", "_before", "_first"] + [c for o in weights
                                                     for c in (f"_wb_{o}", f"_first_{o}", f"_run_{o}")]
    return out.drop(*drop)


def _tag_with_running_sums(ordered: DataFrame, weights: dict[str, str]) -> DataFrame:
    """Partition id, row index and running weight sums in physical row order.

    Spark has no running sum over a partition's physical order without a new
    exchange, so this one pass uses Arrow batches; state carries across the
    batches of a partition and rows keep their order.
    """
    fields = list(ordered.schema.fields) + [
        T.StructField("_part", T.IntegerType(), False),
        T.StructField("_idx", T.LongType(), False),
    ] + [T.StructField(f"_run_{o}", T.LongType(), False) for o in weights]
    schema = T.StructType(fields)
    items = list(weights.items())

    def tag(batches):
        import numpy as np
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = 0
        carried = {o: 0 for o, _ in items}
        for pdf in batches:
            size = len(pdf)
            pdf["_part"] = np.int32(part)
            pdf["_idx"] = np.arange(seen, seen + size, dtype=np.int64)
            for o, w in items:
                vals = pdf[w].fillna(0).astype(np.int64).to_numpy()
                csum = np.cumsum(vals)
                pdf[f"_run_{o}"] = carried[o] + csum - vals
                if size:
                    carried[o] += int(csum[-1])
            seen += size
            yield pdf

    return ordered.mapInPandas(tag, schema)
