"""Partition counts and guarded broadcasts.

Two decisions recur in every job: how many partitions an explicit exchange
should have, and whether a small side of a join may be broadcast. Both are
made here, from the session's settings and from bounds that are known before
the job runs, never from a sample of the data.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes per partition an explicit exchange aims for (Spark's default advisory size is 64 MiB;
# sort partitions hold shuffle rows, which are larger than the compressed scan).
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Bound on how much a job's rows outgrow its inputs (decoded text, per-request copies).
INPUT_GROWTH = 4
# Partition id must fit in the 31 upper bits of monotonically_increasing_id.
MAX_PARTITIONS = 1 << 20
# Spark's stand-in for the size of a relation without statistics.
UNKNOWN_SIZE = (1 << 63) - 1
# Largest small side that is broadcast, in rows and in bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partition count for an explicit exchange over ``df``.

    The size is Catalyst's estimate of the optimised plan, bounded by the
    summed sizes of the plan's leaf relations: without cost-based statistics a
    join is estimated as the product of its sides, which would ask for far too
    many partitions, while these jobs never grow their input beyond a small
    factor. Checkpointed rows keep the estimate of the plan that made them, so
    their files are measured instead. Never fewer than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    plan = df._jdf.queryExecution().optimizedPlan()
    estimate = int(str(plan.stats().sizeInBytes()))
    leaves = plan.collectLeaves()
    sizes = [_leaf_bytes(spark, leaves.apply(i)) for i in range(leaves.size())]
    if max(sizes, default=0) >= UNKNOWN_SIZE:
        return max(1, floor)
    inputs = sum(sizes)
    size = min(estimate, INPUT_GROWTH * inputs) if inputs > 0 else estimate
    wanted = max(1, floor, math.ceil(size / max(1, target_bytes)))
    if wanted > MAX_PARTITIONS:
        raise ValueError(f"{wanted} partitions are more than row numbering allows ({MAX_PARTITIONS}); raise target_bytes")
    return wanted


def _leaf_bytes(spark, leaf) -> int:
    """Size of a relation that a plan reads: of its checkpoint files where it has them, else as Catalyst estimates it."""
    if leaf.nodeName() == "LogicalRDD":
        stored = leaf.rdd().getCheckpointFile()
        if stored.isDefined():
            path = spark._jvm.org.apache.hadoop.fs.Path(stored.get())
            return int(path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength())
    return int(str(leaf.stats().sizeInBytes()))


def _fits_broadcast(small: DataFrame, rows: int, text_bytes: int | None) -> bool:
    """Whether ``rows`` rows of ``small`` stay below both limits. Texts are measured unless ``text_bytes`` bounds those of a row."""
    if rows > BROADCAST_ROW_LIMIT:
        return False
    texts = [f.name for f in small.schema if not isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DatetimeType))]
    fixed = rows * 16 * (1 + len(small.columns))
    if not texts:
        return fixed <= BROADCAST_BYTE_LIMIT
    if text_bytes is not None:
        return fixed + rows * text_bytes <= BROADCAST_BYTE_LIMIT
    held = small.agg(F.sum(F.octet_length(F.to_json(F.struct(*texts))))).first()[0] or 0
    return fixed + held <= BROADCAST_BYTE_LIMIT


def attach_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 row_bound: int | None = None, text_bytes: int | None = None) -> DataFrame:
    """Join a small derived table onto ``big``.

    Broadcast only when the small side is known to stay within
    :data:`BROADCAST_ROW_LIMIT` and :data:`BROADCAST_BYTE_LIMIT`; otherwise a
    plain join, which adaptive execution may still turn into a broadcast once
    it measures the side. ``row_bound`` bounds its rows, and ``text_bytes`` the
    bytes of all texts in a row; without it, texts are measured by a query over the side.
    """
    if row_bound is not None and _fits_broadcast(small, row_bound, text_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def checkpoint_folder(spark) -> str:
    """The shared folder for checkpoints and job scratch space.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster an unset folder is an error, since a
    machine-local path would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="lineorder-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def scratch_folder(spark) -> Iterator[str]:
    """A new folder that all machines share, for as long as the block runs; it is removed at the end."""
    path = f"{checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def durable(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the session's checkpoint folder (eagerly)."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
