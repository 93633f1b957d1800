"""Building blocks shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.operators.parse import records_of
from lineorder.plans.sizing import attach_small
from lineorder.sources.tables import Tables

UNSORTED = "unsorted"
SORTED = "sorted"


def files_with_role(t: Tables, role: str) -> DataFrame:
    return t.line_files.where(F.col("role") == role).select("file_id")


def keep_role(df: DataFrame, t: Tables, role: str | None) -> DataFrame:
    """Keep rows of files with ``role``; ``line_files`` is broadcast only under its counted size."""
    if role is None:
        return df
    return attach_small(df, files_with_role(t, role), ["file_id"], "left_semi", row_bound=t.file_count)


def record_rows(t: Tables, role: str | None = None, cols: tuple[str, ...] = ("number", "text")) -> DataFrame:
    """Record rows of files with ``role`` (all files when None), copies still present."""
    return keep_role(records_of(t.parsed), t, role).select("file_id", "line_no", *cols)


def unique_records(t: Tables, role: str | None = None,
                   cols: tuple[str, ...] = ("number", "text")) -> DataFrame:
    """One row per distinct record segment, carrying only ``cols`` through the exchange."""
    return record_rows(t, role, cols).dropDuplicates(["file_id", "line_no"])


def uniform01(seed: int, *cols: str, tag: int = 0) -> F.Column:
    """A uniform number in [0, 1) that depends only on (seed, tag, cols), not on partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
