"""Versioned file tables: writing a key again replaces all of its rows, even with none.

A table folder has two parts:

* ``data/version=<v>/<key>=<value>/part-*``: the rows one run wrote;
* ``settled/<v>``: the keys that run settled, whether or not they have rows.

A run writes its rows first and its keys last, so a stopped run changes
nothing. For every key, readers take the newest version that settled it. No
file is ever deleted or overwritten: readers that started earlier finish on
the old rows, and :func:`unused_versions` names the folders no key needs any
more, for the owner of the table to remove.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATA = "data"
SETTLED = "settled"
SUCCESS = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as that file system takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` has finished."""
    fs, path = hadoop_path(spark, os.path.join(folder, SUCCESS))
    return bool(fs.exists(path))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """The finished versions of a table, oldest first (one name per run)."""
    fs, path = hadoop_path(spark, os.path.join(root, SETTLED))
    if not fs.exists(path):
        return []
    names = sorted(str(status.getPath().getName()) for status in fs.listStatus(path))
    return [v for v in names if is_committed(spark, os.path.join(root, SETTLED, v))]


def write_version(rows: DataFrame, settled: DataFrame, root: str, partition_by: list[str], fmt: str,
                  **options: str) -> str:
    """Write ``rows`` as a new version that replaces every key in ``settled``; returns its name.

    ``settled`` holds the key columns, a leading part of ``partition_by``.
    Rows whose key it lacks are never read.
    """
    spark = rows.sparkSession
    done = committed_versions(spark, root)
    number = int(done[-1].split("-")[1]) + 1 if done else 1
    version = f"v-{number:08d}-{uuid.uuid4().hex}"
    (rows.write.mode("error").options(**options).partitionBy(*partition_by).format(fmt)
     .save(os.path.join(root, DATA, f"version={version}")))
    (settled.distinct().withColumn("version", F.lit(version))
     .write.mode("error").parquet(os.path.join(root, SETTLED, version)))
    return version


def current_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per key of a table, the version that holds its rows."""
    done = committed_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"{root} holds no finished version")
    settled = spark.read.parquet(*[os.path.join(root, SETTLED, v) for v in done])
    keys = [c for c in settled.columns if c != "version"]
    return settled.groupBy(*keys).agg(F.max("version").alias("version"))


def _live_versions(current: DataFrame) -> list[str]:
    # At most one name per run.
    return sorted(r.version for r in current.select("version").distinct().collect())


def _has_rows(spark: SparkSession, folder: str) -> bool:
    """Whether a version's data folder has any partition folder."""
    fs, path = hadoop_path(spark, folder)
    return any("=" in str(status.getPath().getName()) for status in fs.listStatus(path))


def read_current(spark: SparkSession, root: str, columns: str, partitions: str, fmt: str,
                 at_scan: tuple[Column, ...] = (), **options: str) -> DataFrame:
    """The current rows of a table: its stored ``columns`` and its ``partitions``, each as a schema text.

    ``at_scan`` columns, such as file positions, are taken before the rows meet
    the table of current keys.
    """
    current = current_keys(spark, root)
    data = os.path.join(root, DATA)
    live = [os.path.join(data, f"version={v}") for v in _live_versions(current)]
    filled = [folder for folder in live if _has_rows(spark, folder)]
    folders = StructType.fromDDL(f"{partitions}, version STRING")
    if filled:
        scan = (spark.read.format(fmt).options(basePath=data, **options)
                .schema(f"{columns}, {partitions}, version STRING").load(filled))
    else:  # without a partition folder, Spark finds no partition columns
        scan = (spark.read.format(fmt).options(**options).schema(columns).load(live)
                .withColumns({f.name: F.lit(None).cast(f.dataType) for f in folders}))
    rows = scan.select("*", *at_scan)
    keys = [c for c in current.columns if c != "version"]
    newest = current.select(*[F.col(c).alias(f"_current_{c}") for c in current.columns])
    match = F.col("version") == F.col("_current_version")
    for c in keys:
        match = match & F.col(c).eqNullSafe(F.col(f"_current_{c}"))
    return rows.join(newest, match, "left_semi").drop("version")


def unused_versions(spark: SparkSession, root: str) -> list[str]:
    """Data folders of finished versions that no key is read from any more."""
    live = set(_live_versions(current_keys(spark, root)))
    return [os.path.join(root, DATA, f"version={v}") for v in committed_versions(spark, root) if v not in live]
