"""Access to the service's input tables stored as Parquet in one folder.

Tables: ``raw_lines`` (file_id, line_no, data, landed_at), ``line_files``
(file_id, path, role, batch_id, modified_at, landed_at), ``text_pool``
(pool_id, text), ``sort_requests`` and ``gen_requests``.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lineorder.operators.parse import parse_segments

TABLE_NAMES = ("raw_lines", "line_files", "text_pool", "sort_requests", "gen_requests")


class Tables:
    """Lazily opened tables of one store snapshot, plus the parsed segments."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    @cached_property
    def line_files(self) -> DataFrame:
        return self.table("line_files")

    @cached_property
    def text_pool(self) -> DataFrame:
        return self.table("text_pool")

    @cached_property
    def sort_requests(self) -> DataFrame:
        return self.table("sort_requests")

    @cached_property
    def gen_requests(self) -> DataFrame:
        return self.table("gen_requests")

    @cached_property
    def parsed(self) -> DataFrame:
        """Every segment row classified and parsed (copies not yet removed)."""
        return parse_segments(self.raw_lines)

    @cached_property
    def file_count(self) -> int:
        """Rows of ``line_files``: a bound on the number of files in any query."""
        return self.line_files.count()

    @cached_property
    def pool_count(self) -> int:
        """Rows of ``text_pool``: a bound on pool texts."""
        return self.text_pool.count()

    @cached_property
    def request_count(self) -> int:
        """Rows of ``sort_requests``: a bound on sort requests."""
        return self.sort_requests.count()
