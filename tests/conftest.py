import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[4]")
               .appName("lineorder-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.local.dir", str(scratch / "local"))
               .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def segments_frame(spark, files: dict[int, list[bytes]]):
    """A raw_lines-shaped frame from per-file segment bytes (line numbers from 1)."""
    import datetime

    rows = [(fid, i + 1, bytearray(seg), datetime.datetime(2026, 3, 1))
            for fid, segs in files.items() for i, seg in enumerate(segs)]
    return spark.createDataFrame(rows, "file_id BIGINT, line_no BIGINT, data BINARY, landed_at TIMESTAMP")
