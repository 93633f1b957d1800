"""Queries with few result rows, against rows written by hand. The files are made up."""

import pytest
from lineorder.plans import records, sorting
from tests.test_repeated_writes import NOW, _store


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = {1: [b"7. b\r\n", b"007. a\r\n", b"12. a\r\n", b"7. a\r\n", b"x. a\r\n", b"1. a"], 2: [b"5. \r\n", b"-3. \r\n"], 3: [b"bad\r\n"]}
    path = _store(spark, tmp_path_factory.mktemp("small"), files)
    spark.createDataFrame([(1, "a"), (2, "a"), (3, "zz")], "pool_id long, text string").write.parquet(f"{path}/text_pool.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_dataset_summary(spark, folder):
    # Canonical lines: 7. b, 7. a, 12. a, 7. a, "5. " and "-3. ", each with CR LF.
    assert rows(records.dataset_summary(spark, folder)) == [(6, 6 + 6 + 7 + 6 + 5 + 6, 3)]


def test_min_record(spark, folder):
    assert rows(sorting.min_record(spark, folder)) == [(-3, "")]


@pytest.mark.parametrize(("size", "expected"), [
    (0, []), (1, [(1, 1, 0, 6), (2, 1, 0, 5)]), (6, [(1, 1, 0, 6), (2, 1, 0, 5), (2, 2, 5, 6)]),
    (13, [(1, 1, 0, 6), (1, 2, 6, 6), (1, 3, 12, 7), (2, 1, 0, 5), (2, 2, 5, 6)])])
def test_limit_bytes(spark, folder, size, expected):
    assert rows(records.limit_bytes(spark, folder, size)) == expected


def test_check_order(spark, tmp_path):
    files = {1: [b"1. a\r\n", b"1. a\r\n", b"2. a\r\n", b"10. a\r\n", b"1. b\r\n"], 2: [b"2. b\r\n", b"10. a\r\n", b"2. a\r\n"], 3: []}
    path = _store(spark, tmp_path, files)
    spark.createDataFrame([(i, f"/in/{i}", "sorted", 1, NOW, NOW) for i in files],
                          "file_id BIGINT, path STRING, role STRING, batch_id BIGINT, modified_at TIMESTAMP, landed_at TIMESTAMP").write.mode("overwrite").parquet(f"{path}/line_files.parquet")
    assert rows(sorting.check_order(spark, path)) == [(1, 5, 1, 0, True), (2, 3, 0, 2, False), (3, 0, 0, 0, True)]
