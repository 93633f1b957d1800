"""Approximate and random queries stay within their stated error bounds."""

import math
import os
from collections import Counter

import pytest

from lineorder.plans import records, sorting


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, folder):
    rows = sorting.sort_all_records(spark, folder).collect()
    return sorted(((r.text.encode(), r.number) for r in rows))


def test_approx_distinct_texts(spark, folder, exact):
    row = records.approx_distinct_texts(spark, folder).first()
    distinct = len({t for t, _ in exact})
    assert row.records == len(exact)
    assert abs(row.distinct_texts - distinct) <= 0.05 * distinct


def test_heavy_hitters(spark, folder, exact):
    n = len(exact)
    counts = Counter(t for t, _ in exact)
    got = {r.text.encode(): r.est_records for r in records.heavy_hitter_texts(spark, folder).collect()}
    for text, c in counts.items():
        if c >= 0.01 * n:
            assert text in got
        if c < 0.009 * n:
            assert text not in got
    for text, est in got.items():
        assert abs(est - counts[text]) <= 0.001 * n


def test_sample_records(spark, folder, exact):
    n = len(exact)
    rows = records.sample_records(spark, folder).collect()
    p = 0.01
    assert abs(len(rows) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    truth = set(exact)
    assert all((r.text.encode(), r.number) in truth for r in rows)


def test_approx_range_boundaries(spark, folder, exact):
    n = len(exact)
    bounds = sorted(sorting.approx_range_boundaries(spark, folder).collect(), key=lambda r: r.shard)
    assert [b.shard for b in bounds] == list(range(1, 101))
    keys = [(b.upper_text.encode(), b.upper_number) for b in bounds]
    assert keys == sorted(keys)
    assert keys[-1] == exact[-1]
    for s, key in enumerate(keys, start=1):
        positions = [i + 1 for i, k in enumerate(exact) if k == key]
        assert min(abs(p - s * n / 100) for p in positions) <= 0.01 * n


def test_inject_duplicates(spark, folder, exact):
    rows = records.inject_duplicates(spark, folder).collect()
    assert len(rows) == len(exact)
    pool = {r.text for r in spark.read.parquet(os.path.join(folder, "text_pool.parquet")).collect()}
    hits = [r for r in rows if r.from_pool]
    assert all(r.text in pool for r in hits)
    n, p = len(rows), 0.05
    assert abs(len(hits) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_every_shard_has_a_bound(spark, small):
    from lineorder.plans.sorting import approx_range_boundaries

    assert sorted(r.shard for r in approx_range_boundaries(spark, small, sample_rows=30).collect()) == list(range(1, 101))
