"""Late records merged into stored outputs: the outcome equals a sort of everything, and untouched slices stay. The rows are made up."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from lineorder.plans import merging


def _stored(spark, store):
    lines = merging.read_written_lines(spark, store, "request_id BIGINT, slice BIGINT")
    rows = lines.select("request_id", "slice", "file_path", "block_start", "row_in_block", "number", "text").collect()
    return [(r.request_id, r.text, r.number) for r in sorted(rows, key=lambda r: tuple(r)[:5])]


@pytest.mark.parametrize("slice_records", [3, 1 << 20])
def test_merge_equals_a_sort_of_all_records(spark, tmp_path, slice_records):
    pick = random.Random(slice_records)
    rows = [(request, i, pick.randrange(4), pick.choice("abcde"), pick.random() < share)
            for request, share in ((1, 0.1), (2, 0.0), (3, 1.0), (10, 0.5)) for i in range(60)]
    arrivals = spark.createDataFrame(rows, "request_id long, line_no long, number long, text string, late boolean")
    store = str(tmp_path / "store")
    slices = merging.store_first_outputs(arrivals, arrivals.select("request_id").distinct(), store, slice_records)
    assert _stored(spark, store) == sorted((r, t, n) for r, _, n, t, late in rows if not late)
    late = merging.merge_late(arrivals, slices, store).collect()
    assert _stored(spark, store) == sorted((r, t, n) for r, _, n, t, _ in rows)
    expected = []
    for request in (1, 2, 3, 10):
        order = sorted((t, n, late) for r, _, n, t, late in rows if r == request)
        expected += [(request, pos, n, t) for pos, (t, n, late) in enumerate(order, 1) if late]
    assert sorted(map(tuple, late)) == expected


def test_untouched_slices_are_not_written(spark, tmp_path):
    rows = [(1, i, i, "a", False) for i in range(40)] + [(1, 40, 25, "a", True)]
    arrivals = spark.createDataFrame(rows, "request_id long, line_no long, number long, text string, late boolean")
    store = str(tmp_path / "store")
    slices = merging.store_first_outputs(arrivals, arrivals.select("request_id").distinct(), store, 10)
    merging.merge_late(arrivals, slices, store)
    folders = [os.path.basename(f) for f in glob.glob(os.path.join(store, "data", "*", "request_id=1", "slice=*"))]
    assert sorted(folders) == ["slice=0", "slice=1", "slice=2", "slice=2", "slice=3"]


def test_binary_search(spark):
    found = spark.range(-1, 8).select("id", merging.not_above(F.array(*map(F.lit, (0, 2, 2, 5, 6))), F.col("id").cast("int")).alias("n"))
    assert [r.n for r in found.orderBy("id").collect()] == [0, 1, 1, 3, 3, 3, 4, 5, 5]
