"""A stopped sort keeps its finished slices, and its output is that of a sort without a stop."""

import os

import pytest

from lineorder.plans import restart, sorting


def _read(folder):
    return b"".join(open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if name.startswith("part-"))


def _states(folder):
    return {name: (os.stat(os.path.join(folder, name)).st_ino, os.stat(os.path.join(folder, name)).st_mtime_ns) for name in restart.finished_parts(folder)}


@pytest.fixture(scope="module")
def sorted_bytes(spark, small):
    return b"".join(r.line.encode() + b"\r\n" for r in sorting.export_sorted_lines(spark, small).orderBy("pos").collect())


def test_finished_slices_stay_untouched(spark, small, tmp_path, sorted_bytes):
    work, output = str(tmp_path / "work"), str(tmp_path / "out" / "sorted")
    assert not restart.restartable_sort(spark, small, work, output, slices=6, at_most=2)
    before = _states(f"{work}/slices")
    assert len(before) == 2 and not os.path.exists(output)
    assert restart.restartable_sort(spark, small, work, output)
    after = _states(output)
    assert len(after) == 6 and before.items() <= after.items()
    assert _read(output) == sorted_bytes
    assert restart.restartable_sort(spark, small, work, output) and _states(output) == after


def test_failure_inside_the_sort(spark, small, tmp_path, sorted_bytes):
    work, output = str(tmp_path / "work"), str(tmp_path / "sorted")
    blocked = tmp_path / "work" / "slices" / "part-0000005"
    blocked.mkdir(parents=True)  # the last slice's file can't take its place
    with pytest.raises(Exception, match="part-0000005"):
        restart.restartable_sort(spark, small, work, output, slices=6)
    before = _states(f"{work}/slices")
    assert before and not os.path.exists(output)
    blocked.rmdir()
    assert restart.restartable_sort(spark, small, work, output)
    assert before.items() <= _states(output).items()
    assert _read(output) == sorted_bytes


def test_bounds_cut_a_hot_text(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', 't' || id) text", "7L number", "1L file_id", "id line_no")
    bounds = [tuple(r) for r in restart.choose_bounds(rows, 12, 3000).collect()]
    assert len(bounds) == 11 and sum(b[0] == "hot" for b in bounds) >= 3
