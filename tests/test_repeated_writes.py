"""Writing again replaces what was there: no line of an earlier run stays, and checks notice damage.

All files and requests here are made up for the tests.
"""

import datetime
import glob
import os

import pytest

from lineorder.plans import jobs
from lineorder.sources import versions
from tests.conftest import segments_frame

NOW = datetime.datetime(2026, 3, 1)


def _store(spark, folder, files: dict[int, list[bytes]], block_size=None) -> str:
    """A snapshot with one unsorted file /in/<id> per entry and one sort request for each, to /out/<id>."""
    folder = str(folder)
    segments_frame(spark, files).write.parquet(os.path.join(folder, "raw_lines.parquet"))
    spark.createDataFrame(
        [(i, f"/in/{i}", "unsorted", None, NOW, NOW) for i in files],
        "file_id BIGINT, path STRING, role STRING, batch_id BIGINT, modified_at TIMESTAMP, landed_at TIMESTAMP",
    ).write.parquet(os.path.join(folder, "line_files.parquet"))
    spark.createDataFrame(
        [(i, f"/in/{i}", f"/out/{i}", None, None, block_size, NOW) for i in files],
        "request_id BIGINT, input_path STRING, output_path STRING, temp_path STRING, memory_limit BIGINT, "
        "block_size BIGINT, submitted_at TIMESTAMP",
    ).write.parquet(os.path.join(folder, "sort_requests.parquet"))
    return folder


def _contents(spark, root, keys, names):
    """Per key, the bytes of its current lines in file order."""
    out = {}
    rows = jobs.read_written_lines(spark, root, keys).collect()
    for r in sorted(rows, key=lambda r: (r.file_path, r.block_start, r.row_in_block)):
        key = tuple(r[n] for n in names)
        out[key] = out.get(key, b"") + bytes(r.data)
    return out


FIRST = {1: [b"2. b\r\n", b"1. a\r\n", b"3. a\r\n"], 2: [b"9. z\r\n", b"8. y\r\n"]}


def test_sort_outputs_replace_earlier_lines(spark, tmp_path):
    store = str(tmp_path / "out")
    outputs = os.path.join(store, jobs.PATH_OUTPUTS)
    jobs.write_sort_outputs(spark, _store(spark, tmp_path / "a", FIRST), store)
    before = _contents(spark, outputs, "output_path STRING", ["output_path"])
    assert before == {("/out/1",): b"1. a\r\n3. a\r\n2. b\r\n", ("/out/2",): b"8. y\r\n9. z\r\n"}
    # File 1 lost its records: only a tail without line end is left. File 2 turned bad, so its request fails.
    changed = _store(spark, tmp_path / "b", {1: [b"7. c"], 2: [b"no separator\r\n"]})
    jobs.write_sort_outputs(spark, changed, store)
    assert _contents(spark, outputs, "output_path STRING", ["output_path"]) == {("/out/2",): before[("/out/2",)]}
    own = os.path.join(store, jobs.REQUEST_OUTPUTS)
    assert _contents(spark, own, "request_id BIGINT", ["request_id"]) == {}


def test_corrected_files_leave_quarantine(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    jobs.load_line_files(spark, _store(spark, tmp_path / "a", {1: [b"x\r\n", b"1. a\r\n"], 2: [b"y\r\n"]}), warehouse)
    assert {(r.file_id, bytes(r.data)) for r in jobs.read_quarantine(spark, warehouse).collect()} == {
        (1, b"x\r\n"), (2, b"y\r\n")}
    fixed = _store(spark, tmp_path / "b", {1: [b"5. x\r\n"], 2: [b"6. y\r\n"]})
    jobs.load_line_files(spark, fixed, warehouse, file_ids=[1])
    assert [r.file_id for r in jobs.read_quarantine(spark, warehouse).collect()] == [2]
    jobs.load_line_files(spark, fixed, warehouse)
    assert jobs.read_quarantine(spark, warehouse).count() == 0
    assert sorted((r.file_id, r.number, r.text) for r in jobs.read_loaded_records(spark, warehouse).collect()) == [
        (1, 5, "x"), (2, 6, "y")]


def test_file_that_turns_bad_loses_its_sorted_copy(spark, tmp_path):
    dst = str(tmp_path / "files")
    jobs.write_sorted_files(spark, _store(spark, tmp_path / "a", FIRST), dst)
    jobs.write_sorted_files(spark, _store(spark, tmp_path / "b", FIRST | {2: [b"9. z\r\n", b"bad\r\n"]}), dst)
    assert _contents(spark, dst, "file_id BIGINT", ["file_id"]) == {(1,): b"1. a\r\n3. a\r\n2. b\r\n"}


def test_larger_blocks_leave_no_earlier_run(spark, tmp_path):
    dst = str(tmp_path / "runs")
    keys, names = "request_id BIGINT, run BIGINT", ["request_id", "run"]
    jobs.write_sorted_runs(spark, _store(spark, tmp_path / "a", FIRST, block_size=6), dst)
    assert len(_contents(spark, dst, keys, names)) == 5
    jobs.write_sorted_runs(spark, _store(spark, tmp_path / "b", FIRST, block_size=1000), dst)
    assert _contents(spark, dst, keys, names) == {(1, 1): b"1. a\r\n3. a\r\n2. b\r\n", (2, 1): b"8. y\r\n9. z\r\n"}
    assert len(versions.unused_versions(spark, dst)) == 1


def test_unfinished_version_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.current_keys(spark, root)
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "k BIGINT, v STRING")
    versions.write_version(rows, rows.select("k"), root, ["k"], "parquet")
    # A run that stopped after its rows, before its keys.
    rows.write.partitionBy("k").parquet(os.path.join(root, versions.DATA, "version=v-00000002-stopped"))
    got = versions.read_current(spark, root, "v STRING", "k BIGINT", "parquet").collect()
    assert sorted((r.v, r.k) for r in got) == [("a", 1), ("b", None)]


@pytest.mark.parametrize("damage, column, value", [
    (lambda b: b[:-2], "bad_out", 1),  # cut before the last CR LF
    (lambda b: b"2. b\r\n" + b[:-6], "inversions", 1),  # last line moved to the front
    (lambda b: b[6:], "records_out", 2),  # first line missing
    (lambda b: b.replace(b"3. a", b"4. a"), "same_records", False),  # a number altered
])
def test_verification_notices_damage(spark, tmp_path, damage, column, value):
    folder = _store(spark, tmp_path / "in", {1: FIRST[1]})
    store = str(tmp_path / "out")
    jobs.write_sort_outputs(spark, folder, store)
    parts = sorted(glob.glob(os.path.join(store, jobs.REQUEST_OUTPUTS, "data", "*", "request_id=1", "part-*")))
    whole = b"".join(open(p, "rb").read() for p in parts)
    good = jobs.verify_outputs(spark, folder, store).first()
    assert (good.records_out, good.bad_out, good.inversions, good.same_records) == (3, 0, 0, True)
    for path in parts:
        os.remove(path)
        checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
        if os.path.exists(checksum):
            os.remove(checksum)
    with open(parts[0], "wb") as f:
        f.write(damage(whole))
    assert jobs.verify_outputs(spark, folder, store).first()[column] == value
