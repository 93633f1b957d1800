"""Purged, masked and encoded files against plain-Python readings. The files and texts here are made up."""

import hashlib
import os
import re

import pytest
from tests.test_repeated_writes import _store

from lineorder.plans import editing, encoding

FILES = {
    1: [b"\xef\xbb\xbf1. gone\r\n", b"2. kept\r\n", b"3. \xc3\xa9\r\n", b"bad. gone\r\n", b"4. gone"],
    2: [b"1. Gone\r\n", b"2. ??\r\n", b"3. gone \r\n"],
    3: [b"7. gone\r\n", b"8. gone\r\n"],
}


def test_purge_removes_withdrawn_lines_only(spark, tmp_path):
    folder, root = _store(spark, tmp_path / "in", FILES), str(tmp_path / "out")
    spark.createDataFrame([(1, "gone"), (2, "gone"), (3, "é")], "pool_id long, text string").write.mode("overwrite").parquet(f"{folder}/text_pool.parquet")
    expected = {1: (2, [b"2. kept\r\n", b"bad. gone\r\n", b"4. gone"]), 3: (2, [])}
    for _ in range(2):
        found = {r.file_id: tuple(r)[1:] for r in editing.purge_texts(spark, folder, root).collect()}
        assert found == {i: (n, len(left), len(b"".join(left)), hashlib.sha256(b"".join(left)).hexdigest()) for i, (n, left) in expected.items()}
        assert {name: open(f"{root}/{name}", "rb").read() for name in os.listdir(root)} == {f"{i}.txt": b"".join(left) for i, (_, left) in expected.items()}


def test_masks(spark):
    texts = ["", "a", "b" * 12, "b" * 11 + "c", "x" * 31, "x" * 32, "x" * 33, "long " * 2000]
    rows = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    one, again, other = ([r[0] for r in rows.select(editing.masked(rows.text, s)).collect()] for s in ("k", "k", "l"))
    assert one == again and one[: len(texts)] == one[len(texts) :]
    for text, mask, changed in zip(texts, one, other):
        assert len(mask) == len(text) and re.fullmatch("([A-Za-z][A-Za-z0-9 ]*)?", mask)
        assert len(text) < 12 or len({text, mask, changed}) == 3
    assert len(set(one[2:8])) == 6 and len(set(one[7])) == 63


def test_masked_files_hold_the_records(spark, small, tmp_path):
    rows = sorted(editing.mask_texts(spark, small, "made-up secret", str(tmp_path)).collect())
    files = {}
    for r in rows:
        files[r.file_id] = files.get(r.file_id, b"") + f"{r.number}. {r.text}\r\n".encode()
    written = {int(n[:-4]): (tmp_path / n).read_bytes() for n in os.listdir(tmp_path)}
    assert files and {i: d for i, d in written.items() if d} == files


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_codes_and_dictionary(spark, partitions):
    texts = ["hot"] * 40 + ["", "a", "a ", "B", "hot ", "z"] * 2
    rows = [(i % 3, i, -i, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:9], "file_id long, line_no long, number long, text string")
    coded = encoding.text_codes(frame, partitions).collect()
    ranks = {text: i for i, text in enumerate(sorted(set(texts)), 1)}
    assert sorted(tuple(r)[:4] for r in coded) == sorted((f, n, v, ranks[t]) for f, n, v, t in rows)
    assert sorted((r.text, r.text_code) for r in coded if r.text is not None) == sorted(ranks.items())
