"""Rank lookups: each byte range of the sorted file holds exactly the lines with a text."""

import pytest

from lineorder.operators import locate
from lineorder.plans import sorting


@pytest.mark.parametrize("block", [300, 1 << 25])
def test_ranges_of_the_sorted_file(spark, small, monkeypatch, block):
    monkeypatch.setattr(locate, "BLOCK_BYTES", block * 100)
    lines = [r.line.encode() + b"\r\n" for r in sorting.export_sorted_lines(spark, small).orderBy("pos").collect()]
    whole = b"".join(lines)
    rows = sorting.locate_texts(spark, small).collect()
    assert any(r.records for r in rows) and any(not r.records for r in rows)
    for r in rows:
        text = r.text.encode()
        same = [line for line in lines if line.split(b". ", 1)[1] == text + b"\r\n"]
        earlier = [line for line in lines if line.split(b". ", 1)[1][:-2] < text]
        assert (r.records, r.first_pos, r.start_offset) == (len(same), len(earlier) + 1, sum(map(len, earlier)))
        assert whole[r.start_offset : r.start_offset + r.bytes] == b"".join(same)


def test_empty_tables_and_odd_texts(spark):
    lines = spark.createDataFrame([(1, "b"), (1, "b"), (2, ""), (3, "bb")], "id long, text string")
    texts = spark.createDataFrame([("",), ("b",), ("a",), ("b",), (None,), ("é",)], "text string")
    size = locate.F.length("text") + 1
    found = sorted(tuple(r) for r in locate.locate(lines, texts, ["id"], size).collect())
    assert found == [("", 1, 1, 0, 1), ("a", 0, 2, 1, 0), ("b", 1, 2, 1, 2), ("é", 0, 4, 6, 0)]
    assert locate.locate(lines, texts.limit(0), ["id"], size).collect() == []
    assert {tuple(r)[1:] for r in locate.locate(lines.limit(0), texts, ["id"], size).collect()} == {(0, 1, 0, 0)}
