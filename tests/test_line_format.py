"""Line format rules: parsing outcomes, folding, canonical lines, and file round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.operators.parse import parse_segments
from tests.conftest import segments_frame

GOLDEN_INPUT = (b"415. Apple\r\n30432. Something something something\r\n1. Apple\r\n"
                b"32. Cherry is the best\r\n2. Banana is yellow\r\n")
GOLDEN_OUTPUT = (b"1. Apple\r\n415. Apple\r\n2. Banana is yellow\r\n32. Cherry is the best\r\n"
                 b"30432. Something something something\r\n")

# Each line gets CR LF appended; the expected record or the reason it is rejected.
EDGE_CASES = [
    (b"007. a", (7, "a")),
    (b"+5. a", (5, "a")),
    (b" 5 . a", (5, "a")),
    (b"-5. a", (-5, "a")),
    (b"1. ", (1, "")),
    (b"1.  a ", (1, " a ")),
    (b"1. a. b", (1, "a. b")),
    (b"1. a\nb", (1, "a\nb")),
    (b"1. caf\xc3\xa9 \xff", (1, "caf?? ?")),
    (b"9223372036854775807. a", (9223372036854775807, "a")),
    (b"5\x00\x00. a", (5, "a")),
    (b"1. a\rb", "bad_eol"),
    (b"", "no_separator"),
    (b"1.a", "no_separator"),
    (b"-1000000000000000000. a", "number_too_long"),
    (b"00000000000000000001. a", "number_too_long"),
    (b". a", "bad_number"),
    (b"x. a", "bad_number"),
    (b"1.5. a", "bad_number"),
    (b"\x015. a", "bad_number"),
    (b"9223372036854775808. a", "bad_number"),
]


def _outcomes(spark, segments):
    df = parse_segments(segments_frame(spark, {1: segments}))
    return [(r.line_no, r.outcome, r.number, r.text)
            for r in df.orderBy("line_no").select("line_no", "outcome", "number", "text").collect()]


def test_edge_cases(spark):
    got = _outcomes(spark, [line + b"\r\n" for line, _ in EDGE_CASES])
    for (line, expected), (_, outcome, number, text) in zip(EDGE_CASES, got):
        if isinstance(expected, tuple):
            assert (outcome, number, text) == ("record", *expected), line
        else:
            assert (outcome, number, text) == (expected, None, None), line


def test_tails_and_bom(spark):
    got = _outcomes(spark, [b"\xef\xbb\xbf1. first\r\n", b"\xef\xbb\xbf2. second\r\n", b"22222. cut\r"])
    assert got[0] == (1, "record", 1, "first")
    # A byte-order mark is only removed from a file's first segment.
    assert got[1][1] == "bad_number"
    assert got[2][1] == "incomplete_tail"


def test_lf_only_file_has_no_records(spark):
    assert [o for _, o, _, _ in _outcomes(spark, [b"1. a\n2. b\n"])] == ["incomplete_tail"]


def test_comparison_order(spark):
    # Pairs of (number, text); the sign of their comparison under the sort order.
    cases = [((1, "a"), (1, "a"), 0), ((1, "a"), (1, "A"), 1), ((1, "A"), (1, "a"), -1),
             ((1, "a"), (2, "a"), -1), ((2, "a"), (1, "a"), 1), ((1, "a"), (1, "aaaaa"), -1),
             ((1, "aaaaa"), (1, "a"), 1)]
    rows = [(a[0], a[1], b[0], b[1], s) for a, b, s in cases]
    df = spark.createDataFrame(rows, "ln BIGINT, lt STRING, rn BIGINT, rt STRING, sign INT")
    left, right = L.record_key("lt", "ln"), L.record_key("rt", "rn")
    got = df.select(F.when(left < right, -1).when(left > right, 1).otherwise(0).alias("g"), "sign").collect()
    assert all(r.g == r.sign for r in got)


def test_canonical_line_and_sizes(spark):
    df = spark.createDataFrame([(7, "a"), (-12, "xy"), (0, "")], "number BIGINT, text STRING")
    out = df.select(L.canonical_line(F.col("number"), F.col("text")).alias("line"),
                    L.digit_count(F.col("number")).alias("digits"),
                    L.canonical_byte_length(F.col("number"), F.col("text")).alias("size")).collect()
    assert [(r.line, r.digits, r.size) for r in out] == [("7. a", 1, 6), ("-12. xy", 2, 9), ("0. ", 1, 5)]


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _parts(folder):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
