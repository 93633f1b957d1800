"""The Spark parser agrees with a direct byte-by-byte reading of the line rules on random segments."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lineorder.operators.parse import parse_segments
from tests.conftest import segments_frame

WHITE = b"\t\n\x0b\x0c\r "
BOM = b"\xef\xbb\xbf"


def expected(line_no: int, seg: bytes):
    """The outcome, number and text of one segment, following the rules literally."""
    if not seg.endswith(b"\r\n"):
        return ("incomplete_tail", None, None)
    body = seg[:-2]
    if line_no == 1 and body.startswith(BOM):
        body = body[len(BOM):]
    if b"\r" in body:
        return ("bad_eol", None, None)
    at = body.find(b". ")
    if at < 0:
        return ("no_separator", None, None)
    field, raw = body[:at], body[at + 2:]
    if len(field) > 19:
        return ("number_too_long", None, None)
    core = field.rstrip(b"\x00")
    core = core.strip(WHITE)
    sign = b""
    if core[:1] in (b"+", b"-"):
        sign, core = core[:1], core[1:]
    if not core or not core.isdigit() or any(c not in b"0123456789" for c in core):
        return ("bad_number", None, None)
    # Leading white space may precede the sign only; white space between sign and digits is invalid.
    value = int((sign + core).decode("ascii"))
    if not -(1 << 63) <= value < (1 << 63):
        return ("bad_number", None, None)
    text = "".join(chr(b) if b < 0x80 else "?" for b in raw)
    return ("record", value, text)


# Bytes that matter to the rules, plus a few ordinary ones.
alphabet = st.sampled_from([b"1", b"2", b"0", b"9", b"a", b" ", b"\t", b"\n", b"\r", b".", b". ", b"+", b"-",
                            b"\x00", b"\xff", b"\xc3\xa9", b"\xef\xbb\xbf", b"\r\n"])
segment = st.lists(alphabet, max_size=14).map(b"".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(segment, min_size=1, max_size=30))
def test_parser_matches_rules(spark, segs):
    segs = [s + b"\r\n" if i % 4 else s for i, s in enumerate(segs)]
    rows = parse_segments(segments_frame(spark, {1: segs})).select(
        "line_no", "outcome", "number", "text").collect()
    got = {r.line_no: (r.outcome, r.number, r.text) for r in rows}
    for i, seg in enumerate(segs, start=1):
        assert got[i] == expected(i, seg), seg
