"""Column expressions for the ``<number>. <text>`` line format ended by CR LF.

Segments arrive as raw bytes. Decoding them as ISO-8859-1 maps every byte to
exactly one character (U+0000..U+00FF), so character positions and lengths
equal byte positions and lengths. Every line rule can then be written with
built-in, code-generated string functions, and encoding back with the same
charset restores the exact bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character per byte: decoding and encoding with this charset is lossless.
BYTE_CHARSET = "ISO-8859-1"

# Record terminator, field separator and the longest accepted number field.
CRLF = "\r\n"
SEPARATOR = ". "
MAX_NUMBER_FIELD = 19

# The UTF-8 byte-order mark EF BB BF, as read one character per byte.
BOM = "ï»¿"

# Segment outcomes, in the order the reader checks them.
RECORD = "record"
INCOMPLETE_TAIL = "incomplete_tail"
BAD_EOL = "bad_eol"
NO_SEPARATOR = "no_separator"
NUMBER_TOO_LONG = "number_too_long"
BAD_NUMBER = "bad_number"
BAD_OUTCOMES = (BAD_EOL, NO_SEPARATOR, NUMBER_TOO_LONG, BAD_NUMBER)
OUTCOMES = (RECORD, INCOMPLETE_TAIL, *BAD_OUTCOMES)

# A valid number field: ASCII white space (tab, LF, VT, FF, CR, space), an
# optional sign, decimal digits, white space again and trailing NUL bytes.
_WHITE = r"[\t\n\x0B\f\r ]"
NUMBER_FIELD_PATTERN = rf"\A{_WHITE}*[+-]?[0-9]+{_WHITE}*\x00*\z"
_SIGNED_DIGITS = rf"\A{_WHITE}*([+-]?[0-9]+)"

# Bytes 0x80..0xFF, each folded to one question mark.
_HIGH_BYTES = "".join(chr(c) for c in range(0x80, 0x100))
_QUESTION_MARKS = "?" * len(_HIGH_BYTES)


def byte_chars(data: Column) -> Column:
    """Binary column as a string with one character per byte."""
    return F.decode(data, BYTE_CHARSET)


def chars_to_bytes(chars: Column) -> Column:
    """Inverse of :func:`byte_chars`."""
    return F.encode(chars, BYTE_CHARSET)


def fold_ascii(chars: Column) -> Column:
    """Replace every character above 0x7F by one ``?``.

    Applied to :func:`byte_chars` output this folds each non-ASCII *byte*, so a
    two-byte UTF-8 letter becomes ``??`` and an invalid byte ``?``.
    """
    return F.translate(chars, _HIGH_BYTES, _QUESTION_MARKS)


def count_high_bytes(chars: Column) -> Column:
    """Number of characters above 0x7F in a byte-char string."""
    return F.length(chars) - F.length(F.translate(chars, _HIGH_BYTES, ""))


def has_high_bytes(chars: Column) -> Column:
    return count_high_bytes(chars) > 0


def count_substring(chars: Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``."""
    return ((F.length(chars) - F.length(F.replace(chars, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("long")


def strip_bom(chars: Column, line_no: Column) -> Column:
    """Drop a leading byte-order mark, but only from a file's first segment."""
    return F.when((line_no == 1) & chars.startswith(BOM), chars.substr(F.lit(len(BOM) + 1), F.length(chars))) \
        .otherwise(chars)


def number_value(field: Column) -> Column:
    """Signed 64-bit value of a number field, null when it does not parse or overflows."""
    return F.regexp_extract(field, _SIGNED_DIGITS, 1).try_cast("long")


def digit_count(number: Column) -> Column:
    """Decimal digits of a long without its sign; 0 has one digit."""
    return (F.length(number.cast("string")) - (number < 0).cast("int")).cast("int")


def canonical_line(number: Column, text: Column) -> Column:
    """The line the sorter writes, without its CR LF: no sign for positives, no zeros, no spaces."""
    return F.concat(number.cast("string"), F.lit(SEPARATOR), text)


def canonical_byte_length(number: Column, text: Column) -> Column:
    """Bytes of the canonical line plus CR LF; a minus sign counts."""
    return (F.length(number.cast("string")) + F.octet_length(text) + F.lit(len(SEPARATOR) + len(CRLF))).cast("long")


def record_key(text: Column | str = "text", number: Column | str = "number") -> Column:
    """Struct whose natural order is the sort order: text bytes, then number."""
    return F.struct(F.col(text) if isinstance(text, str) else text,
                    F.col(number) if isinstance(number, str) else number)
