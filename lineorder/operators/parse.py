"""Turn raw byte segments into typed records.

A segment is one line of a file with its CR LF, as stored in ``raw_lines``
(``file_id``, ``line_no``, ``data``, ``landed_at``). Parsing is a narrow,
row-wise projection made only of built-in expressions, so it stays inside
whole-stage code generation and Catalyst prunes every column a query does not
use before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.functions import lines as L


def parse_segments(raw_lines: DataFrame) -> DataFrame:
    """Classify every segment row (copies included) and parse the records.

    Adds:

    * ``outcome``: ``record``, ``incomplete_tail``, ``bad_eol``,
      ``no_separator``, ``number_too_long`` or ``bad_number``, the first rule
      that applies;
    * ``number`` and ``text`` for records, null otherwise; text is folded to
      ASCII, one ``?`` per byte above 0x7F;
    * ``segment_bytes`` (raw size, CR LF and byte-order mark included),
      ``has_crlf``, ``has_bom``, ``bare_lf``, ``bare_cr``;
    * ``body`` (the segment without byte-order mark and final CR LF) and
      ``raw_text`` (the bytes after the first separator), both as one character
      per byte, for queries that compare or return original bytes.
    """
    chars, body, sep_at, field = F.col("_chars"), F.col("body"), F.col("_sep_at"), F.col("_field")
    value = L.number_value(field)
    outcome = (
        F.when(~F.col("has_crlf"), F.lit(L.INCOMPLETE_TAIL))
        .when(body.contains("\r"), F.lit(L.BAD_EOL))
        .when(sep_at == 0, F.lit(L.NO_SEPARATOR))
        .when(F.length(field) > L.MAX_NUMBER_FIELD, F.lit(L.NUMBER_TOO_LONG))
        .when(~field.rlike(L.NUMBER_FIELD_PATTERN) | F.col("_value").isNull(), F.lit(L.BAD_NUMBER))
        .otherwise(F.lit(L.RECORD))
    )
    is_record = F.col("outcome") == L.RECORD
    # Each intermediate value is its own column, so Catalyst computes it once
    # instead of inlining the decoding into every rule that reads it.
    staged = (
        raw_lines
        .withColumn("_chars", L.byte_chars(F.col("data")))
        .withColumn("has_crlf", chars.endswith(L.CRLF))
        .withColumn("_no_bom", L.strip_bom(chars, F.col("line_no")))
        .withColumn("body", F.when(F.col("has_crlf"),
                                   F.col("_no_bom").substr(F.lit(1), F.length("_no_bom") - len(L.CRLF)))
                    .otherwise(F.col("_no_bom")))
        .withColumn("_sep_at", F.instr(body, L.SEPARATOR))
        .withColumn("_field", F.when(sep_at > 0, body.substr(F.lit(1), sep_at - 1)))
        .withColumn("raw_text", F.when(sep_at > 0, body.substr(sep_at + len(L.SEPARATOR), F.length(body))))
        .withColumn("_value", value)
        .withColumn("outcome", outcome)
        .withColumn("number", F.when(is_record, F.col("_value")))
        .withColumn("text", F.when(is_record, L.fold_ascii(F.col("raw_text"))))
    )
    # The parse leaves through a one-row generator: a filter on its results
    # (for example outcome = 'record') cannot be pushed below a Generate, so it
    # is not rewritten into a copy of the whole parse over the raw bytes.
    fields = F.struct(*[F.col(c) for c in PARSED_COLUMNS])
    parsed = staged.select(*raw_lines.columns, F.inline(F.array(fields)))
    # Cheap per-segment facts stay outside, where unused ones are pruned.
    raw = L.byte_chars(F.col("data"))
    crlf_count = L.count_substring(raw, L.CRLF)
    return (parsed
            .withColumn("segment_bytes", F.octet_length("data").cast("long"))
            .withColumn("has_bom", (F.col("line_no") == 1) & raw.startswith(L.BOM))
            .withColumn("bare_lf", L.count_substring(raw, "\n") - crlf_count)
            .withColumn("bare_cr", L.count_substring(raw, "\r") - crlf_count))


PARSED_COLUMNS = ("has_crlf", "body", "raw_text", "outcome", "number", "text")


def distinct_segments(parsed: DataFrame) -> DataFrame:
    """Count each repeated delivery once: rows equal in (file_id, line_no) are copies.

    Placed after :func:`parse_segments` so that the hash exchange on
    (file_id, line_no) carries only the columns the query reads.
    """
    return parsed.dropDuplicates(["file_id", "line_no"])


def segment_outcomes(raw_lines: DataFrame) -> DataFrame:
    """One row per distinct segment: file_id, line_no, outcome, number, text."""
    return distinct_segments(parse_segments(raw_lines)).select(
        "file_id", "line_no", "outcome", "number", "text")


def records_of(parsed: DataFrame) -> DataFrame:
    """Only the rows whose outcome is a record (copies still included)."""
    return parsed.where(F.col("outcome") == L.RECORD)


def files_with_bad_lines(parsed: DataFrame) -> DataFrame:
    """One row per file holding a bad line: file_id, first_bad_line_no, first_bad_outcome.

    A partial aggregation per file, so a file holding a third of all
    segments never gathers its rows in one task.
    """
    bad = parsed.where(F.col("outcome").isin(*L.BAD_OUTCOMES))
    first = F.min(F.struct("line_no", "outcome"))
    return (bad.groupBy("file_id").agg(first.alias("_first"))
            .select("file_id", F.col("_first.line_no").alias("first_bad_line_no"),
                    F.col("_first.outcome").alias("first_bad_outcome")))
