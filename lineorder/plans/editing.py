"""Changed copies of landed files: withdrawn texts deleted, or all texts masked so that the files may be shared."""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineorder.functions import lines as L
from lineorder.plans.common import UNSORTED, files_with_role, unique_records
from lineorder.plans.sizing import attach_small, checkpoint_folder, durable
from lineorder.sources.plainfiles import measure_files, write_files
from lineorder.sources.tables import Tables

_LETTERS = string.ascii_letters
_MASK_CHARS = _LETTERS + string.digits + " "


def _file_name() -> Column:
    return F.format_string("%d.txt", "file_id").alias("path")


def purge_texts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each file that holds a withdrawn text (those of ``text_pool``) anew, without the lines that carry one.

    Texts compare by their original bytes. Bad lines and incomplete tails stay, as do all other bytes. Files go to
    ``<file_id>.txt`` below ``root`` or, without it, below ``purged`` in the checkpoint folder, where each replaces an older one when
    complete; files without a withdrawn text are not written. Returns file_id, removed (segments), and the segments,
    bytes and sha256 of what is left.
    """
    root = root or f"{checkpoint_folder(spark)}/purged"
    t = Tables(spark, folder)
    withdrawn = t.text_pool.where("text is not null").select(L.byte_chars(F.col("text").cast("binary")).alias("raw_text"), F.lit(True).alias("withdrawn")).distinct()
    record_text = F.when(F.col("outcome") == L.RECORD, F.col("raw_text")).alias("raw_text")
    marked = attach_small(t.parsed.select("file_id", "line_no", "data", record_text), withdrawn, ["raw_text"], "left", row_bound=t.pool_count)
    marked = marked.select("file_id", "line_no", "data", F.col("withdrawn").isNotNull().alias("withdrawn"))
    changed = durable(marked.where("withdrawn").select("file_id").distinct())
    segments = attach_small(marked, changed, ["file_id"], "left_semi", row_bound=changed.count()).dropDuplicates(["file_id", "line_no"])
    counts = durable(segments.groupBy("file_id").agg(F.count_if("withdrawn").alias("removed"), F.count_if(~F.col("withdrawn")).alias("segments")))
    left = segments.where("not withdrawn").select(_file_name(), "line_no", "data")
    every_file = changed.select(_file_name(), F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("binary").alias("data"))
    paths = write_files(left.union(every_file), root, ["line_no"])
    found = measure_files(spark, root, paths).select("path", "bytes", "sha256")
    return durable(counts.withColumn("path", _file_name()).join(found, "path").select("file_id", "removed", "segments", "bytes", "sha256"))


def masked(text: Column, secret: str) -> Column:
    """An invented ASCII text as long as ``text``, the same for equal texts; it starts with a letter.

    Its characters come from SHA-256 over the secret and the text. From 12 characters on, a mask has about 71 bits or more, so that
    two of a billion texts share one with a chance below one in a thousand. Without the secret, masks can't be
    checked against guessed texts.
    """
    key = F.sha2(F.concat(F.lit(f"{len(secret)}:{secret}:"), text).cast("binary"), 256)
    blocks = F.sequence(F.lit(0), F.floor(F.length(text) / 32).cast("int"))
    digests = F.transform(blocks, lambda i: L.byte_chars(F.unhex(F.sha2(F.concat(key, F.lit(":"), i.cast("string")).cast("binary"), 256))))
    stream = F.array_join(digests, "")

    def spell(chars: Column, alphabet: str) -> Column:
        return F.translate(chars, "".join(map(chr, range(256))), "".join(alphabet[i % len(alphabet)] for i in range(256)))

    first, rest = stream.substr(F.lit(1), F.least(F.length(text), F.lit(1))), stream.substr(F.lit(2), F.length(text) - 1)
    return F.concat(spell(first, _LETTERS), spell(rest, _MASK_CHARS))


def mask_texts(spark: SparkSession, folder: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Write a copy of each unsorted file whose texts are invented, but repeat and are as long as the real ones.

    Returns its records: file_id, line_no, number and the masked text. The same ``secret`` gives the same masks again;
    without one, a new secret is drawn and forgotten. Bad lines and incomplete tails are left out, as they can't be masked safely. Files
    go to ``<file_id>.txt`` below ``root`` or, without it, below ``masked`` in the checkpoint folder.
    """
    root = root or f"{checkpoint_folder(spark)}/masked"
    t = Tables(spark, folder)
    records = unique_records(t, UNSORTED).withColumn("text", masked(F.col("text"), secret or secrets.token_hex(32)))
    records = durable(records.select("file_id", "line_no", "number", "text"))
    line = F.concat(L.canonical_line(F.col("number"), F.col("text")), F.lit(L.CRLF)).cast("binary")
    every_file = files_with_role(t, UNSORTED).select(_file_name(), F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("binary").alias("data"))
    write_files(records.select(_file_name(), "line_no", line.alias("data")).union(every_file), root, ["line_no"])
    return records
