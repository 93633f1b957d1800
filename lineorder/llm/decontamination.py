"""Benchmark decontamination: find the words of documents that stand in a benchmark item too.

Winnowing picks fingerprints: of the hashes of every few words, the smallest in each sliding window.
Any shared passage as long as a window has the same smallest hash on both sides, so it is sure to
share a fingerprint, while most hashes are never sent anywhere. Documents that share one are then
compared with the items word by word, which gives the exact extent of every hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineorder.plans.sizing import attach_small, durable

#: Shortest shared passage, in words. An item with fewer words is looked for as a whole.
WINDOW = 10
#: Words in a hashed gram; a window holds WINDOW - GRAM + 1 of them.
GRAM = 5
#: Up to so many suspect documents (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _each_run(items: str, length: int, take, kind: str) -> Column:
    """``take`` of every ``length`` neighbouring elements of an array column."""
    n = F.size(items) - (length - 1)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: take(F.slice(items, i, length)))).otherwise(F.array().cast(f"array<{kind}>"))


# Arrays are exploded with their outer form: Spark would put a filter on the array below a plain
# explode, and work out the words of a text again for each of its elements there.


def _fingerprints(rows: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Rows (the other columns, at, fingerprint): at 0 the value of ``own``, then winnowed grams and all grams of the short lengths."""
    others = [c for c in rows.columns if c not in ("words", "own")]
    grams = rows.select("*", _each_run("words", GRAM, F.xxhash64, "bigint").alias("grams"))
    least = grams.select(*others, F.array_distinct(F.concat(
        F.array("own"), _each_run("grams", window - GRAM + 1, F.array_min, "bigint"), *(_each_run("words", k, F.xxhash64, "bigint") for k in short))).alias("least"))
    return least.select(*others, F.posexplode_outer("least").alias("at", "fingerprint"))


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every passage of the given lengths with the place of its first word."""
    others = [c for c in rows.columns if c != "words"]

    def placed(length: int) -> Column:
        passages = _each_run("words", length, lambda run: F.array_join(run, " "), "string")
        return F.transform(passages, lambda words, i: F.struct(i.alias("at"), F.lit(length).alias("length"), words.alias("passage")))

    parts = [placed(length) for length in lengths]
    return rows.select(*others, F.explode_outer(F.concat(*parts)).alias("w")).select(*others, "w.*")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", item_id: str = "item_id",
                       text: str = "text") -> DataFrame:
    """Say how many words of each document lie in passages that a benchmark item holds too.

    Returns a row for each row of ``docs``: doc_id, n_words, n_hit and item_ids (of the items with such
    passages, in order as strings). A passage has ``window`` words, or is
    a whole item with fewer. Null and empty texts have no words. Rows with equal id and text get equal
    results; a null id is handled like any other. Other columns are ignored.
    """
    if window < GRAM:
        raise ValueError(f"window must have at least {GRAM} words")
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("__text"), F.xxhash64(docs[text]).alias("__sum"))
    tests = durable(items.select(items[item_id].cast("string").alias("item_id"), plain_words(items[text]).alias("words")))
    size = F.size("words")
    short = sorted(r[0] for r in tests.where((size > 0) & (size < window)).select(size).distinct().collect())  # fewer than window values
    own = F.xxhash64("words").alias("own")
    marks = durable(_fingerprints(tests.where(size >= window).select("words", own), window, []).where("at > 0").select("fingerprint").union(
        tests.where(size.between(1, window - 1)).select(own)).distinct().withColumn("found", F.lit(True)))

    # One scan gives a row for each document, at 0 under a key of its own, and one for each hit.
    parsed = source.select("*", plain_words(F.col("__text")).alias("words")).select(
        "doc_id", "__sum", "words", size.cast("long").alias("n_words"), F.xxhash64("doc_id", "__sum").alias("own"))
    scanned = durable(attach_small(_fingerprints(parsed, window, short), marks, ["fingerprint"], "left", row_bound=marks.count())
                      .where("at = 0 or found").select("doc_id", "__sum", "n_words", "at", "found"))
    suspects = durable(scanned.where("found").select(F.col("doc_id").alias("__id"), F.col("__sum").alias("__same")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("__sum").eqNullSafe(F.col("__same"))
    few = F.broadcast(suspects) if suspects.count() <= BROADCAST_ROWS else suspects
    whole = tests.where(size.between(1, window - 1)).select("item_id", F.array_join("words", " ").alias("passage"), size.alias("length"))
    passages = durable(_windows(tests.where(size >= window), [window]).select("item_id", "passage", "length").union(whole).distinct())
    found = attach_small(_windows(source.join(few, same, "left_semi").select("doc_id", "__sum", plain_words(F.col("__text")).alias("words")), [window, *short]),
                         passages, ["passage", "length"], row_bound=passages.count())
    hits = found.groupBy("doc_id", "__sum").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1))))).cast("long").alias("n_hit"))
    hits = hits.select(F.col("doc_id").alias("__id"), F.col("__sum").alias("__same"), "item_ids", "n_hit")
    return scanned.where("at = 0").join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
