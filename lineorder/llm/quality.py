"""Quality rules: how much of a text lies in phrases and lines that it repeats.

Texts built from repeated phrases teach a model little. For several phrase lengths, rolling hashes
find every phrase that occurs at least twice in a text, and the rule compares the characters they
cover with all characters of the text's words. Of the short phrases only the most frequent one is
measured, and may take up a small share; long phrases may take up a small share all together, which
leaves room for a sentence that a clean text quotes again. Repeated lines are measured the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineorder.llm.textarrays import covered, mix, pieces, span_hashes, window_hashes, words_of

#: Highest share of a text's word characters inside phrases of so many words that it repeats.
PHRASE_LIMITS: Mapping[int, float] = {5: 0.25, 7: 0.23, 10: 0.20}
#: Highest share of a text's word characters inside its most frequent phrase of so many words.
TOP_LIMITS: Mapping[int, float] = {2: 0.20, 3: 0.18, 4: 0.16}
#: A phrase that occurs less often is no frequent one; short texts repeat a pair of words by chance.
TOP_TIMES = 3
#: Highest share of a text's word characters on lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 10
#: Base rule: highest percentage of words inside repeated five-word windows.
REPEAT_PERCENT = 20
BASE_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur twice in its group, and did it occur before."""
    key = mix(values + mix(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, again


def _most_frequent(group: np.ndarray, values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mask of the values that are the most frequent one of their group, the largest of several; none below :data:`TOP_TIMES`."""
    key = mix(values + mix(group.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    times = np.diff(np.append(first, len(key)))
    often = np.flatnonzero(times >= TOP_TIMES)
    at = order[first[often]]
    ranked = np.lexsort((key[at], size[at], times[often], group[at]))
    best = often[ranked[np.diff(group[at][ranked], append=-1) != 0]]  # the last of each group
    chosen = np.zeros(len(first), bool)
    chosen[best] = True
    out = np.zeros(len(key), bool)
    out[order] = np.repeat(chosen, times)
    return out


def _measure(batch: pa.RecordBatch, text: str, phrase_limits: Mapping[int, float], top_limits: Mapping[int, float], line_limit: float) -> dict[str, np.ndarray]:
    words = words_of(batch.column(text))
    doc, n, counts = words.text_of(), len(words.start), words.counts
    data, offsets = words.data, words.offsets
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    chars = letters[words.end] - letters[words.start]
    total = np.maximum(1, _per_text(chars, words.first))
    values = words.hashes()
    out = {"n_words": counts, "word_chars": _per_text(chars, words.first)}
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    out["n_symbols"] = _per_text(symbol[data], offsets)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]), [])
    line_start = line_start[line_start < len(data)].astype(np.int64)
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    line_end = np.minimum(np.append(line_start[1:], len(data)), offsets[line_doc + 1])
    line_end -= (line_end > line_start) & (data[line_end - 1] == 0x0A) if len(line_start) else 0
    line_first = np.searchsorted(words.start, np.append(line_start, len(data)))
    full = np.flatnonzero(np.diff(line_first) > 0)  # lines with a word
    lines = span_hashes(data, line_start[full], line_end[full])
    _, again = _repeated(line_doc[full], lines)
    out["n_dup_lines"] = np.bincount(line_doc[full][again], minlength=len(counts))
    dup_chars = _per_text(chars, line_first)[full]
    worst = np.bincount(line_doc[full], weights=np.where(again, dup_chars, 0), minlength=len(counts)) / total
    out["dup_line_share"], bad = worst, worst > line_limit

    for length in sorted({BASE_WINDOW, *phrase_limits}):
        starts = words.window_starts(length)
        twice, _ = _repeated(doc[starts], window_hashes(values, starts, length))
        inside = covered(n, starts[twice], length)
        if length == BASE_WINDOW:
            out["n_repeat_words"] = _per_text(inside, words.first)
        if length in phrase_limits:
            share = _per_text(np.where(inside, chars, 0), words.first) / total
            out[f"dup_{length}_share"] = share
            bad |= share > phrase_limits[length]
    before = np.concatenate([[0], np.cumsum(chars)])
    for length, limit in top_limits.items():
        starts = words.window_starts(length)
        top = starts[_most_frequent(doc[starts], window_hashes(values, starts, length), before[starts + length] - before[starts])]
        share = _per_text(np.where(covered(n, top, length), chars, 0), words.first) / total
        out[f"top_{length}_share"] = share
        bad |= share > limit
    out["base_failed"] = (counts < MIN_WORDS) | (100 * out["n_repeat_words"] > REPEAT_PERCENT * counts)
    out["kept"] = ~out["base_failed"] & ~bad
    return out


def repetition_rules(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                     phrase_limits: Mapping[int, float] = PHRASE_LIMITS, top_limits: Mapping[int, float] = TOP_LIMITS,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """One row per row of ``docs``: the columns in ``carry``, the repetition measures and ``kept``.

    A null or empty text has no words and is not kept. Repeated rows are judged alike, each on its
    own. Other columns of ``docs`` are ignored, whatever their names; a carried column may not have
    the name of a measure. No row is shuffled.
    """
    limits, tops = dict(phrase_limits), dict(top_limits)
    source = docs.select(*carry, docs[text].alias("__text"))
    measures = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
                "dup_line_share": "double", **{f"dup_{k}_share": "double" for k in sorted(limits)},
                **{f"top_{k}_share": "double" for k in sorted(tops)}, "base_failed": "boolean", "kept": "boolean"}
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text"):
            found = _measure(batch, "__text", limits, tops, line_limit)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), *(pa.array(found[m], kinds[k]) for m, k in measures.items())], names=[*carry, *measures])

    schema = ", ".join([*(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in carry), *(f"{m} {k}" for m, k in measures.items())])
    return source.mapInArrow(run, schema)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    names = docs.columns
    whole = docs.select(*(docs[c].alias(f"c{i}") for i, c in enumerate(names)))
    judged = repetition_rules(whole, f"c{names.index(text)}", tuple(whole.columns))
    return judged.where("kept").select(*(judged[f"c{i}"].alias(c) for i, c in enumerate(names)))
