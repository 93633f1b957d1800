"""Exact substring dedup over bytes, after the order in which deep-shallow suffix sorting works.

Sorting every suffix of a corpus to find strings of ``length`` bytes that stand in two places would move
many times the text. Deep-shallow sorting orders suffixes by a short prefix first and gives only those
that still agree to a second method made for long common prefixes. Here:

* Shallow: of the suffixes that begin inside a string of ``length`` bytes, one speaks for it: the one whose
  first half length of bytes has the smallest hash. Equal strings have the same one at the same place.
  Only these suffixes, one in a hundred, are sorted, by that prefix.
* Deep: suffixes that agree are compared by the longest stretch of text that their strings cover. Where
  stretches are equal, so are all their strings. Only where they differ, at the ends of repeats, are the
  single strings compared.

Comparisons are blind, as in a blind trie: by 64-bit hashes of whole stretches, not byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.llm.exchange import ASKED, Question, answer, ask, carried_schema, deal, distinct, in_order, over_all, sent, unpack
from lineorder.llm.textarrays import STEP, covered, mix, pieces, text_bytes

LENGTH = 400
#: Text bytes whose suffixes are looked at together.
PIECE = 1 << 20
ALONE, EVERYWHERE, SPOKEN_FOR, OPEN = 0, 1, 2, 3


def prefix_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place, built from stretches of doubling length."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, width, done, total = mix(data.astype(np.uint64) + np.uint64(1)), 1, 0, None
    while True:
        if size & width:
            here = part[done : done + n]
            total = here.copy() if total is None else total * STEP + here
            done += width
        if done == size:
            return mix(total)
        part = part[:-width] * np.uint64(int(STEP) ^ (width << 1)) + part[width:]
        part ^= part >> np.uint64(29)
        width *= 2


def smallest_ahead(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` values from each place."""
    width, best = 1, values
    while width * 2 <= count:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    rest = count - width
    return np.minimum(best[: len(best) - rest], best[rest:]) if rest else best


@dataclass
class Runs:
    """Neighbouring strings of one text that have the same suffix to speak for them."""

    begin: np.ndarray  # where the first of them begins, in the whole block
    last: np.ndarray  # where the last of them begins
    prefix: np.ndarray  # hash of the suffix's prefix
    stretch: np.ndarray  # hash of all that they cover


def _runs(table: pa.Table, length: int, wanted: np.ndarray | None = None) -> tuple[Runs, np.ndarray, np.ndarray]:
    """All runs of a block; with ``wanted`` (a mask over them) also the place and hash of each of their strings."""
    half = length // 2
    found, places, strings = [], [], []
    base = seen = 0
    for batch in pieces(table.select(["__text"]).to_batches(), "__text", PIECE):
        data, offsets = text_bytes(batch.column(0))
        prefix = prefix_hashes(data, half)
        if len(data) >= length:
            at = np.arange(len(prefix), dtype=np.uint64)
            least = smallest_ahead((prefix >> np.uint64(32) << np.uint64(32)) | at, length - half + 1)  # the first of equals
            speaker = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            room = np.zeros(len(least) + 1, np.int8)
            whole = np.diff(offsets) >= length
            room[offsets[:-1][whole]] += 1
            room[offsets[1:][whole] - length + 1] -= 1
            inside = np.cumsum(room[:-1], dtype=np.int8) > 0
            new = inside.copy()
            new[1:] &= (speaker[1:] != speaker[:-1]) | ~inside[:-1]
            new[offsets[:-1][whole]] = True
            end = inside.copy()
            end[:-1] &= new[1:] | ~inside[1:]
            begin, last = np.flatnonzero(new), np.flatnonzero(end)
            string = lambda s, prefix=prefix: mix(prefix[s] * STEP + prefix[s + length - half] + np.uint64(length))
            found.append((begin + base, last + base, prefix[speaker[begin]], mix(string(begin) * STEP + string(last) + (last - begin).astype(np.uint64))))
            if wanted is not None:
                mine = np.flatnonzero(wanted[seen : seen + len(begin)])
                sizes = last[mine] - begin[mine] + 1
                s = np.repeat(begin[mine] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
                places.append(s + base)
                strings.append(string(s))
            seen += len(begin)
        base += len(data)
    kinds = (np.int64, np.int64, np.uint64, np.uint64)
    runs = Runs(*(np.concatenate([np.zeros(0, k), *(f[i] for f in found)]) for i, k in enumerate(kinds)))
    return runs, np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.uint64), *strings])


STRETCH = np.dtype([("stretch", "<u8"), ("n", "<i8")])


def _shallow(runs: Runs) -> tuple[np.ndarray, Question]:
    """The block's distinct (prefix, stretch), how often each occurs, and each run's place among them."""
    order = np.lexsort((runs.stretch, runs.prefix))
    p, s = runs.prefix[order], runs.stretch[order]
    new = np.ones(len(order), bool)
    new[1:] = (p[1:] != p[:-1]) | (s[1:] != s[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    values = np.zeros(int(new.sum()), STRETCH)
    values["stretch"], values["n"] = s[new], np.diff(np.append(np.flatnonzero(new), len(order)))
    return place, Question(p[new], values)


def _compare_stretches(prefix: np.ndarray, own: np.ndarray) -> np.ndarray:
    """What each (prefix, stretch) of a block can tell about its strings, and whether they must be compared singly."""
    both = mix(prefix * STEP + own["stretch"])
    order, first, place = distinct(both)
    times = np.add.reduceat(own["n"][order], first)[place] if len(both) else own["n"]
    speaks = np.zeros(len(both), bool)
    speaks[order[first]] = True  # one block for each stretch
    kinds = np.zeros(len(both), np.int64)
    kinds[order[first]] = 1
    mixed = over_all(prefix, kinds, np.add) > 1  # other stretches have the same suffix in them
    return np.where(times > 1, np.where(mixed & speaks, SPOKEN_FOR, EVERYWHERE), np.where(mixed, OPEN, ALONE)).astype(np.uint8)


def _replies(table: pa.Table, round_: int) -> np.ndarray:
    rows = sorted((r for r in table.to_pylist() if r["round"] == round_), key=lambda r: r["group"])
    return np.concatenate([np.zeros(0, np.uint8), *(unpack(r["replies"], np.uint8) for r in rows)])


def _strings(table: pa.Table, replies: pa.Table, length: int):
    """Runs of the block, what is known of each, and the strings that must be compared singly."""
    runs, _, _ = _runs(table, length)
    place, _ = _shallow(runs)
    state = _replies(replies, 1)[place]
    _, at, strings = _runs(table, length, state >= SPOKEN_FOR)
    order, first, where = distinct(strings)
    return runs, state, at, where, Question(strings[order][first], np.diff(np.append(first, len(strings))))


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also begins anywhere else.

    Texts are taken as UTF-8 bytes, and strings never cross from one text to the next. All copies go, the first
    one too. Returns a row for each row of ``docs``: doc_id, n_bytes, n_removed, spans (first byte and number
    of bytes of each removed run) and kept, the remaining bytes; a cut may fall inside a character. A null
    text is empty. Repeated rows are copies of each other. Other columns are ignored. ``length`` must be even.
    """
    if length < 2 or length % 2:
        raise ValueError("length must be even and positive")
    corpus = deal(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), "text", ("doc_id",))
    groups = corpus.groups

    def compare(table: pa.Table, replies: pa.Table) -> pa.Table:
        question = _strings(in_order(table), replies, length)[-1]
        return sent(question, table.column("block")[0].as_py(), groups)

    def clean(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = in_order(table)
        runs, state, at, where, _ = _strings(table, replies, length)
        data, offsets = text_bytes(table.column("__text").combine_chunks())
        full = (state == EVERYWHERE) | (state == SPOKEN_FOR)
        single = at[_replies(replies, 2)[where] > 0]
        gone = covered(len(data), np.concatenate([runs.begin[full], single]),
                       np.concatenate([runs.last[full] - runs.begin[full] + length, np.full(len(single), length)]))
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        edge[starts] = gone[starts]
        begin = np.flatnonzero(edge)
        removed = np.concatenate([[0], np.cumsum(gone)])
        size = removed[np.append(begin[1:], len(data))] - removed[begin]
        per_text = np.searchsorted(begin, offsets)
        first = begin - np.repeat(offsets[:-1], np.diff(per_text))
        spans = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.StructArray.from_arrays([pa.array(first), pa.array(size)], ["start", "bytes"]))
        cuts = (offsets - removed[offsets]).astype(np.int64)
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(removed[offsets])),
                         "spans": spans, "kept": kept.cast(pa.binary())})

    def told(answers: DataFrame, number: int) -> DataFrame:
        return answers.select("block", "group", "replies", F.lit(number).alias("round"))

    dealt = corpus.rows.groupBy("block")
    stretches = told(answer(ask(corpus, lambda table: _shallow(_runs(table, length)[0])[1]), _compare_stretches, STRETCH), 1)
    asked = dealt.cogroup(stretches.groupBy("block")).applyInArrow(compare, ASKED)
    strings = told(answer(asked, lambda keys, own: (over_all(keys, own, np.add) > 1).astype(np.uint8)), 2)
    return dealt.cogroup(stretches.union(strings).groupBy("block")).applyInArrow(
        clean, f"{carried_schema(corpus)}, n_bytes long, n_removed long, spans array<struct<start: long, bytes: long>>, kept binary")
