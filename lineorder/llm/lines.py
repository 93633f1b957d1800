"""Line dedup: drop lines that many documents share, such as menus, notices and licence texts.

Nearly all lines of a corpus are unique, and none of these needs to leave its machine. A first scan
fills two Bloom filters, one of lines seen once and one of lines seen again. In the second scan only
lines that the second filter knows are sent out by key, to count their documents exactly and to find
the first. The filters have a fixed size: when a corpus overfills them more unique lines are sent
along, but the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineorder.llm.exchange import Question, answer, ask, carried_schema, deal, distinct, finish, over_all
from lineorder.llm.filters import MARKS, is_marked, marks, places_of, seen_twice

MIN_DOCS = 10
#: Places in each filter. The filter that is sent to all tasks takes an eighth of this in bytes.
PLACES = 1 << 26
WHITE = b" \t\n\x0b\x0c\r"
VALUES = np.dtype([("docs", "<i8"), ("first", "<i8"), ("sum", "<i8")])


def line_keys(text: bytes | None) -> tuple[list[bytes], np.ndarray]:
    """A text's lines, and a 64-bit key for each: 0 for a blank line, equal for lines that differ in case or outer space."""
    import xxhash

    lines = (text or b"").split(b"\n")
    bare = (line.strip(WHITE).lower() for line in lines)  # bytes.lower changes A-Z only
    return lines, np.fromiter((xxhash.xxh3_64_intdigest(b) or 1 if b else 0 for b in bare), np.uint64, len(lines))


def _seen_again(docs: DataFrame, text: str) -> np.ndarray:
    """The filter of lines that more than one document may hold, as packed bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(line_keys(t)[1]) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            keys = np.concatenate([np.zeros(0, np.uint64), *keys])
            at, n = np.unique(places_of(keys[keys > 0], PLACES), return_counts=True)
            yield marks(at, n > 1)

    return seen_twice(docs.select(text).mapInArrow(fill, MARKS), PLACES)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False, doc_id: str = "doc_id", text: str = "text",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents hold, from all of them.

    Lines are compared without outer white space and without the case of A-Z; blank lines always stay.
    With ``keep_first``, a dropped line stays once, in the document with the smallest id; of several with
    this id, a hash of the content picks one.
    Returns a row for each row of ``docs``: the id, the columns in ``carry``, n_lines, n_dropped and
    kept_text, the other lines. A null text is one empty line. Each row counts as a document, also one
    whose id or content repeats; a null id ranks first. Other columns are ignored.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("__line_text"), *carry)
    filled = docs.sparkSession.sparkContext.broadcast(_seen_again(source, "__line_text"))  # PLACES / 8 bytes
    corpus = deal(source, "__line_text", ("doc_id", *carry))

    def suspects(table: pa.Table):
        split = [line_keys(t) for t in table.column("__text").cast(pa.binary()).to_pylist()]
        ids = table.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        sums = table.column("__sum").to_numpy()
        doc = np.repeat(np.arange(len(split)), [len(lines) for lines, _ in split])
        keys = np.concatenate([k for _, k in split])
        held = np.flatnonzero(is_marked(filled.value, keys) & (keys > 0))
        order, new, place = distinct(keys[held])
        owner = doc[held][order]
        fresh = np.ones(len(held), np.int64)  # the first line of a document with this key
        fresh[1:] = owner[1:] != owner[:-1]
        fresh[new] = 1
        values = np.zeros(len(new), VALUES)
        if len(new):
            values["docs"] = np.add.reduceat(fresh, new)
            ranked = np.lexsort((sums, ids))
            best = ranked[np.minimum.reduceat(np.argsort(ranked)[owner], new)]
            values["first"], values["sum"] = ids[best], sums[best]
        return split, doc, ids, sums, held, place, Question(keys[held][order][new], values)

    def decide(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        shared = over_all(keys, own["docs"], np.add) >= min_docs
        least = over_all(keys, own["first"], np.minimum) == own["first"]
        picked = over_all(keys, np.where(least, own["sum"], np.iinfo(np.int64).max), np.minimum) == own["sum"]
        return shared + (shared & least & picked).astype(np.uint8)

    def clean(table: pa.Table, replies: np.ndarray) -> pa.Table:
        split, doc, ids, sums, held, place, q = suspects(table)
        gone = np.zeros(len(doc), bool)
        reply = replies[place]
        gone[held] = reply > 0
        if keep_first:
            first = q.values[place]
            here = np.flatnonzero((reply == 2) & (ids[doc[held]] == first["first"]) & (sums[doc[held]] == first["sum"]))
            gone[held[here[np.unique(place[here], return_index=True)[1]]]] = False
        ends = np.cumsum([len(lines) for lines, _ in split])
        kept = [b"\n".join([x for x, g in zip(lines, gone[e - len(lines) : e].tolist(), strict=True) if not g]) for (lines, _), e in zip(split, ends, strict=True)]
        return pa.table({**{c: table.column(c) for c in ("doc_id", *carry)}, "n_lines": pa.array([len(lines) for lines, _ in split], pa.int64()),
                         "n_dropped": pa.array(np.bincount(doc[gone], minlength=len(split))), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    answers = answer(ask(corpus, lambda table: suspects(table)[-1]), decide, VALUES)
    return finish(corpus, answers, clean, f"{carried_schema(corpus)}, n_lines long, n_dropped long, kept_text string", np.uint8)
