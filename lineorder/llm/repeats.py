"""Substring dedup over words, by suffix trees built in groups of bounded size.

A suffix tree of a corpus shows its repeated passages as internal nodes: a node with several leaves
below it is a string that starts at several places. Passages shorter than ``window`` words don't
matter here, so every suffix is cut at that depth, and a node is named by the hash of its path.

No machine holds the whole tree. It is split below its root by prefixes of different lengths: where
few suffixes begin with a word, one word is prefix enough, and where many do, the prefix takes more
words until its subtree fits into memory. Each subtree is then built on its own by sorting its
suffixes. Nodes at the full depth with more than one leaf give the repeats; runs of neighbouring
ones are the maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.llm.exchange import Question, answer, ask, carried_schema, deal, distinct, finish, over_all
from lineorder.llm.textarrays import covered, kept_word_texts, mix, pieces, window_hashes, words_of

WINDOW = 13
#: Prefix lengths tried in turn; the last is the whole window.
PREFIX_WORDS = (1, 2, 4)
#: Prefixes are counted in so many bins for each length.
BINS = 4096


def _prefix_bins(values: np.ndarray, starts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """For each suffix, the bin of its prefix at each length."""
    hashes = [window_hashes(values, starts, k) for k in PREFIX_WORDS]
    return np.stack([(h >> np.uint64(52)).astype(np.int64) for h in [*hashes, mix(whole)]])


def _prefix_counts(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """Suffixes in each bin, by prefix length. The table has a fixed size."""
    levels = len(PREFIX_WORDS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((levels, BINS), np.int64)
        for batch in pieces(batches, text):
            words = words_of(batch.column(text))
            starts, values = words.window_starts(window), words.hashes()
            for level, bins in enumerate(_prefix_bins(values, starts, window_hashes(values, starts, window))):
                total[level] += np.bincount(bins, minlength=BINS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["bin", "n"])

    counts = np.zeros(levels * BINS, np.int64)
    for row in docs.select(text).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row.bin] = row.n
    return counts.reshape(levels, BINS)


def _subtrees(counts: np.ndarray, groups: int) -> np.ndarray:
    """Group of each (length, bin), or -1 where the prefix must be longer to fit.

    Prefixes that fit are packed together in order until a group is full.
    """
    room = max(1, int(counts[0].sum()) // groups)
    fits = counts <= room
    fits[-1] = True  # a whole window can't be split; each block sends it once at most
    share = np.where(fits, np.minimum(counts, room), 0).ravel()
    return np.where(fits.ravel(), np.cumsum(share) // room, -1).reshape(counts.shape)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove passages of ``window`` or more words that a document with a smaller id also holds.

    Returns a row for each row of ``docs``: the id, n_words, n_removed, spans (first word and number
    of words of each removed passage) and kept_text, the other words joined by one space. Words are
    what white space separates. A null text has no words. A null id ranks before all others; rows
    with the same id never remove each other's words. Other columns are ignored. Windows are
    compared by 64-bit hashes.
    """
    source = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    corpus = deal(source, "text", ("doc_id",))
    subtree = _subtrees(_prefix_counts(source, "text", window), corpus.groups)
    first = np.iinfo(np.int64).min

    def suffixes(table: pa.Table):
        """The block's suffixes by key, and for each distinct one its smallest document."""
        words = words_of(table.column("__text").combine_chunks())
        ids = table.column("doc_id").fill_null(first).to_numpy()
        starts, values = words.window_starts(window), words.hashes()
        keys = window_hashes(values, starts, window)
        bins = _prefix_bins(values, starts, keys)
        group = np.full(len(keys), -1, np.int64)
        for level in range(len(bins)):
            group = np.where(group < 0, subtree[level][bins[level]], group)
        owner = ids[words.text_of()[starts]]
        order, new, node = distinct(keys, group)
        smallest = np.minimum.reduceat(owner[order], new) if len(keys) else owner
        return words, starts, owner, node, Question(keys[order][new], smallest, group[order][new])

    def clean(table: pa.Table, earlier: np.ndarray) -> pa.Table:
        words, starts, owner, node, q = suffixes(table)
        repeated = earlier[node].astype(bool) | (owner > q.values[node]) if len(node) else np.zeros(0, bool)
        gone = covered(len(words.start), starts[repeated], window)
        edge = np.flatnonzero(np.diff(gone, prepend=False) | np.isin(np.arange(len(gone)), words.first)) if len(gone) else np.zeros(0, np.int64)
        size = np.diff(np.append(edge, len(gone)))
        edge, size = edge[gone[edge]], size[gone[edge]]
        per_text = np.searchsorted(edge, words.first)
        base = np.repeat(words.first[:-1], np.diff(per_text))
        spans = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.StructArray.from_arrays([pa.array(edge - base), pa.array(size)], ["start", "words"]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(words.counts), "n_removed": pa.array(removed), "spans": spans,
                         "kept_text": kept_word_texts(words, ~gone).cast(pa.string())})

    asked = ask(corpus, lambda table: suffixes(table)[-1])
    answers = answer(asked, lambda keys, own: (over_all(keys, own, np.minimum) < own).astype(np.uint8))
    return finish(corpus, answers, clean, f"{carried_schema(corpus)}, n_words long, n_removed long, spans array<struct<start: long, words: long>>, kept_text string", np.uint8)
