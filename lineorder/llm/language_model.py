"""Language-model scoring with a log-frequency Bloom filter of word pairs.

A pair that the training texts hold 2^n times or more is entered n + 1 times, each time under another key. To learn
how often a pair occurs, its keys are looked for one after the other; the first that is missing gives the
power of two. So the filter takes a few bytes a pair, whatever its words, and never takes a pair for less frequent than it is.

A corpus has far too many distinct pairs for any one task to hold a filter of all. It is cut by key hash into
pieces, each sized by its own entries, and blocks of documents send their pairs to the pieces that know them. So
every pair counts, also one seen once, and room grows with the corpus. Single words are few enough for exact
counts, and smooth the probabilities of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineorder.llm.exchange import ASKED, Question, answer, ask, carried_schema, deal, distinct, finish, gathered, over_all, sent
from lineorder.llm.textarrays import STEP, mix, pieces, words_of

#: Share of the probability that word pairs get.
PAIR_WEIGHT = 0.1
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5BD1E994)
#: The lowest bit of a key: set for pairs, clear for words.
PAIR = np.uint64(1)
#: Bits of the filter for each entry, and places that an entry marks. About one absent pair in 400 is taken for one seen once.
BITS, PLACES = 16, 4


class PairFilter:
    """Distinct keys with their counts, of which only the power of two is kept."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        powers = np.frexp(counts)[1]  # 1 for 1, 2 for 2 and 3, 3 for 4 to 7
        self.marked = np.zeros(max(int(powers.sum()), 1) * BITS, bool)
        for power in range(1, powers.max(initial=0) + 1):
            for place in self._places(keys[powers >= power], power):
                self.marked[place] = True

    def _places(self, keys: np.ndarray, power: int) -> Iterator[np.ndarray]:
        h = mix((keys + np.uint64(power)) * STEP)
        step = (h >> np.uint64(32)) | np.uint64(1)
        for _ in range(PLACES):
            yield (h % np.uint64(len(self.marked))).astype(np.int64)
            h = h + step

    def powers(self, keys: np.ndarray) -> np.ndarray:
        """For each key, 0 if its count is 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
        powers, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(left):
            held = np.ones(len(left), bool)
            for place in self._places(keys[left], int(powers[left[0]]) + 1):
                held &= self.marked[place]
            left = left[held]
            powers[left] += 1
        return powers


def middle(powers: np.ndarray) -> np.ndarray:
    """The middle of the counts that a power stands for."""
    return np.where(powers > 0, (1.5 * 2.0**powers - 1) / 2, 0)


def learned_counts(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For all keys that have come to a group: a word's count in the training texts, and what the filter holds of a pair's."""
    total = over_all(keys, own, np.add)
    pairs = (keys & PAIR) == PAIR
    known = pairs & (total > 0)
    seen, first = np.unique(keys[known], return_index=True)
    total[pairs] = PairFilter(seen, total[known][first]).powers(keys[pairs])
    return total


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words and ends as hashes, the hash before each, and where each text's tokens begin."""
    words = words_of(column, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(int(first[-1]), END)
    tokens[np.arange(len(words.start)) + words.text_of()] = words.hashes() & ~PAIR
    return tokens, np.concatenate([[END], tokens[:-1]]), first


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * STEP + tokens) | PAIR


def _sizes(docs: DataFrame, groups: int) -> tuple[int, int]:
    """Tokens and distinct tokens of all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text"):
            tokens, _, _ = _tokens(batch.column("__text"))
            order, first, _ = distinct(tokens)
            yield from sent(Question(tokens[order][first], np.diff(np.append(first, len(tokens)))), 0, groups).to_batches()

    def total(table: pa.Table) -> pa.Table:
        keys, counts, _ = gathered(table, np.int64)
        return pa.table({"tokens": pa.array([int(counts.sum())]), "n": pa.array([len(np.unique(keys))])})

    found = docs.mapInArrow(count, ASKED).groupBy("group").applyInArrow(total, "tokens long, n long").agg(F.sum("tokens"), F.sum("n")).first()
    return found[0] or 0, found[1] or 0


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score every text by a model learned from the rows where ``held_out`` isn't true.

    Tokens are words between white space, with A-Z in lower case, and one end for each text. Returns a row
    for each row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens that the training texts hold),
    train_tokens, base_score (single words with add-one smoothing) and score (with word pairs, whose counts
    are known to the power of two), both log10 probabilities of the text. A null text is empty: its end alone. Other columns are ignored.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), docs[text].alias("text"))
    corpus = deal(source, "text", ("doc_id", "held_out"))
    n_tokens, n_words = _sizes(source.where("not held_out").select(F.col("text").alias("__text")), corpus.groups)
    unit = 1 / (n_tokens + n_words + 1)

    def words(table: pa.Table):
        tokens, before, first = _tokens(table.column("__text").combine_chunks())
        keys = np.concatenate([tokens, _pairs(before, tokens)])
        order, new, place = distinct(keys)
        learned = np.repeat(~table.column("held_out").to_numpy(), np.diff(first)).astype(np.int64)
        return first, place, Question(keys[order][new], np.add.reduceat(np.tile(learned, 2)[order], new))

    def score(table: pa.Table, counts: np.ndarray) -> pa.Table:
        first, place, _ = words(table)
        count, powers = np.split(counts[place], 2)
        history = np.concatenate([[count[first[1] - 1]], count[:-1]])  # each text begins after an end
        alone = (count + 1) * unit
        mixed = np.where(history > 0, pair_weight * np.minimum(middle(powers) / np.maximum(history, 1), 1) + (1 - pair_weight) * alone, alone)
        sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, np.log10(alone), np.log10(mixed))]
        return pa.table({"doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": pa.array(np.diff(first)), "n_known": pa.array(sums[0].astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(table), n_tokens)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    answers = answer(ask(corpus, lambda table: words(table)[-1]), learned_counts)
    return finish(corpus, answers, score, f"{carried_schema(corpus)}, n_tokens long, n_known long, train_tokens long, base_score double, score double", np.int64)
