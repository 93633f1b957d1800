"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; a text's score adds the weights of its features and the
products of all pairs of their vectors. The sum over pairs is half of (the square of the sum, less the sum
of the squares), so scoring takes one pass over the words and no pair is ever formed.

* Each word counts by its share of the text.
* Statistics of the text's form (symbols, capitals, repeated words and so on) count by level, one feature for each level.
* Metadata columns count by value.

The model is fitted in one task on a sample of bounded size. It takes some 2.5 MB, so every task can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.llm.exchange import pack, unpack
from lineorder.llm.textarrays import Words, pieces, words_of

#: Labels that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
FACTORS = 8
WORD_SLOTS, META_SLOTS, LEVELS = 1 << 16, 1 << 8, 16
STEPS, BATCH, RATE, DECAY, SEED = 250, 256, 0.1, 1e-5, 5
#: Shares are told apart more finely near zero.
SHARES = np.linspace(0, 1, LEVELS + 1)[1:-1] ** 2


@dataclass
class Model:
    """``table`` has a row for each feature: its weight, then its vector. Slots of words come first, then of metadata, then of levels."""

    bias: float
    table: np.ndarray

    def sums(self, at: np.ndarray) -> np.ndarray:
        """For each feature: weight, vector, and the vector's squared length."""
        rows = self.table[at]
        return np.column_stack([rows, np.square(rows[:, 1:]).sum(axis=1)])


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[offsets])


def structure(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Levels of each text's statistics, as numbers of features from 0."""
    byte = np.arange(256)
    lower, upper, digit = (byte >= 0x61) & (byte < 0x7B), (byte >= 0x41) & (byte < 0x5B), (byte >= 0x30) & (byte < 0x3A)
    ends = np.isin(byte, [0x2E, 0x2C, 0x3F])
    symbol = (byte > 0x20) & (byte < 0x7F) & ~(lower | upper | digit | ends)
    n = words.counts
    size = np.maximum(np.diff(words.offsets), 1)
    count = [_per_text(kind[words.data], words.offsets) for kind in (upper, digit, ends, symbol, byte == 0x0A)]
    capitals = count[0] / np.maximum(count[0] + _per_text(lower[words.data], words.offsets), 1)
    text = words.text_of()
    again = []
    for back in (1, 2, 3, 5):
        same = np.zeros(len(hashes), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
        again.append(_per_text(same, words.first) / np.maximum(n, 1))
    shares = [capitals, *(c / size for c in count[1:]), *again]
    scales = [np.log2(n + 1), 2 * np.log2(size / np.maximum(n, 1)), np.log2(n / (count[4] + 1) + 1)]
    levels = [*(np.searchsorted(SHARES, s, side="left") for s in shares), *(np.clip(s, 0, LEVELS - 1).astype(np.int64) for s in scales)]
    return np.stack(levels, axis=1) + np.arange(len(levels)) * LEVELS


STATISTICS = 12
SLOTS = WORD_SLOTS + META_SLOTS + STATISTICS * LEVELS


def features(batch: pa.RecordBatch, metadata: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of each text, the feature of each word, and a row of all other features for each text."""
    words = words_of(batch.column("text"), lower=False)
    hashes = words.hashes()
    levels = structure(words, hashes) + WORD_SLOTS + META_SLOTS
    values = [batch.column(f"meta{i}").to_numpy(zero_copy_only=False) for i in range(metadata)]
    return words, (hashes >> np.uint64(48)).astype(np.int64), np.column_stack([levels, *values]).astype(np.int64)


def _prepared(docs: DataFrame, text: str, metadata: tuple[str, ...], carry: tuple[str, ...]) -> DataFrame:
    """Columns text, meta0, meta1 and so on, and the carried ones as carry0, carry1 and so on."""
    slots = [WORD_SLOTS + F.pmod(F.xxhash64(F.lit(m), docs[m].cast("string")), F.lit(META_SLOTS)) for m in metadata]
    return docs.select(docs[text].alias("text"), *(s.cast("long").alias(f"meta{i}") for i, s in enumerate(slots)), *(docs[c].alias(f"carry{i}") for i, c in enumerate(carry)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model that tells documents with ``label`` 1 from those with 0.

    ``labels`` holds ``doc_id`` and ``label``; rows with any other label or no id are left out. Only whole texts
    and the ``metadata`` columns are looked at. The model is fitted on at most ``sample_rows`` labels, those with the
    smallest hash, so that the same rows give the same model. An id with two labels counts for both, and of
    several documents with one id, one is taken. Without any label, all texts score 0.5.
    """
    known = labels.select(labels[doc_id].alias("id"), labels[label].cast("long").alias("label")).where("id is not null and label in (0, 1)").distinct()
    chosen = known.withColumn("order", F.xxhash64("id", "label")).orderBy("order", "id").limit(sample_rows)
    rows = _prepared(docs, text, metadata, (doc_id,)).join(F.broadcast(chosen), F.col("carry0") == F.col("id"))  # sample_rows rows

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, slots, others = features(batch, len(metadata))
            packed = []
            for a, b, other in zip(words.first[:-1], words.first[1:], others, strict=True):
                at, n = np.unique(slots[a:b], return_counts=True)
                packed.append((pack(np.concatenate([at, other])), pack(np.concatenate([n, np.zeros(len(other), np.int64)]))))
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), *(pa.array(x, pa.binary()) for x in zip(*packed, strict=True))], names=["order", "label", "slots", "counts"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        model = fitted([unpack(s, np.int64) for s in table.column("slots").to_pylist()], [unpack(c, np.int64) for c in table.column("counts").to_pylist()], table.column("label").to_numpy())
        return pa.table({"bias": pa.array([model.bias]), "weights": pa.array([model.table.tobytes()], pa.binary())})

    sample = rows.mapInArrow(counted, "order long, label long, slots binary, counts binary").groupBy("order").agg(F.min(F.struct("label", "slots", "counts")).alias("row"))
    found = sample.select("order", "row.*").groupBy().applyInArrow(fit, "bias double, weights binary").first()
    if found is None:
        return Model(0.0, np.zeros((SLOTS, FACTORS + 1), np.float32))
    return Model(found.bias, np.frombuffer(found.weights, np.float32).reshape(SLOTS, FACTORS + 1))


def fitted(slots: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit by small steps along the gradient of the log loss, each scaled by the steps that its feature has taken before.

    ``counts`` is how often a text has each of its features, or 0 for one that is not a word.
    """
    pick = np.random.default_rng(SEED)
    table = np.column_stack([np.zeros(SLOTS), pick.normal(0, 0.05, (SLOTS, FACTORS))])
    taken, bias = np.full(table.shape, 1e-3), 0.0
    share = [np.where(c > 0, c / max(c.sum(), 1), 1.0) for c in counts]
    square = [np.where(c > 0, s / max(c.sum(), 1), 1.0) for c, s in zip(counts, share, strict=True)]  # each word is a feature of its own: n (1 / all)^2
    batches = -(-len(labels) // BATCH)
    for _ in range(-(-STEPS // batches)):
        for chosen in np.array_split(pick.permutation(len(labels)), batches):
            at, x, q = (np.concatenate([part[i] for i in chosen]) for part in (slots, share, square))
            first = np.cumsum([0, *(len(slots[i]) for i in chosen)])
            rows = table[at]
            total = np.add.reduceat(rows * x[:, None], first[:-1])
            squares = np.add.reduceat(np.square(rows[:, 1:]).sum(axis=1) * q, first[:-1])
            z = bias + total[:, 0] + (np.square(total[:, 1:]).sum(axis=1) - squares) / 2
            error = 1 / (1 + np.exp(-z)) - labels[chosen]
            each = np.repeat(error, np.diff(first))
            step = np.column_stack([x, np.repeat(total[:, 1:], np.diff(first), axis=0) * x[:, None] - rows[:, 1:] * q[:, None]]) * each[:, None]
            used, place = np.unique(at, return_inverse=True)
            gradient = np.stack([np.bincount(place, column, len(used)) for column in step.T], axis=1) / len(chosen) + DECAY * table[used]
            taken[used] += np.square(gradient)
            table[used] -= RATE * gradient / np.sqrt(taken[used])
            bias -= RATE * float(error.mean())
    return Model(bias, table.astype(np.float32))


def score_quality(docs: DataFrame, model: Model, text: str = "text", metadata: tuple[str, ...] = (), carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of each row and its score from 0 to 1: how likely the model holds label 1.

    A null text is empty and scored by its form alone, as are white-space texts. ``metadata`` must be that of the fit.
    """
    schema = ", ".join(f"carry{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carry))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, slots, others = features(batch, len(metadata))
            n = words.counts
            total = model.sums(others.ravel()).reshape(*others.shape, -1).sum(axis=1, dtype=np.float64)
            if len(slots):
                held = np.flatnonzero(n)
                sums = np.add.reduceat(model.sums(slots), words.first[held], dtype=np.float64)
                total[held, :-1] += sums[:, :-1] / n[held, None]
                total[held, -1] += sums[:, -1] / np.square(n[held].astype(np.float64))
            z = model.bias + total[:, 0] + (np.square(total[:, 1:-1]).sum(axis=1) - total[:, -1]) / 2
            yield pa.RecordBatch.from_arrays([*(batch.column(f"carry{i}") for i in range(len(carry))), pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], names=[*(f"carry{i}" for i in range(len(carry))), "score"])

    return _prepared(docs, text, metadata, carry).mapInArrow(run, f"{schema}, score double").toDF(*carry, "score")
