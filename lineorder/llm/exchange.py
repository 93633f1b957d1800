"""Questions to a whole corpus: what does a key that this document holds amount to everywhere?

Several operators need, for very many 64-bit keys of every document (hashes of its word windows,
say), one value gathered from all documents: a count, or the smallest document that holds the key.
A Spark row per key would cost many times the text, so keys travel packed:

1. Documents are dealt into blocks of bounded size by a hash of their content.
2. A block sends each of its distinct keys once, with a value combined over the block. Keys that are
   frequent everywhere so cost a group no more than one entry a block.
3. Keys meet in groups by hash range (or in groups the caller chooses). Each group combines values
   and answers every block in the order in which it asked.
4. Answers return to their blocks, where the texts are again at hand.

Every step is a Spark exchange by key with a deterministic function, so lost tasks can be redone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block, on average. A longer document makes a longer block.
BLOCK_BYTES = 8 << 20
#: Text bytes per group of keys, on average; a key stands for six bytes or more.
GROUP_BYTES = 12 << 20

ASKED = "group long, block long, keys binary, values binary"
_CODEC = "zstd"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes; small or slowly growing values take little room."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec=_CODEC, asbytes=True) if len(values) else b""


def unpack(data: bytes, dtype: type) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype)
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = pa.decompress(data[8:], decompressed_size=n * size, codec=_CODEC, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, n).T).view(dtype).ravel()


def steps(keys: np.ndarray) -> np.ndarray:
    """Differences of ascending keys."""
    return np.diff(keys, prepend=np.uint64(0))


@dataclass
class Corpus:
    """Documents dealt into blocks. ``rows`` has the columns block, __sum, __text and the carried ones."""

    rows: DataFrame
    blocks: int
    groups: int
    carry: tuple[str, ...]


def deal(docs: DataFrame, text: str, carry: tuple[str, ...]) -> Corpus:
    """Deal the documents into blocks by a hash of the carried columns and the text."""
    source = docs.select(*carry, docs[text].alias("__text"))
    size = source.agg(F.sum(F.octet_length("__text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    content = F.xxhash64(*carry, "__text")
    rows = source.select(F.pmod(content, F.lit(blocks)).alias("block"), content.alias("__sum"), "__text", *carry)
    return Corpus(rows, blocks, size // GROUP_BYTES + 1, carry)


@dataclass
class Question:
    """A block's distinct keys in order of (group, key), each with the block's own value."""

    keys: np.ndarray
    values: np.ndarray
    groups: np.ndarray | None = None


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """Even hash ranges, ascending with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows in an order that doesn't depend on how they arrived."""
    return table.sort_by([("__sum", "ascending")]).combine_chunks()


def sent(q: Question, block: int, groups: int) -> pa.Table:
    """A question as rows of packed keys, one for each group."""
    of = group_of(q.keys, groups) if q.groups is None else q.groups
    first = np.flatnonzero(np.diff(of.astype(np.int64), prepend=-1))
    cuts = [*first.tolist(), len(of)]
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table({
        "group": pa.array(of[first].astype(np.int64)),
        "block": pa.array(np.full(len(first), block, np.int64)),
        "keys": pa.array([pack(steps(q.keys[a:b])) for a, b in spans], pa.binary()),
        "values": pa.array([pack(q.values[a:b]) for a, b in spans], pa.binary())})


def ask(corpus: Corpus, question: Callable[[pa.Table], Question]) -> DataFrame:
    """Rows (group, block, keys, values) of packed keys, one for each block and group."""
    groups = corpus.groups
    return corpus.rows.groupBy("block").applyInArrow(
        lambda table: sent(question(in_order(table)), table.column("block")[0].as_py(), groups), ASKED)


def gathered(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All keys and values of a group, and how many came from each row of ``table``."""
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    values = [unpack(v, dtype) for v in table.column("values").to_pylist()]
    return np.concatenate(keys), np.concatenate(values), [len(k) for k in keys]


def distinct(keys: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``keys`` (within ``groups``): the order, where each distinct key first stands in it, and each key's place among these."""
    order = np.argsort(keys, kind="stable")
    if groups is not None:
        order = order[np.argsort(groups[order].astype(np.min_scalar_type(int(groups.max(initial=0)))), kind="stable")]
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), place


def over_all(keys: np.ndarray, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """For each entry, the values of its key combined over all entries."""
    order, first, place = distinct(keys)
    return combine.reduceat(values[order], first)[place] if len(keys) else values


def answer(asked: DataFrame, decide: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type = np.int64) -> DataFrame:
    """``decide(keys, values)`` gives a reply for each entry that a group's blocks have sent."""

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending")])  # a group that is worked out again must decide alike
        keys, values, sizes = gathered(table, dtype)
        replies = np.split(decide(keys, values), np.cumsum(sizes)[:-1])
        return pa.table({"block": table.column("block"), "group": table.column("group"), "replies": pa.array([pack(r) for r in replies], pa.binary())})

    return asked.groupBy("group").applyInArrow(meet, "block long, group long, replies binary")


def finish(corpus: Corpus, answers: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, dtype: type) -> DataFrame:
    """``work(block's rows, replies in the order of its question's keys)`` for each block."""

    def receive(table: pa.Table, replies: pa.Table) -> pa.Table:
        parts = replies.sort_by([("group", "ascending")]).column("replies").to_pylist()
        return work(in_order(table), np.concatenate([np.zeros(0, dtype), *(unpack(r, dtype) for r in parts)]))

    return corpus.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(receive, schema)


def carried_schema(corpus: Corpus) -> str:
    return ", ".join(f"`{c}` {corpus.rows.schema[c].dataType.simpleString()}" for c in corpus.carry)
