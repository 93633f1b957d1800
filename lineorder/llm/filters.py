"""Bloom filters of a fixed size that many tasks fill and every task can hold.

A key has two places in a filter. Tasks send the places they have filled, packed and cut into parts, and
the parts are merged by key, so no task sees more than a few parts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineorder.llm.exchange import pack, steps, unpack

#: Filters are merged in parts of so many places.
PART = 1 << 20
MARKS = "part long, places binary, again binary"


def places_of(keys: np.ndarray, size: int) -> np.ndarray:
    """The two places of each key in a filter of ``size`` places."""
    return np.stack([keys % np.uint64(size), (keys >> np.uint64(32)) % np.uint64(size)]).astype(np.int64)


def is_marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter of packed bits may hold each key."""
    at = places_of(keys, len(bits) * 8)
    return ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=0)


def marks(places: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """Ascending distinct places as rows of :data:`MARKS`; ``again`` says which were filled more than once."""
    part, first = np.unique(places // PART, return_index=True)
    cuts = [*first.tolist(), len(places)]
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.RecordBatch.from_arrays([
        pa.array(part, pa.int64()), pa.array([pack(steps((places[a:b] % PART).astype(np.uint64))) for a, b in spans], pa.binary()),
        pa.array([pack(again[a:b].astype(np.uint8)) for a, b in spans], pa.binary())], names=["part", "places", "again"])


def seen_twice(filled: DataFrame, size: int) -> np.ndarray:
    """Merge rows of :data:`MARKS` into the packed bits of the places that were filled more than once."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                seen, more = (f.setdefault(row["part"], np.zeros(PART, bool)) for f in (once, twice))
                at = np.cumsum(unpack(row["places"], np.uint64)).astype(np.int64)
                more[at] |= seen[at] | unpack(row["again"], np.uint8).astype(bool)
                seen[at] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int64()), pa.array([np.packbits(b).tobytes() for b in twice.values()], pa.binary())],
                                         names=["part", "bits"])

    bits = np.zeros((size // PART, PART // 8), np.uint8)
    for row in filled.repartition("part").mapInArrow(merge, "part long, bits binary").collect():  # size / 8 bytes
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()
