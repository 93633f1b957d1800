"""Word positions and rolling hashes of a whole Arrow column of texts, as numpy arrays.

Operators that look at every word of a corpus call these inside ``mapInArrow`` tasks. A text is
handled as its UTF-8 bytes. White space is ASCII, so a word boundary never falls inside a character.
Batches are cut into pieces of whole texts, which bounds a task's memory by :data:`PIECE_BYTES` or
by the longest single text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 3 << 20
#: Odd multiplier of the hashes over bytes and over words.
STEP = np.uint64(0xD6E8FEB86659FD93)


def white_space() -> np.ndarray:
    """Byte table: True for space and the controls from tab to carriage return."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def not_letter_or_digit() -> np.ndarray:
    """Byte table: True for every ASCII byte but digits and lower-case letters."""
    table = np.zeros(256, bool)
    table[:0x80] = True
    table[0x30:0x3A] = False
    table[0x61:0x7B] = False
    return table


def lower_case() -> np.ndarray:
    """Byte table that maps A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * STEP
    h ^= h >> np.uint64(32)
    h *= STEP
    h ^= h >> np.uint64(32)
    return h


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of at most ``limit`` text bytes; a longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            base = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


@cache
def keep_freed_memory() -> None:
    """Have this process keep some freed memory for its next arrays; faulting in new pages costs more than hashing.

    Workers outlive their tasks, so what they keep is bounded: it is missing to whatever runs next.
    """
    libc = ctypes.CDLL(None)
    if hasattr(libc, "mallopt"):
        libc.mallopt(-3, 32 << 20)  # M_MMAP_THRESHOLD
        libc.mallopt(-1, 128 << 20)  # M_TRIM_THRESHOLD: more than this is given back,
        libc.mallopt(-2, 64 << 20)  # M_TOP_PAD: but for this


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more entry for the end). Null is empty."""
    keep_freed_memory()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(column.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``data[start:end]``, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))  # the eight bytes from each place
    size = end - start
    h = mix(size.astype(np.uint64) + STEP)
    left = np.arange(len(start))
    at, rest = start, size
    while len(left):
        unused = np.uint64(8) * np.maximum(8 - rest, 0).astype(np.uint64)
        part = np.where(rest > 0, eight[at] << np.minimum(unused, np.uint64(63)), np.uint64(0))
        h[left] = mix(h[left] * STEP + part)
        more = rest > 8
        left, at, rest = left[more], at[more] + 8, rest[more] - 8
    return h


@dataclass
class Words:
    """The words of several texts. ``first[d]`` is the number of the first word of text ``d``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def window_starts(self, length: int) -> np.ndarray:
        """Numbers of the words at which ``length`` words of one text begin."""
        n = len(self.start)
        left = np.repeat(self.first[1:], self.counts) - np.arange(n)
        return np.flatnonzero(left >= length)


def words_of(column: pa.Array, lower: bool = False, separators: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that ``separators`` (white space, if not given) does not mark."""
    data, offsets = text_bytes(column)
    if lower:
        data = lower_case()[data]
    inside = ~(white_space() if separators is None else separators)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def window_hashes(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each of ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(values) - length + 1
    h = values[:n].copy()
    for j in range(1, length):
        h *= STEP
        h += values[j : n + j]
    return mix(h[starts])


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Mask over ``n`` items: True where a run of ``length`` items from one of ``starts`` lies."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:n]) > 0


def kept_word_texts(words: Words, keep: np.ndarray) -> pa.LargeStringArray:
    """For each text, its words marked in ``keep``, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1
    before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    gaps = np.ones(len(start), np.int64)  # the space after each word, but for a text's last
    gaps[before[1:][np.diff(before) > 0] - 1] = 0
    ends = np.cumsum(end - start + gaps)
    joined = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[(ends - 1)[gaps > 0]] = False
    joined[letters] = words.data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    cuts = np.concatenate([[0], ends])[before].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(before) - 1, pa.py_buffer(cuts), pa.py_buffer(joined))
