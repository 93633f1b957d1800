"""Token counts without tokenizing every word.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges the bytes of each one
by itself, so a text's count is the sum over its pre-tokens. Most pre-tokens are vocabulary strings.
Which of these encode alone as one token is proved before the scan, by encoding the whole vocabulary
once. While scanning, such pre-tokens count as one without any merging; only the rest are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineorder.llm.textarrays import pieces

#: The tokenizer's published rule for cutting a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Merged pre-tokens a worker remembers; when full it starts anew, which bounds its memory.
REMEMBERED = 400_000


def _letters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def single_token_strings(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that are one pre-token and that the tokenizer encodes as one token."""
    import regex
    from tokenizers import Tokenizer

    tokenizer, letters, cut = Tokenizer.from_str(tokenizer_json), _letters_of_bytes(), regex.compile(PRE_TOKENS)
    strings = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(letters[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character: never a whole pre-token
        if cut.fullmatch(text):
            strings.append(text)
    coded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, c in zip(strings, coded, strict=True) if len(c.ids) == 1]


class _Counts(dict):
    """Tokens of each pre-token met so far, over the proven single-token strings."""

    def __init__(self, tokenizer, single: list[str]):
        super().__init__(dict.fromkeys(single, 1))
        self.tokenizer, self.single = tokenizer, single

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.single) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.single, 1))
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str):
    """Function from a text to its number of tokens; made once per worker."""
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    counts, cut = _Counts(tokenizer, single_token_strings(tokenizer_json)), regex.compile(PRE_TOKENS)
    special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
    apart = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(text: str) -> int:
        parts = apart.split(text) if apart and apart.search(text) else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, cut.findall(p))) for p in parts)

    return count


def check_tokenizer(tokenizer_json: str) -> None:
    """Refuse a tokenizer that cuts or changes texts in another way than this module does."""
    spec = json.loads(tokenizer_json)
    cutter = spec.get("pre_tokenizer") or {}
    plain = (spec["model"]["type"] == "BPE" and spec.get("normalizer") is None and cutter.get("type") == "ByteLevel"
             and not cutter.get("add_prefix_space") and cutter.get("use_regex", True))
    stripped = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
    if not plain or stripped:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, text: str = "text",
                 carry: tuple[str, ...] = ("doc_id",), limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: the columns in ``carry``, n_bytes, n_tokens and over_limit.

    ``tokenizer_path`` is a tokenizer file of the ``tokenizers`` library that the driver can read;
    by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR. Tokens are those of a plain
    encoding: no begin or end tokens, and a special token's string inside a text is that token.
    A null text counts as empty, with no tokens. Other columns are ignored. No row is shuffled.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    check_tokenizer(spec)
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a file of fixed size
    source = docs.select(*carry, docs[text].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in pieces(batches, "__text"):
            texts = [t or "" for t in batch.column("__text").to_pylist()]
            n = np.fromiter(map(count, texts), np.int64, len(texts))
            size = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(size), pa.array(n), pa.array(n > limit)],
                                             names=[*carry, "n_bytes", "n_tokens", "over_limit"])

    kept = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in carry)
    return source.mapInArrow(run, f"{kept}, n_bytes long, n_tokens long, over_limit boolean")
