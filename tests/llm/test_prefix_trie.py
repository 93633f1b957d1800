"""The trie against a plain reading of every prefix of small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from lineorder.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int, k1 string"


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def frame(spark, conversations):
    rows = [(conv, i, role or None, text or None, 1, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_every_node(spark, block_turns):
    pick = random.Random(block_turns)
    said = ["", "ja", "né", "a longer turn of text"]
    conversations = {i: [(pick.choice(["user", ""]), said[min(pick.randrange(9), 3)]) for _ in range(pick.randrange(12))] for i in range(40)}
    conversations |= {2000 + i: conversations[i] for i in range(0, 40, 3)}  # copies
    conversations |= {5000 + i: [*conversations[3], *conversations[i]] for i in range(9)}  # continued ones
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_trie(frame(spark, conversations), ids, block_turns).collect()
    assert {tuple(r) for r in found} == expected(conversations)
    assert len(found) == len(expected(conversations))


def test_odd_rows(spark):
    rows = [(7, None, "user", "a", 1, ""), (7, 1, None, None, 1, ""), (7, 1, None, None, 1, ""), (8, 0, "user", "a", 1, ""), (None, 0, "user", "a", 1, "")]
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.saved_tokens) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(7, 0): (2, 1, 1), (7, 1): (2, 1, 1), (7, 2): (1, 1, 0), (7, 3): (1, 0, 0)}


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(4,), (10,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]
