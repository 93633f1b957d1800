"""Index entries of the near-duplicate join: linked sets always meet, and long texts bring few entries."""

import random

import numpy as np
import pytest

from lineorder.llm.near_duplicates import index_entries, near_duplicate_groups


@pytest.mark.parametrize("percent", [30, 80, 85])
@pytest.mark.parametrize("frequent", [1, 4, 1000])
def test_linked_sets_share_an_entry(percent, frequent):
    pick = random.Random(percent + frequent)
    met = 0
    for _ in range(400):
        size = pick.choice([1, 2, 3, 7, 9, 16, 33, 60, 300])
        held = {k: pick.choice([2, 3, 4, 5, 2000]) for k in pick.sample(range(1 << 62), 2 * size + 5)}
        keys = list(held)
        a = set(keys[:size])
        lost = pick.randint(0, max(1, size * (100 - percent) // 100))
        b = set(keys[lost : size + pick.randint(0, 1 + size // 9)])
        if not b or 100 * len(a & b) < percent * len(a | b):
            continue
        met += 1
        found = [index_entries(np.array(sorted(s), np.uint64), np.array([held[k] for k in sorted(s)]), percent, frequent) for s in (a, b)]
        assert np.intersect1d(*found).size
    assert met > 50


@pytest.mark.parametrize("size", [2000, 19_000])
def test_entries_stay_in_proportion_to_the_prefix(size):
    keys = np.random.default_rng(size).integers(0, 1 << 63, size, np.uint64)
    below, above = (index_entries(keys, np.full(size, held), 85, 1000) for held in (1000, 1001))
    assert len(below) == size * 15 // 100 + 1
    assert len(above) < 8 * len(below)


def test_long_text_on_both_sides_of_the_switch(spark):
    """Made-up texts: near copies of a long one, and a passage of five words that all of them hold."""
    pick = random.Random(4)
    long = [f"w{pick.randrange(10**9)}" for _ in range(19_000)]
    rows = [(i, " ".join([*long[:i], "other", *long[i + 1 :], "a", "b", "c", "d", "e"])) for i in range(4)]
    rows += [(i, f"only {i} here a b c d e") for i in range(4, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (3, 4, 8, 9):
        found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, frequent=frequent).collect()}
        assert found == {i: 0 if i < 4 else i for i in range(9)}
