"""Ranked search against a plain reading of the score on small made-up texts."""

import math
import re
from collections import Counter, defaultdict

import pytest

from lineorder.llm import lexical_search
from lineorder.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(texts, items, top=10):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in texts]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture
def items(texts):
    return [("a", texts[3][1]), ("b", texts[7][1].upper()), ("c", "karaka unheard-of Sura"), ("d", None), ("e", " ,"), (None, "one x日n"), ("f", "unheard")]


@pytest.mark.parametrize("held", [1, 50, 10**6])
def test_ranks(spark, documents, texts, items, held, monkeypatch):
    monkeypatch.setattr(lexical_search, "HELD_POSTINGS", held)
    asked = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    found = rank_documents(documents, asked).collect()
    assert sorted(map(tuple, found), key=repr) == sorted((row for item in items for row in ranked(texts, [item])), key=repr)


def test_blocks_of_queries(spark, documents, texts, items, monkeypatch):
    whole = sorted(map(tuple, rank_documents(documents, spark.createDataFrame(items, "item_id string, text string")).collect()), key=repr)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    assert sorted(map(tuple, rank_documents(documents, spark.createDataFrame(items, "item_id string, text string")).collect()), key=repr) == whole


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "ka ka"), (5, "ka ka"), (5, "ka ka"), (9, "lo")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "ka")], "item_id long, text string")
    found = sorted((r.rank, r.doc_id) for r in rank_documents(docs, items).collect())
    assert found == [(1, 5), (2, 5), (3, None)]
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []


def test_strata_that_cannot_reach_are_left_out():
    import numpy as np

    queries = lexical_search.Queries(np.array([0]), np.array([0, 1]), np.array([1000]))
    best = lexical_search.Best(1, 2)
    norms = np.repeat(np.arange(10, 110), 5)
    visits = lexical_search.search_strata(best, queries, norms, np.arange(500), np.arange(501), np.zeros(500, np.int64), np.ones(500, np.int64))
    assert best.ids[0].tolist() == [0, 1]
    assert visits == 1
