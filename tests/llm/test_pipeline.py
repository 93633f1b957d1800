"""Stages of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline
from lineorder.llm import exchange

COLUMNS = "doc_id long, text string, source string, n_chars long"


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture
def stored(spark, tmp_path):
    """Write rows (doc_id, text) as a stage's documents, beside one benchmark item."""
    spark.createDataFrame([(1, prose("item", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def write(rows):
        spark.createDataFrame([(i, text, "web", len(text)) for i, text in rows], COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)

    return write


def test_one_of_many_copies_reaches_the_end(spark, stored):
    text = f"{prose(0)}\n{prose(1)}"
    _, folder = stored([*((i, text) for i in range(12)), *((i, prose(i)) for i in range(20, 25))])
    kept = {(row.doc_id, row.text) for row in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {(0, text), *((i, prose(i)) for i in range(20, 25))}


def test_line_dedup_keeps_a_line_once_without_ids(spark, stored, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 500)  # the documents meet in several blocks
    docs, folder = stored([*((None, f"{prose(i)}\nshared by all") for i in range(12)), *[(7, prose(50))] * 2])
    kept = [row.text for row in corpus_pipeline.line_dedup(spark, docs, folder).collect()]
    assert sum("shared by all" in text for text in kept) == 1
    assert sorted(text.split("\n")[0] for text in kept) == sorted([*(prose(i) for i in range(12)), prose(50), prose(50)])


def test_later_stages_handle_missing_and_repeated_ids(spark, stored):
    leak = f"{prose(3)} {prose('item', 20)}"
    docs, folder = stored([(None, prose(0)), (None, prose(0)), (None, prose(1)), (5, prose(2)), (5, prose(2)), (5, prose(4)), (None, leak), (5, leak)])

    def texts(frame):
        return sorted(row.text for row in frame.collect())

    assert texts(corpus_pipeline.quality_rules(spark, docs, folder)) == texts(docs)
    assert texts(corpus_pipeline.near_duplicates(spark, docs, folder)) == sorted([*map(prose, (0, 1, 2, 4)), leak])
    assert texts(corpus_pipeline.decontamination(spark, docs, folder)) == sorted(map(prose, (0, 0, 1, 2, 2, 4)))
    mixed = corpus_pipeline.source_mixing(spark, docs, folder)  # a single source is taken whole, once
    assert texts(mixed) == texts(docs)
    assert {(row.epoch, row.take_words) for row in mixed.collect()} == {(1, 60), (1, 80)}
