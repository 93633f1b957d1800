"""The classifier against a plain sum over pairs, and on held-out texts that are made up."""

import random

import numpy as np
import pytest

from lineorder.llm import quality_model
from lineorder.llm.quality_model import FACTORS, SLOTS, Model, fit_quality_model, score_quality

SCHEMA = "doc_id long, text string, good int, band string, score int, carry0 string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; bad texts are in capitals, full of symbols, or one word over and over."""
    pick = random.Random(3)
    vocabulary = ["ka", "lora", "mével", "tin", "suo", "than", "日", "ever"]
    rows = []
    for i in range(900):
        text = " ".join(pick.choices(vocabulary, k=pick.randint(5, 60)))
        good = int(i % 5 > 0)
        if not good:
            text = pick.choice([text.upper() + "!!", text.replace(" ", "$%& "), "tin " * 30])
        rows.append((i, text, good if i % 50 else None, "x", 0, ""))
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_texts(labelled):
    model = fit_quality_model(labelled, labelled.where("doc_id % 3 <> 1"), "good", metadata=("band",))
    scored = score_quality(labelled.drop("good"), model, metadata=("band",)).collect()
    assert len(scored) == 900
    held_out = [r for r in scored if r.doc_id % 3 == 1]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 > 0) for r in held_out]) > 0.97


def test_score_is_the_sum_over_all_pairs(spark):
    pick = np.random.default_rng(1)
    model = Model(0.3, pick.normal(0, 0.3, (SLOTS, FACTORS + 1)).astype(np.float32))
    docs = spark.createDataFrame([(1, "Ka lo, ka! 7", None, "b", 0, ""), (2, "", None, None, 0, "")], SCHEMA)
    found = {r.doc_id: r.score for r in score_quality(docs, model, metadata=("band",)).collect()}
    prepared = quality_model._prepared(docs, "text", ("band",), ("doc_id",)).toArrow()
    for i, batch in enumerate(prepared.to_batches(max_chunksize=1)):
        _, slots, others = quality_model.features(batch, 1)
        have = [(slot, 1 / len(slots)) for slot in slots] + [(slot, 1.0) for slot in others[0]]
        z = model.bias + sum(model.table[s, 0] * x for s, x in have)
        z += sum(x * y * float(model.table[s, 1:] @ model.table[t, 1:]) for n, (s, x) in enumerate(have) for t, y in have[:n])
        assert found[i + 1] == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-5)


def test_odd_rows(spark, labelled):
    model = fit_quality_model(labelled.union(labelled), labelled, "good", sample_rows=200)
    odd = spark.createDataFrame([(None, None, 1, None, 0, ""), (2, "", 1, None, 0, ""), (2, " \n", 1, None, 0, ""), (3, "ka " * 200_000, 1, None, 0, "")], SCHEMA)
    scores = score_quality(odd, model, carry=("doc_id", "score"))
    assert scores.columns == ["doc_id", "score", "score"]
    assert all(0 <= r[2] <= 1 for r in scores.collect())
    untaught = fit_quality_model(labelled, labelled.where("good is null"), "good")
    assert {r.score for r in score_quality(odd, untaught).collect()} == {0.5}
    assert score_quality(odd.limit(0), model).collect() == []


def test_same_rows_give_the_same_model(labelled):
    one, two = (fit_quality_model(labelled.repartition(n), labelled.repartition(n), "good", sample_rows=150) for n in (1, 5))
    assert one.bias == two.bias
    assert np.array_equal(one.table, two.table)
