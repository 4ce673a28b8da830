"""The quality classifier: its pair formula, its features and held-out accuracy."""

import os
from itertools import combinations

import numpy as np
import pytest

from usagelens.llm import quality as Q


def described(texts, metadata=None):
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    return Q.features(np.frombuffer(b"".join(data), dtype=np.uint8), offsets,
                      np.zeros((len(texts), 0)) if metadata is None else np.array(metadata, dtype=float))


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = Q.FactorizationMachine(0.3, rng.normal(0, 0.3, (1 << 17, 5)))
    begins, ids, values = of = described(["The cat, the CAT!\nsat", "", "x " * 50, "Über 12 %% ||"])
    odds = model.terms(of)[0]
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        rows = list(zip(ids[a:b], values[a:b]))
        expected = 0.3 + sum(model.weights[f, 0] * x for f, x in rows) + sum(
            model.weights[f, 1:] @ model.weights[g, 1:] * x * y for (f, x), (g, y) in combinations(rows, 2))
        assert odds[i] == pytest.approx(expected)


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["a b a", "", "Hello, World! 42", "ends here", "x\n\n\ny"]
    begins, ids, values = described(texts)
    for i, text in enumerate(texts):
        _, alone_ids, alone_values = described([text])
        assert ids[begins[i]:begins[i + 1]].tolist() == alone_ids.tolist()
        assert values[begins[i]:begins[i + 1]] == pytest.approx(alone_values)


def test_case_counts_in_statistics_only():
    words = lambda text: sorted(i for i in described([text])[1] if i < Q._WORD_SLOTS)
    assert words("Some WORDS here") == words("some words HERE") and len(words("a a b")) == 2


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()}
    found = Q.quality_job(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [r for r in found if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.98
    assert np.mean([r.predicted == 0 for r in held if labels[r.doc_id] == 0]) > 0.9
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


SCHEMA = "doc_id long, text string, quality int, size int, score string, text_key string"


def test_odd_rows(spark):
    # made-up texts: plain words are good, symbols are bad
    rows = [(i, f"word{i} and more words of it" if i % 3 else f"%% || ## {i} @@ !!", int(i % 3 > 0), i, "x", "y") for i in range(300)]
    rows += [(None, "and more", None, None, None, None), (5, None, 1, None, None, None), (5, None, 1, 2, None, None), (6, "", 0, 1, "", ""),
             (7, "words of it " * 100_000, None, -5, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = Q.train(docs, "quality", ["size"])
    found = Q.score_quality(docs, model, ["size"]).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found if r.doc_id is not None and 8 < r.doc_id}
    assert np.mean([(by_id[i] > 0.5) == (i % 3 > 0) for i in by_id]) > 0.97
    again = Q.train(docs.repartition(5), "quality", ["size"])
    assert np.array_equal(again.weights, model.weights)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = Q.train(none)
    assert Q.score_quality(none, model).count() == 0
    one = spark.createDataFrame([(1, "a", None, 1, "", "")], SCHEMA)
    assert abs(Q.score_quality(one, Q.train(one)).collect()[0].score - 0.5) < 0.1
