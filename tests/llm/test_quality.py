"""The additive quality model: held-out accuracy, pair effects, odd rows."""

from __future__ import annotations

import random

import numpy as np

from pitwall.llm.quality import MEASURES, fit_additive, measure, score_documents, train_quality

WORDS = ["harbour", "light", "of", "the", "morning", "walked", "slowly", "and", "found", "a", "letter"]


def corpus(n, seed):
    """Invented texts: label 0 is shouted, full of signs or one word over and over."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        text = " ".join(rng.choices(WORDS, k=rng.randint(20, 200)))
        good = i % 3 != 0
        if not good:
            text = rng.choice([text.upper() + "!!", text.replace(" ", " ### "), "spam " * len(text.split())])
        docs.append((i, text, "1"))
        labels.append((i, int(good)))
    return docs, labels


def test_held_out_documents_are_scored_right(spark):
    docs, labels = corpus(600, 3)
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = train_quality(table, spark.createDataFrame([*labels, (None, 1), (7000, None)], "doc_id long, quality int"))
    truth = dict(labels)
    held = [r for r in score_documents(table, model).collect() if r.held_out]
    assert len(held) > 80
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:3000], y[:3000], pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_odd_rows_get_a_score_and_no_labels_a_constant(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "text"), (4, "x" * 300_000), (4, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    found = score_documents(docs, model).collect()
    assert len(found) == 6 and {r.score for r in found} == {0.5}
    assert score_documents(docs.limit(0), model).count() == 0
    assert len(measure(b"a")) == len(measure(b"")) == len(MEASURES)
