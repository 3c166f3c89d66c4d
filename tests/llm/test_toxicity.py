"""Severity grading: held-out accuracy on invented words, ordered grades and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm.toxicity import fit_severity, grade_documents, keep_civil, train_severity

CALM = ["river", "stone", "window", "garden", "paper", "music", "winter", "bread", "letter", "cloud"]


def corpus(n, seed):
    """Invented texts; words that start with "grumbo" stand for insults, with endings not seen before."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(CALM, k=rng.randint(5, 60))
        bad = i % 4 == 0
        for _ in range(rng.randint(1, 4) if bad else 0):
            words.insert(rng.randrange(len(words)), "Grumbo" + "".join(rng.choices("aeiklmnst", k=5)) + rng.choice(["", ","]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(bad)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = corpus(400, 1)
    return train_severity(spark.createDataFrame(docs, "doc_id long, text string, toxic string"),
                          spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, toxic int"))


def test_unseen_documents_are_graded_right(spark, model):
    docs, labels = corpus(200, 2)
    found = grade_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"), model).collect()
    assert {r.doc_id for r in found if r.toxic} == {i for i, bad in labels if bad}


def test_odd_rows_are_clean_and_keep_their_columns(spark, model):
    rows = [(1, None, 1), (2, "", 2), (None, "river", 3), (4, "river " * 100_000, 4), (4, "river " * 100_000, 4),
            (5, "grumbolina stone", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    assert sorted(r.severity for r in keep_civil(docs, model).collect()) == [1, 2, 3, 4, 4]
    assert keep_civil(docs, model).columns == docs.columns
    assert grade_documents(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "grumbo")], "doc_id long, text string")
    model = train_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not grade_documents(docs, model).first().toxic


def test_grades_share_weights_across_ordered_thresholds():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 600)
    features = [np.array([0, *([1] if g >= 1 else []), *([2] if g >= 2 else [])]) for g in grades]
    model = fit_severity(features, grades)
    score = np.array([sum(model.weights.get(int(f), 0.0) for f in x) for x in features])
    assert (np.diff(model.thresholds) > 0).all()
    assert ((model.above(score) >= 0.5).sum(axis=1) == grades).mean() > 0.95
