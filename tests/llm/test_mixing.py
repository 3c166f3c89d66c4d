"""Mixing: domain shares of mixed texts, fitted totals against their targets, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm.mixing import (
    _copies, _rates, fit_rates, mix_documents, rate_documents, smoothed_weights, train_domains,
)

WORDS = {"en": "the house stands quietly near our river".split(), "de": "das haus steht ruhig am fluss bei uns".split(),
         "fr": "cette maison est tranquille au bord de eau".split()}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        lang = rng.choices(["en", "de", "fr"], [0.7, 0.2, 0.1])[0]
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randint(20, 400))), lang, 1.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rate double")


def test_a_mixed_text_belongs_to_both_domains(docs):
    model = train_domains(docs, "lang")
    text = " ".join(WORDS["de"] * 20 + WORDS["en"] * 20)
    [(_, shares)] = model.posteriors([text])
    found = dict(zip(model.names, shares))
    assert 0.35 < found["de"] < 0.65 and 0.35 < found["en"] < 0.65 and found["fr"] < 0.1


@pytest.mark.parametrize("weights", [{"en": 0.5, "de": 0.3, "fr": 0.2}, {"en": 1 / 3, "de": 1 / 3, "fr": 1 / 3}])
def test_expected_tokens_match_the_targets(docs, weights):
    rows = rate_documents(docs, "lang", weights).collect()
    totals = {d: sum(r.rate * r.n_tokens * r.shares[d] for r in rows) for d in weights}
    drawn = {d: sum(r.copies * r.n_tokens * r.shares[d] for r in rows) for d in weights}
    for domain, weight in weights.items():
        assert abs(totals[domain] / sum(totals.values()) - weight) < 0.01
        assert abs(drawn[domain] / sum(drawn.values()) - weight) < 0.05
    assert min(r.rate for r in rows) >= 0


def test_rows_are_repeated_and_none_is_lost(docs):
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert set(ids) == set(range(900)) and len(ids) > 900


def members_of(spark, counts):
    """Documents of 100 tokens: so many for each tuple of domain shares."""
    rows = [(100, [float(s) for s in shares]) for shares, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "n_tokens long, shares array<double>").coalesce(2), np.array([s for _, s in rows])


def test_a_rare_domain_reaches_its_target(spark):
    members, shares = members_of(spark, {(1, 0, 0): 9700, (0, 1, 0): 290, (0, 0, 1): 10})
    weights = smoothed_weights(shares.sum(axis=0))
    totals = _rates(shares, fit_rates(members, weights))[0] @ shares
    assert np.allclose(totals / totals.sum(), weights, rtol=0.005)


def test_mixed_texts_cost_no_document_of_the_large_domain(spark):
    members, shares = members_of(spark, {(1, 0): 850, (0.5, 0.5): 100, (0, 1): 50})
    weights = smoothed_weights(shares.sum(axis=0))
    rates = _rates(shares, fit_rates(members, weights))[0]
    assert _copies(rates, np.zeros(len(rates))).min() == 1
    assert np.allclose(rates @ shares / (rates @ shares).sum(), weights, rtol=0.005)


def test_targets_out_of_reach_are_an_error(spark):
    members, _ = members_of(spark, {(1, 0): 90, (0.5, 0.5): 10})
    with pytest.raises(ValueError, match="no document rates"):
        fit_rates(members, np.array([0.2, 0.8]), rounds=3)


def test_a_domain_without_weight_shrinks(docs):
    rows = rate_documents(docs, "lang", {"en": 0.5, "de": 0.5}).collect()
    totals = {d: sum(r.rate * r.n_tokens * r.shares[d] for r in rows) for d in WORDS}
    assert totals["fr"] < 0.02 * totals["en"] and abs(totals["en"] / totals["de"] - 1) < 0.01


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (None, "the house", "en"), (4, "das haus " * 50_000, "de"), (5, "a", None),
            (5, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert rate_documents(docs).count() == 6
    assert rate_documents(docs.limit(0)).count() == 0
    assert mix_documents(docs.limit(0)).count() == 0
    assert np.isclose(sum(rate_documents(docs.drop("lang").withColumn("lang", docs.text.substr(0, 0))).first().shares.values()), 1)
