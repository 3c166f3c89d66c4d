"""The language model against a dictionary version, and as a probability distribution."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pitwall.llm import language_model as module
from pitwall.llm.language_model import END, Words, discounts, score_documents, train


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    made = []
    for i in range(300):
        at, text = rng.randrange(40), []
        for _ in range(rng.randint(0, 60)):
            text.append(words[at])
            at = (at * 7 + rng.choice([1, 1, 1, 2, 5])) % 40
        made.append((i, " ".join(text), "x"))
    return [*made, (1000, None, None), (1001, "", "x"), (None, "W1 w2", "x"), (1002, "unknown words é", "x"),
            (1003, "w3 " * 40_000, "x"), (1003, "w3 " * 40_000, "x")]


def by_hand(rows, texts):
    """Interpolated modified Kneser-Ney over dictionaries."""
    split = lambda t: [*(t or "").encode().lower().split(), None]
    both = Counter(p for t in texts for w in [split(t)] for p in zip(["start", *w], w))
    count, types, context = Counter(), Counter(), Counter()
    for (v, w), c in both.items():
        count[w] += c
        types[w] += 1
        context[v] += c
    of = lambda c: [sum(x == k for x in c.values()) for k in (1, 2, 3, 4)]
    d2, d1 = discounts(*of(both)), discounts(*of(types))
    cut = lambda d, c: d[min(c, 3) - 1] if c else 0
    all_types, n, v = len(both), sum(count.values()), len(count)
    spare = sum(cut(d1, c) for c in types.values()) / all_types
    back = Counter()
    for (a, _), c in both.items():
        back[a] += cut(d2, c)

    def p(a, w):
        low = (types[w] - cut(d1, types[w])) / all_types + spare / (v + 1)
        return low if not context[a] else (both[a, w] - cut(d2, both[a, w]) + back[a] * low) / context[a]

    out = []
    for doc_id, text, *_ in rows:
        w = split(text)
        out.append((doc_id, len(w), sum(count[x] > 0 for x in w), n, sum(math.log10((count[x] + 1) / (n + v + 1)) for x in w),
                    sum(math.log10(p(*x)) for x in zip(["start", *w], w))))
    return out


@pytest.mark.parametrize("chunk", [50, 1_500_000])
def test_scores_are_those_of_the_dictionary_version(spark, monkeypatch, rows, chunk):
    monkeypatch.setattr(module, "CHUNK_TOKENS", chunk)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    held = [r for r in rows if r[0] is not None and crc32(str(r[0]).encode()) % 7 == 2]
    model = train(docs.where(~module._held_out()))
    found = sorted(score_documents(docs, model).collect(), key=str)
    assert {r.doc_id for r in found if r.held_out} == {r[0] for r in held}
    expected = sorted(by_hand(rows, [t for i, t, *_ in rows if (i, t) not in {r[:2] for r in held}]), key=lambda r: str(r[0]))
    for r, e in zip(sorted(found, key=lambda r: str(r.doc_id)), expected, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == e[:4]
        assert np.allclose([r.base_score, r.score], e[4:], rtol=1e-5)


def test_probabilities_sum_to_one(spark, rows):
    model = train(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    words = sorted({w for _, t, _ in rows for w in (t or "").encode().lower().split()})
    names = np.array([Words()._name(w) for w in words] + [int(END), Words()._name(b"never seen")], np.uint64)
    for before in names[[0, 5, -1]]:
        tokens = np.column_stack([np.full(len(names), before), names]).ravel()
        assert abs((10 ** model.score(tokens, np.array([len(tokens)]))[2][1::2]).sum() - 1) < 1e-4


def test_pairs_after_a_frequent_word_are_spread_over_the_shards():
    words = np.random.default_rng(1).integers(0, 1 << 64, 20_000, np.uint64)
    tokens = np.column_stack([np.full(len(words), words[0]), words]).ravel()
    found = module.pairs(tokens, np.array([len(tokens)]))[1::2]
    assert np.bincount(module._shard(found, 20), minlength=20).max() < 1_300


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, train(docs)).count() == 0
