"""Piece encoding: exact round trips, and chunks against whole texts and a brute-force search."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pytest

from pitwall.llm.pieces import BYTE_SCORE, Pieces, default_model, multiply, overhangs, scan, tokenize, encode_documents

SYLLABLES = ["the", "ab", "  ", " ", "in", "ing", "日", "\n", "é", "tion", "xyz", "▁", "\t", "😀"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(default_model())


def texts(n, spaces=True):
    rng = random.Random(n)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 60))) for _ in range(n)]
    return made if spaces else [t.replace(" ", "") or "x" for t in made]


def total(pieces, ids):
    spelled = [pieces.spelled[i].decode("utf-8", "ignore") for i in ids]
    return sum(pieces.scores.get(s, BYTE_SCORE) for s in spelled)


def test_whole_texts_get_the_best_score(pieces):
    for text in texts(60):
        whole = " " + text

        @lru_cache(None)
        def best(at, whole=whole):
            if at == len(whole):
                return 0
            found = [pieces.scores[whole[at:j]] + best(j) for j in range(at + 1, min(len(whole), at + pieces.reach) + 1)
                     if whole[at:j] in pieces.scores]
            if whole[at] not in pieces.scores:
                found.append(BYTE_SCORE * len(whole[at].encode()) + best(at + 1))
            return max(found)

        ids = pieces.encode(text)
        assert pieces.decode(ids.tolist()) == text
        assert total(pieces, ids) == best(0)


@pytest.mark.parametrize("spaces", [True, False])
@pytest.mark.parametrize("size", [17, 20, 33])
def test_chunks_are_as_good_as_the_whole(pieces, spaces, size):
    for text in texts(60, spaces):
        whole = " " + text
        cuts = [(whole[k:k + size + pieces.reach - 1], min(size, len(whole) - k)) for k in range(0, len(whole), size)]
        states = overhangs(np.array([pieces.transfer(*c) for c in cuts]))
        ids = np.concatenate([pieces.encode_chunk(*c, *states[k:k + 2]) for k, c in enumerate(cuts)]).tolist()
        assert pieces.decode(ids) == text
        assert total(pieces, ids) == total(pieces, pieces.encode(text))


def test_scan_gives_all_prefix_products():
    matrices = np.random.default_rng(0).integers(-50, 0, (7, 3, 3))
    prefix = matrices[0]
    for k, found in enumerate(scan(matrices)):
        prefix = prefix if k == 0 else multiply(prefix[None], matrices[k][None])[0]
        assert (found == prefix).all()


def test_documents_of_every_length_come_back(spark, pieces):
    rows = [(1, None), (2, ""), (3, "a  b "), (4, "word " * 9000), (5, "x" * 40_000), (5, "x" * 40_000), (None, "日本" * 20_000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, tokens string")
    found = tokenize(docs).collect()
    assert len(found) == len(rows) and all(r.restored and r.n_tokens == len(r.tokens) for r in found)
    assert {r.doc_id: r.n_tokens for r in found}[4] == len(pieces.encode("word " * 9000))
    assert encode_documents(docs.limit(0), pieces).count() == 0
