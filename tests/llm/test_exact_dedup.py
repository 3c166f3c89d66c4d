"""Exact dedup against a plain grouping in Python, and the key coding against a round trip."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from pitwall.llm.exact_dedup import drop_exact_copies, find_exact_copies
from pitwall.llm.exchange import golomb_decode, golomb_encode

ROWS = [(1, "a b", "x"), (2, "a b", None), (3, "a b ", "x"), (4, None, "y"), (5, "", None), (6, "é", "x"),
        (7, "é", "x"), (8, "long " * 50_000, "x"), (9, "long " * 50_000, "x"), (None, "a b", "x"),
        *[(i, "copied by many", "z") for i in range(100, 400)]]


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i, text] = (i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return sorted(map(str, out.values()))


@pytest.mark.parametrize("values", [[], [0], [5, 6, 7], [0, 2**47], [2**64 - 9, 2**64 - 1], list(range(0, 10**6, 7))])
def test_coded_keys_come_back(values):
    keys = np.array(values, np.uint64)
    assert golomb_decode(golomb_encode(keys)).tolist() == values


def test_dense_keys_take_less_room_than_plain_ones():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**48, 100_000).astype(np.uint64))
    assert len(golomb_encode(keys)) < 8 * len(keys) / 1.8


def test_copies_are_found_as_by_hand(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(5)
    assert sorted(str(tuple(r)) for r in find_exact_copies(docs).collect()) == by_hand(ROWS)


def test_one_row_of_each_text_is_left_with_all_columns(spark):
    rows = [*ROWS, (9, "long " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, suspect string")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r[1] or "" for r in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
