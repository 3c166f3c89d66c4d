"""Near duplicates against all pairs compared one by one, on families of edited copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm import near_duplicates as module
from pitwall.llm.components import components
from pitwall.llm.near_duplicates import find_near_duplicates, keep_one_of_each


def by_hand(rows, width, percent):
    sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (a, x) in enumerate(sets):
        for j, (b, y) in enumerate(sets[:i]):
            if a is not None and b is not None and x and 100 * len(x & y) >= percent * len(x | y) and y:
                root[find(i)] = find(j)
    least = {}
    for i, (a, _) in enumerate(sets):
        if a is not None:
            least[find(i)] = min(a, least.get(find(i), a))
    return sorted(((a, len(x), None if a is None else least[find(i)]) for i, (a, x) in enumerate(sets)), key=str)


def families(seed, sizes, edits, common=0):
    """Invented texts: each family is one text with some of its words replaced, over and over."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(common)]
    rows, doc_id = [], 0
    for size in sizes:
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([12, 40, 90, 200]))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((doc_id, " ".join(words + passage), "x"))
            doc_id += 3
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("width", "percent", "common", "group"), [(3, 90, 0, 256), (5, 80, 60, 8)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, width, percent, common, group):
    monkeypatch.setattr(module, "GROUP", group)
    rows = families(1, [1] * 40 + [2] * 20 + [7] * 6 + [60], 4, common)
    rows += [(10_000, "Same Words Here Now", "x"), (10_001, "same words\there  now", "x"), (10_002, "two words", "x"),
             (10_003, "TWO words", "x"), (10_004, "", "x"), (10_005, None, "x"), (None, "same words here now", "x"),
             (10_006, "again " * 60_000, "x"), (10_006, "again " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(6)
    found = find_near_duplicates(docs, width, percent).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    rows = families(2, [1, 3, 5], 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    kept = keep_one_of_each(docs, 3, 80)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in by_hand(rows, 3, 80)}


def test_rows_that_share_an_id_are_told_apart_by_their_texts(spark):
    text = lambda name, last="end": " ".join([f"{name}{i}" for i in range(60)] + [last])
    rows = [(1, text("a")), (5, text("a", "fin")), (5, text("b")), (7, text("c")), (7, text("c", "fin")),
            (9, text("d")), (9, text("d")), (11, ""), (11, ""), (None, text("a")), (None, text("a"))]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [
        (0, "a0"), (0, "a0"), (1, "a0"), (5, "b0"), (7, "c0"), (9, "d0"), (11, ""), (11, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_near_duplicates(docs).count() == 0 and keep_one_of_each(docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (260, 259), (259, 260)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(200, 261)}}


def test_few_unrelated_sets_share_a_signature():
    rng = random.Random(5)
    signatures, seen = module.Signatures(80), {}
    sets = [np.unique(np.array([rng.getrandbits(64) for _ in range(rng.randint(60, 900))], np.uint64)) for _ in range(800)]
    for tokens in sets:
        for key in signatures.sign(tokens).tolist():
            seen[key] = seen.get(key, 0) + 1
    assert sum(n * (n - 1) // 2 for n in seen.values()) < len(sets)
