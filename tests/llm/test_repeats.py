"""Repeated passages against a dictionary of all 100-byte strings in document order."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pitwall.llm import repeats as module
from pitwall.llm.repeats import LENGTH, IndexFamily, anchors, remove_repeats


def by_hand(rows):
    seen, out = set(), {}
    for doc_id, text in sorted({(-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows}):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - LENGTH + 1):
            window = text[s:s + LENGTH]
            if window in seen:
                gone[s:s + LENGTH] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        out[doc_id, text] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return sorted((-1 if i is None else i, *out[-1 if i is None else i, (t or "").encode()]) for i, t, *_ in rows)


def corpus(seed):
    """Invented texts that share passages of 60 to 400 characters, some with a changed letter."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéfgh", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(12, 70))) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        for at in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts.insert(at, rng.choice([passage, passage[:cut] + "#" + passage[cut:], passage[cut:]]))
        rows.append((i * 2, " ".join(parts), "x"))
    rows += [(301, rows[5][1], "x"), (303, None, None), (305, "", "x"), (307, "ab" * 300, "x"), (309, "a" * 250, "x"),
             (None, rows[7][1], "x"), (311, rows[9][1], "x"), (311, rows[9][1], "x"), (313, "z" * 99, "x"), (315, "z" * 99, "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("batch", "common"), [(4096, 100), (7, 100), (4096, 2)])
def test_removed_bytes_are_those_found_by_hand(spark, monkeypatch, batch, common):
    monkeypatch.setattr(module, "BATCH", batch)
    monkeypatch.setattr(module, "LEAST_COMMON", common)
    monkeypatch.setattr(module, "SHARD_REGIONS", 8_000 if common == 100 else common)
    rows = corpus(batch)
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    report, kept = remove_repeats(docs)
    found = sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in report.collect())
    assert found == by_hand(rows)
    left = {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in kept.collect()}
    assert left == {r.doc_id: r.kept_sha256 for r in report.where("n_removed > 0").collect()}


def test_a_repeated_row_keeps_a_text_that_no_other_document_has(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text[::-1]), (None, text[::-1]), (2, "another text")]
    report, kept = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert [r.n_removed for r in report.collect()] == [0] * 5 and kept.count() == 0


def test_a_common_line_between_differing_texts_is_spread_over_the_shards(spark, monkeypatch):
    whole = module._resolve

    def resolve(table):
        windows = sum(len(region) - LENGTH + 1 for region in table["region"].to_pylist() if region)
        if windows > 20_000:
            raise ValueError(f"{windows} windows in one shard")
        return whole(table)

    monkeypatch.setattr(module, "_resolve", resolve)
    rng = random.Random(8)
    text = lambda: "".join(rng.choices("abcdefgh ", k=90))
    rows = [(i, f"{text()} All rights reserved by the makers of this page. {text()}") for i in range(2_500)]
    report, _ = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert report.agg({"n_removed": "sum"}).first()[0] == 0


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"))[0].count() == 0


def test_every_window_has_one_anchor():
    text = "".join(random.Random(3).choices("ab ", k=5000)).encode()
    _, first, last = anchors(text)
    assert first[0] == 0 and last[-1] == len(text) - LENGTH and (first[1:] == last[:-1] + 1).all()


def test_levels_stay_logarithmic():
    family, seen = IndexFamily(), set()
    rng = np.random.default_rng(0)
    for _ in range(200):
        batch = rng.integers(0, 20_000, 50).astype("S100")
        expected = []
        for w in batch.tolist():
            expected.append(w in seen)
            seen.add(w)
        assert family.add(batch).tolist() == expected
    assert len(family.levels) < 14
