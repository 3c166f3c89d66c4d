"""Prefix hashes against plain string comparison, and the walk over neighbours against a loop."""

from __future__ import annotations

import hashlib
import random

import pytest

from pitwall.llm.fingerprints import Fingerprint, PrefixHashes, fingerprint_documents, likeness


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé日", k=rng.randint(1, 7))) for _ in range(n))


def test_spans_and_extensions_agree_with_plain_strings():
    rng = random.Random(0)
    a, b = "".join(rng.choices("ab", k=400)), "".join(rng.choices("ab", k=300))
    x, y = PrefixHashes(a), PrefixHashes(b)
    for _ in range(500):
        i, j = rng.randrange(400), rng.randrange(300)
        n = rng.randint(0, min(400 - i, 300 - j, 8))
        assert x.same(i, y, j, n) == (a[i:i + n] == b[j:j + n])
        common = next((k for k in range(min(400 - i, 300 - j)) if a[i + k] != b[j + k]), min(400 - i, 300 - j))
        assert x.common(i, y, j) == common


def test_likeness_follows_the_shared_text():
    rng = random.Random(1)
    for share in (0.0, 0.3, 0.5, 0.9, 1.0):
        text, other = words(rng, 2000), words(rng, 2000)
        cut = int(len(text) * share)
        assert abs(likeness(Fingerprint(text).code, Fingerprint(text[:cut] + other[cut:]).code) - share) < 0.16
    assert likeness(Fingerprint("").code, Fingerprint("").code) == 1.0
    assert likeness(Fingerprint("").code, Fingerprint("text").code) == 0.0


@pytest.mark.parametrize("parts", [1, 7])
def test_every_document_meets_the_next_one(spark, parts):
    rng = random.Random(2)
    rows = [(i * i, words(rng, rng.randint(0, 80)), "x") for i in range(60)] + [(3, None, "x"), (2, "a" * 200_000, None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
        found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (j, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].edited_fingerprint == Fingerprint(edited).code.hex()
        assert found[i].near_next == likeness(Fingerprint(text).code, Fingerprint(after).code)


def test_few_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
    assert fingerprint_documents(spark.createDataFrame([(1, "alone")], schema)).first().near_next == 1.0
    twice = fingerprint_documents(spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], schema)).collect()
    assert len(twice) == 3 and len({r.fingerprint for r in twice}) == 1
