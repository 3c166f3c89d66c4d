"""The secret scan against plain pattern matching, and its models on held-out tokens. All secrets here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from pitwall.llm.secret_scan import LEAST_RATIO, find_secrets, labelled_tokens, randomness, scan_secrets, train_ratios

PATTERNS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def by_hand(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        flags = re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m.group(group)) >= least]
    return sorted(found)


def invented(seed, n):
    rng = random.Random(seed)
    parts = ["password", "Secret = ", "API_KEY:", "apikey", "token", ' = "', ":", "abcdef", "0123456789abcdef" * 2, "AKIA", "A1B2C3D4E5F6G7H8",
             "é", "🙂", " ", "\n", "x.y", "deadbeef" * 3, "secret=token : abcdefg", "ſecret=abcdefgh", "AKIAAKIA"]
    return [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(n)]


def code(rng, size=32):
    return "".join(rng.choice(ALPHABET) for _ in range(size))


def identifiers(rng, n):
    words = ["user", "account", "find", "order", "by", "name", "list", "of", "open", "file", "path", "count", "total", "index", "get"]
    return [rng.choice(["_", "-", ""]).join(rng.choice(words) for _ in range(rng.randint(4, 8))) for _ in range(n)]


def ratios(spark, seed=1):
    rng = random.Random(seed)
    rows = [(code(rng), True) for _ in range(2_000)] + [(t, False) for t in identifiers(rng, 2_000)] + [(None, True), ("", False)]
    return train_ratios(spark.createDataFrame(rows, "token string, secret boolean"))


def test_known_formats_equal_plain_matching(spark):
    rows = invented(4, 400) + [(None, "token=abcdefgh"), (1, None), (2, ""), (3, "token=" + "a0" * 30_000), (4, "secret=abcdef " * 2_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, base string")
    got = scan_secrets(docs, ratios(spark)).select("doc_id", "base")
    expected = [(d, by_hand(t)) for d, t in rows]
    assert sorted(((r["doc_id"], [tuple(s) for s in r["base"]]) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_models_tell_unseen_tokens_apart(spark):
    table, rng = ratios(spark), random.Random(99)
    rows = [(code(rng), True) for _ in range(200)] + [(t, False) for t in identifiers(rng, 200) if len(t) >= 16]
    tokens = spark.createDataFrame(rows, "token string, secret boolean")
    right = tokens.where((randomness(F.col("token"), table) >= LEAST_RATIO) == F.col("secret")).count()
    assert right >= 0.98 * len(rows)


def test_random_strings_are_added_beside_known_formats(spark):
    rng = random.Random(5)
    key, known = code(rng, 40), "token=" + code(rng, 40).replace("/", "a").replace("+", "b")
    text = f"é see {key} and find_order_by_account_name {known}"
    row = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios(spark)).first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["added"]] == [("random", key)]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["base"]] == [("assign", known)]


def test_samples_are_labelled_by_known_formats(spark):
    docs = spark.createDataFrame([(1, "say token: abcdef99 to find_all"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in labelled_tokens(docs).collect()) == [("abcdef99", True), ("find_all", False)]


def test_the_whole_table_and_an_empty_one(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = {r["doc_id"]: r for r in find_secrets(spark, sf001).collect()}
    for doc_id, text in docs.collect():
        spans, row = by_hand(text), rows.pop(doc_id)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[2] == k for s in spans) for k, *_ in PATTERNS]
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
    assert not rows
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert find_secrets(spark, str(tmp_path)).count() == 0
