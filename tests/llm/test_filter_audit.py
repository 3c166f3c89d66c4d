"""The filter audit against a plain count, order by order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from pitwall.llm import filter_audit as module
from pitwall.llm.filter_audit import audit_filters

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
           "shapley"]


def failures(rows):
    """Per row, the set of filters it fails."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        fails |= {"E"} if any(d is not None and doc_id is not None and d < doc_id and (t or "") == text for d, t, _ in rows) else set()
        found.append(fails)
    return found


def by_hand(rows, labels):
    found, fails = {}, failures(rows)
    quality, toxic = ({d for d, *v in labels if v[k] == 1} for k in (0, 1))
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(d in quality for d, _ in gone), sum(d in toxic for d, _ in gone), name]
        for key, row in found.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return sorted((*k, *v) for k, v in found.items())


def invented(seed, n):
    rng, rows = random.Random(seed), []
    for doc_id in range(n):
        words = [rng.choice(["Ab", "cd", "é", "X%", "fg"]) + str(rng.randrange(rng.choice([3, 900]))) for _ in range(rng.choice([3, 250]))]
        rows.append((doc_id * 7, " ".join(words), rng.choice(["hot", "hot", "cold", None, ""])))
    rows += [(5000 + k, rows[3][1], "hot") for k in range(20)] + [(6000, None, None), (6001, "", "cold"), (6002, "a " * 50_000, "hot")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width", [1 << 16, 8])
def test_counts_are_those_of_applying_the_filters_in_turn(spark, monkeypatch, width):
    monkeypatch.setattr(module, "RANGE", width)
    rows = invented(width, 60)
    labels = [(d, i % 2, int(i % 3 == 0)) for i, (d, *_) in enumerate(rows) if i % 4] + [(999_999, 1, 1), (rows[1][0], None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, part string")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, labels)


def test_empty_tables_and_rows_without_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ddl = "doc_id long, text string, source string"
    assert audit_filters(spark.createDataFrame([], ddl), labels).count() == 0
    rows = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "b", "s"), (1, "b", "s")], ddl)
    first = audit_filters(rows, labels).where("filter_order = 'ABCDE' and step = 1").first()
    assert (first["kept"], first["removed"]) == (0, 4)
