"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import (blank_to_null, calendar_parts, clock_ms, full_name, is_numeric_text, mixed_ms,
                               null_when_code, race_id, seconds_ms)
from pitwall.plans.silver import filter_range_or_null


def test_duration_grammars(spark):
    cases = [
        # text, clock, seconds, mixed
        ("1:37.284", 97284, None, 97284),
        ("1:02:03.000", 62000, None, None),
        ("59.123", None, 59123, 59123),
        ("16.002", None, 16001, 16001),
        ("1:02.500", 62500, None, 62500),
        ("", None, None, None),
        (None, None, None, None),
        ("junk", None, None, None),
        ("1:xx", None, None, None),
        ("nan", None, None, None),
        (" 1:30.000 ", 90000, None, 90000),
        ("99999999:00.0", None, None, None),
        ("99999999999999999:1.0", None, None, None),
        ("22.5d", None, None, None),
        ("22.5f", None, None, None),
        ("0x1p3", None, None, None),
        ("1:2.5f", None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", clock_ms("t").alias("c"), seconds_ms("t").alias("s"), mixed_ms("t").alias("m")).collect()
    by_text = {r["t"]: (r["c"], r["s"], r["m"]) for r in got}
    for text, c, s, m in cases:
        assert by_text[text] == (c, s, m), text


def test_range_filter_parses_each_text_once(spark):
    df = spark.createDataFrame([("0:49.999",), ("0:50.000",), ("5:00.000",), ("5:00.001",), ("junk",), (None,)], "t string")
    kept = filter_range_or_null(df.withColumn("ms", clock_ms("t")), "ms", 50000, 300000)
    assert [r["t"] for r in kept.collect()] == ["0:50.000", "5:00.000", "junk", None]
    condition = next(line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line)
    assert condition.count("RLIKE") == 1


def test_text_rules(spark):
    df = spark.createDataFrame([("", "R", "1", "Ann ", None), ("x", "12", "12", None, "Lee"),
                                (None, None, None, None, None), ("y", "N", "1a", "Zoë", "Ñ")],
                               "a string, code string, pos string, g string, f string")
    rows = df.select(blank_to_null("a").alias("a"), null_when_code("pos", "code", ["R", "N"]).alias("p"),
                     is_numeric_text("code").alias("n"), full_name("g", "f").alias("fn")).collect()
    assert [r["a"] for r in rows] == [None, "x", None, "y"]
    assert [r["p"] for r in rows] == [None, "12", None, None]
    assert [r["n"] for r in rows] == [False, True, None, False]
    tail = spark.createDataFrame([("12\n",)], "code string")
    assert tail.select(is_numeric_text("code")).first()[0] is False
    assert [r["fn"] for r in rows] == ["Ann", "Lee", "", "Zoë Ñ"]


def test_race_id_padding_and_calendar(spark):
    df = spark.createDataFrame([(2024, 1), (2024, 100), (2024, None), (None, 3), (1999, 12)], "season int, round int")
    assert [r[0] for r in df.select(race_id()).collect()] == ["2024_01", "2024_100", None, None, "1999_12"]
    d = spark.createDataFrame([(dt.date(2024, 3, 2),), (dt.date(2024, 3, 8),), (None,)], "d date")
    parts = calendar_parts("d")
    rows = d.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert rows[0]["month_name"] == "March" and rows[0]["is_weekend"] is True
    assert rows[1]["is_weekend"] is False and rows[1]["quarter"] == 1 and rows[1]["day"] == 8
    assert rows[2]["year"] is None
    assert F is not None
