"""Generic operators against brute-force versions on built rows, with repeats, gaps and a hot key."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from pitwall.operators import dedup
from pitwall.operators.dedup import append_distinct, first_per_key, latest_per_key
from pitwall.operators.numbering import number_rows, rank_bounded, top_k
from pitwall.operators.quality import Between, NotNull, UniqueColumn, UniqueKey, run_checks


def test_number_rows_dense_in_key_order(spark):
    rng = random.Random(7)
    lines = rng.sample(range(-2_000_000, 5_000_000), 3000)
    df = spark.createDataFrame([(v, f"r{v}") for v in lines], "_line bigint, v string").repartition(5)
    got = {r["v"]: r["k"] for r in number_rows(df, "_line", "k", bucket_width=1000).collect()}
    want = {f"r{v}": i + 1 for i, v in enumerate(sorted(lines))}
    assert got == want


def test_number_rows_dates_and_empty(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in (40, 3, 900, 5, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = sorted((r["d"], r["k"]) for r in number_rows(df, "d", "k", bucket_width=2).collect())
    assert [k for _, k in got] == [1, 2, 3, 4, 5]
    empty = spark.createDataFrame([], "_line bigint")
    assert number_rows(empty, "_line", "k").count() == 0


def test_latest_and_first_per_key_with_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(500)] + [("cold", 3, "a"), ("cold", 1, "b"), (None, 9, "n1"),
                                                        (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, _line bigint, v string").repartition(4)
    last = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"]).collect()}
    assert last == {"hot": "v499", "cold": "a", None: "n1"}
    assert first == {"hot": "v0", "cold": "b", None: "n2"}


def test_latest_per_key_by_column_keeps_whole_rows(spark):
    # the latest row of a key may hold NULLs; its values must not be mixed with an older row's
    rows = [("hot", i, f"v{i}", i % 7) for i in range(500)] + [
        ("cold", 3, None, None), ("cold", 1, "b", 1), ("cold", 3, None, None), (None, 9, "n1", None), (None, 2, "n2", 2)]
    df = spark.createDataFrame(rows, "k string, _line bigint, v string, w int").repartition(4)
    got = {r["k"]: (r["_line"], r["v"], r["w"]) for r in latest_per_key(df, ["k"], unique_order=True).collect()}
    assert got == {"hot": (499, "v499", 499 % 7), "cold": (3, None, None), None: (9, "n1", None)}
    pruned = latest_per_key(df, ["k"], unique_order=True).select("k", "w")
    assert sorted((r["k"] or "", r["w"] if r["w"] is not None else -1) for r in pruned.collect()) == [
        ("", -1), ("cold", -1), ("hot", 499 % 7)]


def test_append_distinct_keeps_versions(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    new = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", None)], "k string, v string")
    got = sorted(append_distinct(old, new).collect(), key=lambda r: (r.k, r.v or ""))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (1, "b"), (2, None)]


def test_top_k_and_rank_bounded(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, g int")
    top = top_k(df, [F.desc("g"), F.asc("id")], 3).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 6), (2, 13), (3, 20)]
    ranked = rank_bounded(df.where("id < 5"), [F.desc("id")]).collect()
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(1, 4), (2, 3), (3, 2), (4, 1), (5, 0)]


def test_quality_rules_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "a", 30.0), (None, "b", None), (2, None, 10.0)],
                               "k int, s string, x double")
    report = {r["check"]: r for r in run_checks(df, "t", [
        NotNull("k"), NotNull("s"), Between("x", 0, 26, 0.6), Between("x", 0, 26, 0.7, name="strict"),
        UniqueKey(("k", "s")), UniqueColumn("k")]).collect()}
    assert (report["not_null_k"]["violations"], report["not_null_k"]["passed"]) == (1, False)
    assert report["between_x"]["evaluated"] == 3 and report["between_x"]["violations"] == 1
    assert report["between_x"]["passed"] is True and report["strict"]["passed"] is False
    assert (report["unique_key"]["evaluated"], report["unique_key"]["violations"]) == (4, 1)
    assert (report["unique_k"]["evaluated"], report["unique_k"]["violations"]) == (3, 1)
    empty = run_checks(df.where("false"), "t", [Between("x", 0, 1, 1.0)]).collect()[0]
    assert empty["evaluated"] == 0 and empty["passed"] is True


def test_latest_per_key_sorts_rows_only_in_their_keys_task(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k int, _line bigint, v string")
    plan = latest_per_key(df, ["k"], unique_order=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort " not in plan.split("Exchange")[1]


def test_latest_per_key_keeps_rows_together_that_are_grouped_next(spark):
    df = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 2, 3, "c")], "race int, lap int, _line bigint, v string")
    kept = latest_per_key(df, ["race", "lap"], unique_order=True, together=["race"])
    assert sorted((r["race"], r["lap"], r["v"]) for r in kept.collect()) == [(1, 1, "b"), (1, 2, "c")]
    assert kept.groupBy("race").count()._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _stored_laps(spark):
    """Each of 3,000 laps twice, in a folder whose name needs escaping."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stored laps"
    rows = [(i % 300 or None, i, copy) for copy in range(2) for i in range(3000)]
    spark.createDataFrame(rows, "race int, lap int, _line int").write.parquet(folder)
    return spark.read.parquet(folder)


def test_latest_per_key_takes_more_tasks_for_larger_files(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_BYTES", 500)
    kept = latest_per_key(_stored_laps(spark), ["race", "lap"], unique_order=True, together=["race"])
    assert kept.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sorted((r.lap, r._line) for r in kept.collect()) == [(i, 1) for i in range(3000)]


def test_append_distinct_looks_for_repeats_within_a_race(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_BYTES", 500)
    laps = _stored_laps(spark).drop("_line")
    rows = append_distinct(laps, spark.createDataFrame([(None, 0), (1, 9999)], laps.schema), together=["race"])
    assert rows.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sorted(map(str, rows.collect())) == sorted(map(str, [*laps.distinct().collect(), *spark.sql("select 1 race, 9999 lap").collect()]))
