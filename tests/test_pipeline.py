"""Writers and the end-to-end refresh: round trips, skip and force, gate behaviour and counts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import checks, pipeline
from pitwall.schemas import RAW_TABLES
from pitwall.sources.catalog import read_table, read_tables
from pitwall.sources.delimited import read_delimited, write_delimited
from pitwall.sources.tables import read_raw


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_land_bronze_round_trip_skip_and_force(spark, sf001):
    target = os.path.join(_scratch(), "bronze")
    first = {r.dataset: r for r in jobs.land_bronze(spark, sf001, target=target).collect()}
    assert {d: r.action for d, r in first.items()} == {t: "landed" for t in RAW_TABLES}
    for t in RAW_TABLES:
        raw = read_raw(spark, sf001, t)
        assert first[t].rows == raw.count()
        assert _same(pipeline.read_bronze(spark, target, t), raw), t
    again = jobs.land_bronze(spark, sf001, target=target).collect()
    assert {r.action for r in again} == {"skipped"} and {r.rows for r in again} == {0}
    forced = jobs.land_bronze(spark, sf001, target=target, force=True).collect()
    assert {r.action for r in forced} == {"landed"}


def test_bronze_text_is_compressed(spark):
    target = _scratch()
    laps = spark.range(20_000).selectExpr("id", "'1:23.456' as time", "cast(null as string) as note").coalesce(1)
    assert pipeline.land_bronze(spark, {"laps": lambda: laps}, target, force=True).first().rows == 20_000
    size = sum(os.path.getsize(f"{target}/laps/{f}") for f in os.listdir(f"{target}/laps"))
    assert size < 100_000
    assert _same(read_delimited(spark, f"{target}/laps", laps.schema, null_value=pipeline.BRONZE_NULL), laps)


def test_delimited_round_trip_keeps_values(spark):
    # made-up text values for the test: spaces, quotes, commas, Unicode, empty and NULL
    rows = [(" lead", 'say "hi"', "a,b", 1, 2.5), ("trail ", "Zoë Ñ ł", "", None, None), (None, "", "x\ny", 3, 0.1)]
    df = spark.createDataFrame(rows, "a string, b string, c string, i int, d double")
    path = os.path.join(_scratch(), "t")
    assert write_delimited(df, path) == 3
    back = read_delimited(spark, path, df.schema)
    assert _same(back, df)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and " lead" in text and "1.0" not in text


def test_silver_refresh_counts(spark, sf001):
    lake = _scratch()
    report = {r.table_name: r for r in jobs.silver_refresh(spark, sf001, lake=lake).collect()}
    assert set(report) == set(pipeline.SILVER_TABLES)
    for name, r in report.items():
        assert r.rows_in == read_raw(spark, sf001, name).count()
        assert r.rows_out == read_table(spark, f"{lake}/silver", name).count() <= r.rows_in
    stamps = {read_table(spark, f"{lake}/silver", n).select("_ingested_at").distinct().count() for n in report}
    assert stamps == {1}


def test_quality_gate_fails_and_errors(spark, sf001):
    good = jobs.Sources(spark, sf001).silver("race_results")
    bad = good.unionByName(good.limit(1))
    gate = checks.quality_gate(spark, {
        "race_results": lambda: checks.validate_silver_results(bad),
        "lap_times": lambda: checks.validate_silver_lap_times(spark.read.parquet("/nonexistent/silver/laps")),
    }).collect()
    by = {r.suite: r for r in gate}
    assert by["race_results"].status == "FAIL" and by["race_results"].failed == 1 and by["race_results"].checks == 6
    assert by["lap_times"].status == "ERROR" and by["lap_times"].checks == 0
    assert {r.gate_open for r in gate} == {False}
    passing = jobs.quality_gate(spark, sf001, lake=_scratch()).collect()
    assert {r.status for r in passing} == {"PASS"} and {r.gate_open for r in passing} == {True}


def test_gated_refresh_stages(spark, sf001):
    lake = _scratch()
    report = [(r.stage, r.status) for r in jobs.gated_refresh(spark, sf001, lake=lake).collect()]
    assert [s for s, _ in report] == pipeline.STAGES
    statuses = dict(report)
    assert statuses["bronze"] == statuses["silver"] == statuses["quality_gate"] == statuses["gold"] == "ok"
    gold_ok = all(r.passed for r in checks.validate_gold(
        read_tables(spark, f"{lake}/gold", pipeline.GOLD_TABLES)).collect())
    assert statuses["gold_tests"] == ("ok" if gold_ok else "failed")
    assert statuses["export"] == ("ok" if gold_ok else "skipped")


def test_closed_gate_leaves_gold_untouched(spark, sf001):
    lake = _scratch()
    sources = {n: (lambda n=n: read_raw(spark, sf001, n)) for n in RAW_TABLES}
    # a duplicated results entry makes the silver unique-key rule fail only if de-duplication is skipped,
    # so close the gate by feeding laps whose lap numbers are out of range instead
    sources["lap_times"] = lambda: read_raw(spark, sf001, "lap_times").withColumn("lap_number", F.lit(500))
    report = {r.stage: r.status for r in pipeline.gated_refresh(spark, sources, lake, raise_on_failure=False)
              .collect()}
    assert report["quality_gate"] == "failed"
    assert report["gold"] == report["gold_tests"] == report["export"] == "skipped"
    assert not os.path.exists(f"{lake}/gold")


def test_export_gold_csv_round_trip(spark, sf001):
    lake = _scratch()
    report = {r.table_name: r.rows for r in jobs.export_gold_csv(spark, sf001, lake=lake).collect()}
    assert set(report) == set(pipeline.GOLD_TABLES)
    for name in pipeline.GOLD_TABLES:
        table = read_table(spark, f"{lake}/gold", name)
        back = read_delimited(spark, f"{lake}/exports/gold/{name}", table.schema)
        assert report[name] == table.count() and _same(back, table), name


def test_extract_and_append(spark, sf001):
    lake = _scratch()
    report = {r.table_name: r for r in jobs.extract_raw_tables(spark, sf001, lake=lake).collect()}
    assert set(report) == set(RAW_TABLES)
    for name, r in report.items():
        assert r.rows_before == read_raw(spark, sf001, name).count()
        assert max(r.rows_before, 1) and r.rows_after <= r.rows_before + r.rows_new
        written = read_table(spark, f"{lake}/raw", name)
        assert written.count() == written.distinct().count() == r.rows_after
    appended = jobs.append_distinct_results(spark, sf001)
    assert appended.count() == appended.distinct().count() == report["race_results"].rows_after


def test_warehouse_reload_is_repeatable(spark, sf001):
    lake = _scratch()
    first = {r.table_name: r.rows_loaded for r in jobs.warehouse_reload(spark, sf001, lake=lake).collect()}
    keys = read_table(spark, f"{lake}/warehouse", "star_dim_drivers").select("driver_key", "driver_id").collect()
    second = {r.table_name: r.rows_loaded for r in jobs.warehouse_reload(spark, sf001, lake=lake).collect()}
    again = read_table(spark, f"{lake}/warehouse", "star_dim_drivers").select("driver_key", "driver_id").collect()
    assert first == second and sorted(keys) == sorted(again)
    assert first["star_fact_lap_times"] == read_raw(spark, sf001, "lap_times").count()
    n = first["star_dim_drivers"]
    assert sorted(r.driver_key for r in keys) == list(range(1, n + 1))


def test_star_constraints_hold(spark, sf001):
    report = jobs.star_constraint_check(spark, sf001).collect()
    keyed = {(r.table_name, r.column_name, r.rule): r.violations for r in report}
    assert keyed[("dim_drivers", "driver_key", "primary_key")] == 0
    assert keyed[("dim_races", "season,round", "natural_key")] == 0
    assert keyed[("fact_results", "driver_key", "foreign_key")] == 0
    assert all(r.violations is not None and r.violations >= 0 for r in report)
