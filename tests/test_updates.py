"""Merging fetched pages, comparing releases, record versions, pages to fetch again, and drivers apart from their cars."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pytest

from pitwall import jobs
from pitwall.operators.dedup import latest_per_key
from pitwall.plans import flatten, pipeline, silver, strength, updates
from pitwall.sources.catalog import read_table, read_tables
from pitwall.sources.tables import read_payloads, read_raw

PAGE = "payload_id long, endpoint string, season int, round int, page_offset int, fetched_at timestamp, body string"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return sorted((tuple(r) for r in df.drop(*updates.LINEAGE).collect()), key=str)


def test_a_merge_equals_a_full_rebuild_and_is_done_once(spark, sf001, scratch):
    report = jobs.incremental_silver_update(spark, sf001, lake=scratch)
    merged, at = read_tables(spark, f"{scratch}/silver", pipeline.SILVER_TABLES), silver.load_time()
    for row in report.collect():
        name, keys = row.table_name, silver.SILVER_KEYS[row.table_name]
        old = silver.CLEANERS[name](read_raw(spark, sf001, name), at=at)
        new = updates.new_silver_rows(read_payloads(spark, sf001), name, "x", at)
        both = old.selectExpr("*", "0 as _turn").unionByName(new.selectExpr("*", "1 as _turn"))
        assert rows_of(merged[name]) == rows_of(latest_per_key(both, keys, "_turn", drop_order=True).select(merged[name].columns))
        before = {tuple(r[k] for k in keys): tuple(r) for r in old.drop(*updates.LINEAGE).collect()}
        after = {tuple(r[k] for k in keys): tuple(r) for r in merged[name].drop(*updates.LINEAGE).collect()}
        updated = sum(before[k] != after[k] for k in before)
        assert (row.inserted, row.updated, row.unchanged) == (len(after) - len(before), updated, len(before) - updated)
    again = updates.merge_pages(spark, read_payloads(spark, sf001), f"{scratch}/silver").collect()
    assert all(r.inserted == r.updated == 0 for r in again)


def test_a_merge_rewrites_only_what_changes(spark, scratch):
    ddl = "season int, round int, driver_id string, x int, _source string, _ingested_at string"
    keys = ["season", "round", "driver_id"]
    updates.store_in_parts(spark, scratch, "t", spark.createDataFrame(
        [(1, 1, "a", 1, "old", "t0"), (1, None, "a", None, "old", "t0"), (2, 1, "a", 1, "old", "t0"), (3, 1, "a", 1, "old", "t0")], ddl))
    new = spark.createDataFrame([(1, 1, "a", 2, "new", "t1"), (1, None, "a", None, "new", "t1"), (2, 1, "a", 1, "new", "t1"), (4, 1, "a", 1, "new", "t1")], ddl)
    before = {f for f in read_table(spark, scratch, "t").inputFiles()}
    assert updates.merge_rows(spark, scratch, "t", new, keys) == (1, 1, 3)
    assert len(before & set(read_table(spark, scratch, "t").inputFiles())) == 2
    assert sorted((tuple(r) for r in read_table(spark, scratch, "t").collect()), key=str) == [
        (1, 1, "a", 2, "new", "t1"), (1, None, "a", None, "old", "t0"), (2, 1, "a", 1, "old", "t0"), (3, 1, "a", 1, "old", "t0"), (4, 1, "a", 1, "new", "t1")]


def test_later_fetches_and_places_win(spark):
    def page(*stops):
        listed = [{"driverId": d, "lap": "1", "stop": "1", "time": t, "duration": "20.0"} for d, t in stops]
        return json.dumps({"MRData": {"RaceTable": {"Races": [{"PitStops": listed}]}}})
    pages = [(1, "pitstops", 2026, 1, 0, 9, page(("a", "first"), ("a", "second"), ("b", "late"))), (2, "pitstops", 2026, 1, 30, 5, page(("a", "early"), ("b", "early")))]
    payloads = spark.createDataFrame(pages, PAGE.replace("timestamp", "long")).selectExpr("* except(fetched_at)", "timestamp_seconds(fetched_at) fetched_at")
    got = updates.new_silver_rows(payloads, "pit_stops", "x", silver.load_time())
    assert {r.driver_id: r.time_of_day for r in got.collect()} == {"a": "second", "b": "late"}


def test_releases_are_compared_key_by_key(spark):
    ddl = "k int, x double, y string"
    old = spark.createDataFrame([(1, 1.0, "a"), (2, 1.0, None), (None, None, "c"), (4, 0.3, "d"), (5, 1.0, "e")], ddl)
    new = spark.createDataFrame([(1, 1.0, "b"), (2, 1.0, None), (None, 2.0, "c"), (4, 0.1 + 0.2, "d"), (6, 1.0, "f"), (7, 1.0, "f")], ddl)
    assert tuple(updates.compare_tables(old, new, ["k"]).first()) == (5, 6, 2, 1, 2)


def test_a_release_reports_what_the_pages_changed(spark, sf001, scratch):
    for row in jobs.publish_gold_release(spark, sf001, lake=scratch).collect():
        assert row.rows_after == row.rows_before + row.added - row.removed
        assert row.rows_after == read_table(spark, f"{scratch}/releases/gold", row.table_name).count()
        assert row.rows_before == read_table(spark, f"{scratch}/releases/gold", row.table_name, version=1).count()


def test_record_versions(spark, sf001):
    ddl = "driver_id string, code string, permanent_number string, given_name string, family_name string, full_name string, date_of_birth string, nationality string, _line long"
    rows = [("a", c, "1", "G", "F", n, None, None, line) for line, c, n in [(9, "X", "n"), (1, "", "n"), (3, None, "n"), (5, "X", "m"), (12, "", "n")]]
    found = updates.record_versions(spark.createDataFrame(rows + [(None, "x", *[None] * 6, 2)], ddl), "drivers").orderBy("version").collect()
    assert [(r.record_key, r.version, r.first_line, r.next_line, r.changed_columns) for r in found] == [
        ("a", 1, 1, 5, []), ("a", 2, 5, 9, ["code", "full_name"]), ("a", 3, 9, 12, ["full_name"]), ("a", 4, 12, None, ["code"])]
    for name in updates.DIMENSIONS:
        versions = updates.record_versions(read_raw(spark, sf001, name), name).where("next_line is null")
        current = silver.CLEANERS[name](read_raw(spark, sf001, name))
        assert rows_of(versions.select(current.drop(*updates.LINEAGE).columns)) == rows_of(current)


def test_pages_to_refetch(spark):
    def body(total, limit, tail=""):
        return json.dumps({"MRData": {"total": total, "limit": limit}}) + tail
    rows = [("laps", 1, 0, 1, body("250", 100)), ("laps", 1, 100, 1, "<html>"), ("laps", 1, 900, 1, "{cut"),  # made-up broken pages
            ("laps", 2, 0, 1, body(5, "100")), ("laps", 2, 0, 2, body(5, 100, ',"x":1')), ("laps", 3, 0, 1, body("x", 1)), ("laps", None, 0, 1, body(0, 30)),
            ("results", 1, 30, 1, body(40, 30)), ("results", 2, 0, 1, body(40, 0)), ("results", 2, 50, 1, "null")]
    pages = spark.createDataFrame([(i, e, 2026, r, o, t, b) for i, (e, r, o, t, b) in enumerate(rows)], PAGE.replace("timestamp", "long"))
    found = flatten.pages_to_refetch(pages.selectExpr("* except(fetched_at)", "timestamp_seconds(fetched_at) fetched_at"))
    assert sorted((r.endpoint, r.round, r.page_offset, r.reason) for r in found.collect()) == [
        ("laps", 1, 100, "broken"), ("laps", 1, 200, "missing"), ("laps", 1, 900, "broken"), ("laps", 2, 0, "broken"), ("laps", 3, 0, "broken"),
        ("results", 1, 0, "missing"), ("results", 2, 0, "broken"), ("results", 2, 50, "broken")]


def test_driver_strength_equals_a_dense_solution(spark):
    rng, shrink = np.random.default_rng(4), 3.0
    rows = [(s, f"c{c}", f"d{d}", int(rng.integers(1, 21))) for s in range(4) for c in range(3) for d in rng.integers(0, 9, 2) for _ in range(int(rng.integers(1, 9)))]
    facts = spark.createDataFrame(rows + [(0, None, "d1", 5), (0, "c1", "d1", None), (0, "c1", "lost", None)],
                                  "season int, constructor_id string, driver_id string, finish_position int")
    drivers, cars = sorted({r[2] for r in rows}), sorted({r[:2] for r in rows})
    design = np.array([[1.0] + [float(d == r[2]) for d in drivers] + [float(c == r[:2]) for c in cars] for r in rows])
    penalty = np.diag([0.0] + [shrink] * (design.shape[1] - 1))
    solved = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([float(r[3]) for r in rows]))
    got = {r.driver_id: r for r in strength.driver_strength(facts, shrink).collect()}
    assert sorted(got) == drivers
    for k, driver in enumerate(drivers):
        mine = [r[3] for r in rows if r[2] == driver]
        assert got[driver].races == len(mine) and got[driver].avg_finish == pytest.approx(np.mean(mine))
        assert got[driver].expected_finish == pytest.approx(solved[0] + solved[k + 1], abs=1e-7)
    assert strength.driver_strength(facts.limit(0)).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        strength.driver_strength(facts, 0)


def test_compared_rows_of_a_race_share_a_task_without_a_sort_before(spark):
    old = spark.createDataFrame([(2024, 1, "a", 5), (2024, 1, "b", 6)], "season int, round int, driver_id string, v int")
    new = spark.createDataFrame([(2024, 1, "a", 5), (2024, 1, "b", 7)], old.schema)
    report = updates.compare_tables(old, new, ["season", "round", "driver_id"])
    assert report.first().asDict() == {"rows_before": 2, "rows_after": 2, "added": 0, "removed": 0, "changed": 1}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1 and "Sort" not in plan.split("Exchange hashpartitioning(")[1]
