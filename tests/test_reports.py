"""Reports worked out by hand on a few made-up rows."""

from __future__ import annotations

import pytest

from pitwall import jobs
from pitwall.plans import reports
from pitwall.plans.sql import reference_sql
from tests.conftest import duck_for


def test_teammates_are_compared_race_by_race(spark):
    rows = [(2024, 1, "red", "ann", 1, 3), (2024, 1, "red", "bob", 2, 1), (2024, 1, "red", "cid", None, None),
            (2024, 2, "red", "ann", 5, None), (2024, 2, "red", "bob", 4, 9), (2024, 3, "red", "ann", 2, 2),
            (2024, 3, "blue", "bob", 1, 1), (2024, 4, None, "ann", 1, 1), (2024, 4, None, "bob", 2, 2)]
    results = spark.createDataFrame(rows, "season int, round int, constructor_id string, driver_id string, "
                                          "qualifying_position int, finish_position int")
    found = sorted(map(tuple, reports.teammate_head_to_head(results).collect()))
    assert found == [(2024, "red", "ann", "bob", 2, 1, 1, 0, 1), (2024, "red", "ann", "cid", 1, 0, 0, 0, 0),
                     (2024, "red", "bob", "cid", 1, 0, 0, 0, 0)]


def test_pit_laps_do_not_count_for_consistency(spark):
    laps = spark.createDataFrame([(2024, 1, "ann", 1, 90_000), (2024, 1, "ann", 2, 92_000), (2024, 1, "ann", 3, 120_000),
                                  (2024, 1, "bob", 1, 95_000), (2024, None, "ann", 1, 1)],
                                 "season int, round int, driver_id string, lap_number int, lap_time_ms int")
    stops = spark.createDataFrame([(2024, 1, "ann", 3, None), (2024, 1, "ann", 3, 5), (2024, 2, "bob", 1, 5)],
                                  "season int, round int, driver_id string, lap int, duration_ms int")
    found = sorted(map(tuple, reports.lap_time_consistency(laps, stops).collect()))
    assert found[0][:5] == (2024, 1, "ann", 2, 91_000.0) and abs(found[0][5] - 1414.2136) < 1e-3
    assert found[1] == (2024, 1, "bob", 1, 95_000.0, None)


def test_the_latest_qualified_race_has_qualifying_data(spark, sf01):
    sql = (f"WITH r AS ({reference_sql('gold_dim_races')}), f AS ({reference_sql('gold_fact_race_results')}) SELECT race_id FROM r WHERE race_id IN "
           "(SELECT race_id FROM f WHERE qualifying_position IS NOT NULL) ORDER BY race_date DESC NULLS LAST, race_id DESC LIMIT 1")
    assert jobs.latest_qualified_race(jobs.Sources(spark, sf01)) == duck_for(sf01).execute(sql).fetchone()[0]


def test_an_unknown_race_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="unknown race_id"):
        jobs.score_race_entries(spark, sf001, race_id="1800_01")


def test_sector_gaps_bring_a_race_together_once(spark):
    laps = spark.createDataFrame([(2024, 1, 1, "ann", 1), (2024, 1, 1, "bob", 2), (2024, 1, 1, "cid", 3), (2024, 1, 2, "bob", 1)],
                                 "season int, round int, lap_number int, driver_id string, position int")
    sectors = spark.createDataFrame([(2024, 1, 1, "ann", 10, 20, 0, 1), (2024, 1, 1, "bob", 11, 19, 30, 2), (2024, 1, 9, "bob", 1, 1, 1, 3)],
                                    "season int, round int, lap_number int, driver_id string, sector_1_ms int, sector_2_ms int, "
                                    "sector_3_ms int, _line long")
    gaps = reports.sector_time_gaps(laps, sectors)
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # the latest sector times, then both tables
    assert sorted(map(tuple, gaps.collect())) == [(2024, 1, 1, "ann", "ann", 0, 0, None, None), (2024, 1, 1, "bob", "ann", 1, -1, None, 1)]
