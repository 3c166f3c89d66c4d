"""Safe replacement of tables, one lake per input, failing gates, and the warehouse's options."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import pipeline
from pitwall.session import lake_dir, run_concurrently
from pitwall.sources import jdbc
from pitwall.sources.catalog import current_version, publish, publish_parts, read_table, read_tables


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_missing_sources_are_skipped_and_present_ones_land(spark, sf001, scratch, scheme):
    shutil.copy(f"{sf001}/races.parquet", f"{scratch}/races.parquet")
    report = jobs.land_bronze(spark, scheme + scratch, target=f"{scratch}/bronze").collect()
    assert {r.dataset for r in report if r.action == "landed"} == {"races"}
    assert len(report) == 8


def test_a_failed_write_leaves_the_old_tables(spark, scratch):
    publish(spark, scratch, {"t": spark.range(3), "u": spark.range(1)})
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, scratch, {"u": spark.range(2), "t": broken})
    assert {n: t.count() for n, t in read_tables(spark, scratch, ["t", "u"]).items()} == {"t": 3, "u": 1}
    assert len(os.listdir(f"{scratch}/t")) == 1
    with pytest.raises(KeyError):
        read_table(spark, scratch, "unknown")


def test_old_results_and_versions_stay_readable(spark, scratch, sf001):
    first = publish(spark, scratch, {"t": spark.range(3), "u": spark.range(1)})
    old = read_table(spark, scratch, "t")
    publish(spark, scratch, {"t": spark.range(5), "u": spark.range(2)})
    assert (old.count(), read_table(spark, scratch, "t").count()) == (3, 5)
    assert {n: t.count() for n, t in read_tables(spark, scratch, ["t", "u"], first).items()} == {"t": 3, "u": 1}
    earlier = jobs.silver_races(spark, sf001, lake=scratch)
    rows = earlier.count()
    assert jobs.silver_races(spark, sf001, lake=scratch).count() == earlier.count() == rows
    counts = read_table(spark, f"{scratch}/silver", "races_row_counts").first()
    assert counts.rows_in > counts.rows_out == rows


def test_writers_at_the_same_time_lose_nothing(spark, scratch):
    run_concurrently({f"t{k}": (lambda k=k: publish(spark, scratch, {f"t{k}": spark.range(k)})) for k in range(8)})
    assert current_version(spark, scratch) == 8
    assert [t.count() for t in read_tables(spark, scratch, [f"t{k}" for k in range(8)]).values()] == list(range(8))


def test_parts_are_replaced_one_by_one(spark, scratch):
    rows = spark.createDataFrame([("a/1", 1), ("a/1", 2), ("b", 3)], "_part string, x int")
    publish_parts(spark, scratch, "t", rows)
    publish_parts(spark, scratch, "t", spark.createDataFrame([("a/1", 9), ("c", 4)], "_part string, x int"))
    publish_parts(spark, scratch, "t", rows.limit(0))
    assert sorted(r.x for r in read_table(spark, scratch, "t").collect()) == [3, 4, 9]
    assert [r.x for r in read_table(spark, scratch, "t", parts=["a/1", "none"]).collect()] == [9]
    assert read_table(spark, scratch, "t", parts=["none"]).count() == 0


def test_inputs_have_lakes_of_their_own(spark, sf001, sf01):
    first = jobs.silver_races(spark, sf001)
    rows = first.count()
    jobs.silver_races(spark, sf01)
    assert first.count() == rows
    assert lake_dir(spark, root=sf001) != lake_dir(spark, root=sf01)
    assert jobs.models_dir(spark, sf001) != jobs.models_dir(spark, sf01)
    assert lake_dir(spark, "/given/", sf001) == "/given"


def test_failures_can_end_a_run(spark):
    report = spark.createDataFrame([("laps", "FAIL", False), ("results", "PASS", True)], "suite string, status string, ok boolean")
    with pytest.raises(pipeline.RefreshFailed, match="laps=FAIL"):
        pipeline.failing_when(report, ~F.col("ok"), "suite", "status")
    assert pipeline.failing_when(report.where("ok"), ~F.col("ok"), "suite", "status").count() == 1


def test_a_failed_stage_ends_the_refresh(spark, scratch):
    with pytest.raises(pipeline.RefreshFailed, match="silver=failed"):
        pipeline.gated_refresh(spark, {"races": None}, scratch, raise_on_failure=True)


def test_warehouse_options():
    reload = jdbc.reload_options("jdbc:x", "star_dim_drivers")
    assert reload["truncate"] == reload["cascadeTruncate"] == "true" and reload["batchsize"] == "500"
    split = jdbc.split_options("driver_key", 1, 2_500_000)
    assert split == {"partitionColumn": "driver_key", "lowerBound": "1", "upperBound": "2500001", "numPartitions": "3"}


def test_tables_are_stored_closely_packed(spark, scratch):
    publish(spark, scratch, {"t": spark.range(3)})
    assert all(f.endswith(".zstd.parquet") for f in read_table(spark, scratch, "t").inputFiles())
