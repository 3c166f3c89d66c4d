"""Quality suites for silver, gold and the warehouse star, and the gate between layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.operators.quality import REPORT_DDL, Between, NotNull, UniqueColumn, UniqueKey, run_checks

LOG = logging.getLogger(__name__)


def validate_silver_results(results: DataFrame) -> DataFrame:
    """Six rules on silver results: three not-null, position and points ranges, unique entry key."""
    return run_checks(results, "race_results", [
        NotNull("season"), NotNull("driver_id"), NotNull("status"),
        Between("position", 1, 24, 0.95), Between("points", 0, 26, 1.0),
        UniqueKey(("season", "round", "driver_id")),
    ])


def validate_silver_lap_times(laps: DataFrame) -> DataFrame:
    """Four rules on silver laps: driver not null, lap number and time ranges, unique lap key."""
    return run_checks(laps, "lap_times", [
        NotNull("driver_id"), Between("lap_number", 1, 100, 1.0),
        Between("lap_time_ms", 50000, 300000, 0.99),
        UniqueKey(("season", "round", "driver_id", "lap_number")),
    ])


SILVER_SUITES = {
    "race_results": validate_silver_results,
    "lap_times": validate_silver_lap_times,
}


def validate_gold(tables: dict) -> DataFrame:
    """Eighteen not-null and uniqueness rules on six gold tables (names without any prefix)."""
    reports = [
        run_checks(tables["fact_race_results"], "fact_race_results", [
            NotNull("result_id"), NotNull("driver_id"), NotNull("season"),
            NotNull("points", where=F.col("finish_position").isNotNull(), name="not_null_points_when_finished"),
            UniqueColumn("result_id")]),
        run_checks(tables["dim_drivers"], "dim_drivers", [
            NotNull("driver_id"), NotNull("full_name"), UniqueColumn("driver_id")]),
        run_checks(tables["dim_races"], "dim_races", [NotNull("race_id"), NotNull("season"), UniqueColumn("race_id")]),
        run_checks(tables["dim_circuits"], "dim_circuits", [NotNull("circuit_id"), UniqueColumn("circuit_id")]),
        run_checks(tables["agg_driver_season_stats"], "agg_driver_season_stats", [
            NotNull("driver_id"), NotNull("season"), NotNull("total_points")]),
        run_checks(tables["agg_constructor_season_stats"], "agg_constructor_season_stats", [
            NotNull("constructor_id"), NotNull("season")]),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def quality_gate(spark: SparkSession, suites: dict) -> DataFrame:
    """Run each suite and report PASS, FAIL or ERROR; the gate opens only when all pass.

    ``suites`` maps a suite name to a zero-argument callable returning its
    report frame; a callable that raises (for instance because its table is
    missing) marks the suite ERROR. Only the per-check summary rows are
    collected.
    """
    rows = []
    for name, build in suites.items():
        try:
            report = build().select("passed").collect()
        except Exception:
            LOG.exception("quality suite %s could not run", name)
            rows.append((name, "ERROR", 0, 0))
            continue
        failed = sum(1 for r in report if not r["passed"])
        rows.append((name, "PASS" if failed == 0 else "FAIL", len(report), failed))
    gate_open = all(r[1] == "PASS" for r in rows)
    return spark.createDataFrame(
        [(n, s, c, f, gate_open) for n, s, c, f in rows],
        "suite STRING, status STRING, checks BIGINT, failed BIGINT, gate_open BOOLEAN")


# Declared text lengths of the warehouse columns, in characters; any other text column is 50.
TEXT_LENGTHS = {
    "code": 5, "permanent_number": 5,
    "position_text": 10,
    "month_name": 20, "fastest_lap_time": 20, "lap_time": 20, "time_of_day": 20, "duration": 20,
    "q1_time": 20, "q2_time": 20, "q3_time": 20,
    "full_name": 100, "name": 100, "circuit_name": 100, "locality": 100, "country": 100, "race_name": 100,
}
DEFAULT_TEXT_LENGTH = 50

STAR_PRIMARY_KEYS = {
    "dim_drivers": "driver_key", "dim_constructors": "constructor_key", "dim_circuits": "circuit_key",
    "dim_races": "race_key", "dim_dates": "date_key", "fact_results": "result_key",
    "fact_lap_times": "lap_key", "fact_pit_stops": "pitstop_key", "fact_qualifying": "qual_key",
}
STAR_NATURAL_KEYS = {
    "dim_drivers": ["driver_id"], "dim_constructors": ["constructor_id"], "dim_circuits": ["circuit_id"],
    "dim_races": ["season", "round"], "dim_dates": ["full_date"],
}
STAR_FOREIGN_KEYS = {
    "race_key": "dim_races", "driver_key": "dim_drivers", "constructor_key": "dim_constructors",
    "circuit_key": "dim_circuits", "date_key": "dim_dates",
}

CONSTRAINT_DDL = "table_name STRING, column_name STRING, rule STRING, violations BIGINT"


def _key_violations(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    """NULL rows plus rows beyond the first per non-NULL value of ``cols``."""
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    nulls = df.agg(F.count_if(any_null).alias("v"))
    groups = df.where(~any_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    extra = groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    both = nulls.unionByName(extra).agg(F.sum("v").cast("bigint").alias("violations"))
    return both.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_name"),
                       F.lit(rule).alias("rule"), "violations")


def star_constraint_check(star: dict) -> DataFrame:
    """Every declared constraint of the star with its violation count.

    ``star`` maps table names without prefix (``dim_drivers``, ``fact_results``,
    ...) to frames. Key rules group by the key; foreign keys are anti-joins
    against the dimension's keys; lengths are counted in one pass per table.
    """
    parts: list[DataFrame] = []
    for table, df in star.items():
        parts.append(_key_violations(df, table, [STAR_PRIMARY_KEYS[table]], "primary_key"))
        if table in STAR_NATURAL_KEYS:
            parts.append(_key_violations(df, table, STAR_NATURAL_KEYS[table], "natural_key"))
        if table.startswith("fact_"):
            for col, dim in STAR_FOREIGN_KEYS.items():
                if col in df.columns and dim in star:
                    keys = star[dim].select(F.col(col).alias("_fk"))
                    missing = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_fk"), "left_anti")
                    parts.append(missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.lit("foreign_key").alias("rule"), "violations"))
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if text_cols:
            lengths = df.agg(*[F.count_if(F.char_length(c) > TEXT_LENGTHS.get(c, DEFAULT_TEXT_LENGTH)).alias(c)
                               for c in text_cols])
            stacked = lengths.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                for c in text_cols])))
            parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                        F.lit("max_length").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["validate_silver_results", "validate_silver_lap_times", "validate_gold", "quality_gate",
           "star_constraint_check", "SILVER_SUITES", "REPORT_DDL", "CONSTRAINT_DDL"]
