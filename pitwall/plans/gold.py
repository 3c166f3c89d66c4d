"""The gold layer: dimensions, facts and season and circuit aggregates.

Built from silver frames. The race-entry fact is a full outer join of
results and qualifying on the entry key; both silver inputs are already
clustered on that key by their de-duplication, so Spark can join them
without another shuffle when they are computed in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import race_id, result_id

ENTRY_KEY = ["season", "round", "driver_id"]


def dim_drivers(silver_drivers: DataFrame) -> DataFrame:
    """Eight driver attributes, without lineage."""
    return silver_drivers.select("driver_id", "code", "permanent_number", "given_name", "family_name",
                                 "full_name", "date_of_birth", "nationality")


def dim_circuits(silver_circuits: DataFrame) -> DataFrame:
    """Six circuit attributes, without lineage."""
    return silver_circuits.select("circuit_id", "circuit_name", "locality", "country", "lat", "long")


def dim_races(silver_races: DataFrame) -> DataFrame:
    """The calendar with ``race_id`` and the year and month of the race date."""
    return silver_races.select(
        race_id("season", "round").alias("race_id"), "season", "round", "race_name", "circuit_id",
        "country", "race_date", F.year("race_date").alias("race_year"),
        F.month("race_date").alias("race_month"))


def fact_race_results(silver_results: DataFrame, silver_qualifying: DataFrame) -> DataFrame:
    """Race entries: results full-outer-joined to qualifying on (season, round, driver_id).

    Keys and constructor come from results first; a qualifying-only entry has
    NULL result columns and a results-only entry NULL qualifying columns.
    """
    r = silver_results.select(
        *ENTRY_KEY, F.col("constructor_id").alias("r_constructor_id"),
        F.col("grid").alias("grid_position"), F.col("position").alias("finish_position"),
        "position_text", "points", F.col("laps").alias("laps_completed"), "status",
        "fastest_lap_rank", "fastest_lap_time", "is_classified")
    q = silver_qualifying.select(
        *ENTRY_KEY, F.col("constructor_id").alias("q_constructor_id"),
        F.col("position").alias("qualifying_position"), "q1_ms", "q2_ms", "q3_ms")
    joined = r.join(q, ENTRY_KEY, "full")
    rid = race_id("season", "round")
    return joined.select(
        result_id(rid, "driver_id").alias("result_id"), rid.alias("race_id"), *ENTRY_KEY,
        F.coalesce(F.col("r_constructor_id"), F.col("q_constructor_id")).alias("constructor_id"),
        "grid_position", "finish_position", "position_text", "points", "laps_completed", "status",
        "fastest_lap_rank", "fastest_lap_time", "is_classified", "qualifying_position",
        "q1_ms", "q2_ms", "q3_ms")


def fact_lap_times(silver_laps: DataFrame) -> DataFrame:
    """Laps that have a time in milliseconds."""
    return (silver_laps.where(F.col("lap_time_ms").isNotNull())
            .select("season", "round", "driver_id", "lap_number", "position", "lap_time", "lap_time_ms"))


def fact_pit_stops(silver_stops: DataFrame) -> DataFrame:
    """Stops that have a duration in milliseconds."""
    return (silver_stops.where(F.col("duration_ms").isNotNull())
            .select("season", "round", "driver_id", "stop_number", "lap", "time_of_day", "duration",
                    "duration_ms"))


def _is_true(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def agg_driver_season_stats(facts: DataFrame) -> DataFrame:
    """Per (season, driver): entries, wins, podiums, points finishes, points, averages and DNFs.

    A DNF needs a status other than 'Finished' and no classification; a
    lapped classified car is neither a finish nor a DNF.
    """
    fin = F.col("finish_position")
    status = F.col("status")
    return facts.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("races_entered"),
        F.count_if(fin == 1).alias("wins"),
        F.count_if(fin <= 3).alias("podiums"),
        F.count_if((fin <= 10) & _is_true("is_classified")).alias("points_finishes"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.avg(fin).alias("avg_finish_position"),
        F.avg("grid_position").alias("avg_grid_position"),
        F.min(fin).alias("best_finish"),
        F.count_if(status == "Finished").alias("races_finished"),
        F.count_if((status != "Finished") & (F.col("is_classified") == F.lit(False))).alias("dnfs"),
    )


def agg_constructor_season_stats(facts: DataFrame) -> DataFrame:
    """Per (season, constructor): drivers used, entries, wins, podiums, points, finishes, DNFs, DNF rate.

    A constructor DNF is only "not classified"; the rate rounds half up to one decimal.
    """
    fin = F.col("finish_position")
    stats = facts.groupBy("season", "constructor_id").agg(
        F.countDistinct("driver_id").alias("drivers_used"),
        F.count(F.lit(1)).alias("race_entries"),
        F.count_if(fin == 1).alias("wins"),
        F.count_if(fin <= 3).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.avg(fin).alias("avg_finish_position"),
        F.count_if(F.col("status") == "Finished").alias("finishes"),
        F.count_if(F.col("is_classified") == F.lit(False)).alias("dnfs"),
    )
    rate = F.round(F.col("dnfs").cast("decimal(20,0)") * F.lit(100) / F.col("race_entries"), 1).cast("double")
    return stats.withColumn("dnf_rate_pct", rate)


def agg_circuit_stats(races: DataFrame, laps: DataFrame) -> DataFrame:
    """Per (circuit, country): seasons and races held, first and last season, average and fastest lap.

    Laps are reduced to one (sum, count, min) row per race before joining to
    the calendar, so the join and the final grouping see races, not laps.
    The average weights races by their lap counts, as a mean over all laps does.
    """
    per_race = laps.where(F.col("season").isNotNull() & F.col("round").isNotNull()).groupBy("season", "round").agg(
        F.sum(F.col("lap_time_ms").cast("bigint")).alias("lap_ms_sum"),
        F.count("lap_time_ms").alias("lap_count"),
        F.min("lap_time_ms").alias("lap_ms_min"))
    joined = races.select("race_id", "season", "round", "circuit_id", "country").join(
        per_race, ["season", "round"], "left")
    return joined.groupBy("circuit_id", "country").agg(
        F.countDistinct("season").alias("seasons_held"),
        F.countDistinct("race_id").alias("total_races"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.try_divide(F.sum("lap_ms_sum").cast("double"), F.sum("lap_count").cast("double")).alias("avg_lap_time_ms"),
        F.min("lap_ms_min").alias("fastest_lap_ms"),
    )
