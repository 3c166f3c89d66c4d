"""Reports and dashboard layers over the gold and warehouse tables.

Top-k reports sort with ``orderBy().limit(k)``, which keeps at most k rows
per partition before the merge. The one whole-table ranking (lap records)
ranks one row per circuit, a set bounded by the domain rather than the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedup import latest_per_key
from pitwall.operators.numbering import rank_bounded, top_k


def latest_scored_season(stats: DataFrame) -> DataFrame:
    """One-row frame with the largest season having a non-NULL ``total_points``."""
    return stats.where(F.col("total_points").isNotNull()).agg(F.max("season").alias("season"))


def championship_leaders(driver_stats: DataFrame) -> DataFrame:
    """Per season, the driver with the most points; ties to more wins, then the smaller driver id.

    An aggregation (not a window), so a season's rows are reduced map-side.
    """
    scored = driver_stats.where(F.col("total_points").isNotNull())
    rank_key = F.struct((-F.col("total_points")).alias("p"), (-F.col("wins")).alias("w"),
                        F.col("driver_id").alias("d"))
    best = scored.groupBy("season").agg(
        F.min_by(F.struct("driver_id", "total_points", "wins", "races_entered"), rank_key).alias("_best"))
    return best.select("season", "_best.driver_id", "_best.total_points", "_best.wins", "_best.races_entered")


def _season_filter(stats: DataFrame, season: int | None) -> DataFrame:
    if season is not None:
        return stats.where(F.col("season") == F.lit(season))
    latest = latest_scored_season(stats)
    return stats.join(F.broadcast(latest), "season", "left_semi")


def season_standings_drivers(driver_stats: DataFrame, season: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` drivers of a season (default the latest scored one) by points, then driver id."""
    rows = _season_filter(driver_stats, season).select("season", "driver_id", "total_points", "wins", "podiums")
    ranked = top_k(rows, [F.desc_nulls_last("total_points"), F.asc_nulls_last("driver_id")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def season_standings_constructors(constructor_stats: DataFrame, season: int | None = None,
                                  k: int = 10) -> DataFrame:
    """Top ``k`` constructors of a season (default the latest scored one) by points."""
    rows = _season_filter(constructor_stats, season).select(
        "season", "constructor_id", "total_points", "wins", "dnf_rate_pct")
    ranked = top_k(rows, [F.desc_nulls_last("total_points"), F.asc_nulls_last("constructor_id")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_circuits(circuit_stats: DataFrame, k: int = 10) -> DataFrame:
    """Circuits that held the most races."""
    rows = circuit_stats.select("circuit_id", "country", "total_races", "seasons_held", "first_season",
                                "last_season")
    ranked = top_k(rows, [F.desc_nulls_last("total_races"), F.asc_nulls_last("circuit_id"),
                          F.asc_nulls_last("country")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def lap_records(circuit_stats: DataFrame) -> DataFrame:
    """Every circuit ranked by its fastest lap (NULL last), with its race history."""
    rows = circuit_stats.select("circuit_id", "country", "fastest_lap_ms", "avg_lap_time_ms", "total_races",
                                "first_season", "last_season")
    ranked = rank_bounded(rows, [F.asc_nulls_last("fastest_lap_ms"), F.asc_nulls_last("circuit_id"),
                                 F.asc_nulls_last("country")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def career_points(star_results: DataFrame, star_drivers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` career point totals by driver name from the warehouse star."""
    joined = star_results.select("driver_key", "points").join(
        star_drivers.select("driver_key", "full_name"), "driver_key", "inner")
    totals = joined.groupBy("full_name").agg(F.sum("points").cast("decimal(15,2)").alias("career_points"))
    ranked = top_k(totals, [F.desc_nulls_last("career_points"), F.asc_nulls_last("full_name")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "full_name", "career_points")


def overview_kpis(races: DataFrame, facts: DataFrame) -> DataFrame:
    """Headline counts: races (unrun included), seasons, drivers and constructors.

    Each side is reduced to one row on its own; the two rows are stacked and
    folded, so no join is needed.
    """
    r = races.agg(F.count(F.lit(1)).alias("races"), F.countDistinct("season").alias("seasons"))
    f = facts.agg(F.countDistinct("driver_id").alias("drivers"),
                  F.countDistinct("constructor_id").alias("constructors"))
    both = r.unionByName(f, allowMissingColumns=True)
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in ["races", "seasons", "drivers", "constructors"]])


def points_trend(driver_stats: DataFrame) -> DataFrame:
    """Points awarded per season, with driver and scoring-driver counts."""
    return driver_stats.groupBy("season").agg(
        F.sum("total_points").alias("total_points"),
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("total_points") > 0).alias("scoring_drivers"))


def circuit_map_points(circuits: DataFrame, circuit_stats: DataFrame) -> DataFrame:
    """Each circuit with its coordinates and the races it held (0 when none)."""
    held = circuit_stats.groupBy("circuit_id").agg(F.sum("total_races").alias("_held"))
    joined = circuits.join(held, "circuit_id", "left")
    return joined.select("circuit_id", "circuit_name", "country", "lat", "long",
                         F.coalesce(F.col("_held"), F.lit(0)).cast("bigint").alias("total_races"))


def cumulative_points(facts: DataFrame) -> DataFrame:
    """Running championship total per (season, driver) through the rounds; NULL points count as 0."""
    w = (Window.partitionBy("season", "driver_id").orderBy("round")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    return facts.select("season", "round", "driver_id", "points", F.sum(pts).over(w).alias("cumulative_points"))


def top_winners(driver_stats: DataFrame, seasons: Iterable[int] | None = None, k: int = 10) -> DataFrame:
    """Drivers with the most wins over ``seasons`` (default all), with the seasons they raced."""
    rows = driver_stats
    if seasons is not None:
        rows = rows.where(F.col("season").isin(list(seasons)))
    totals = rows.groupBy("driver_id").agg(
        F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("wins"),
        F.countDistinct("season").alias("seasons_raced"))
    ranked = top_k(totals, [F.desc_nulls_last("wins"), F.asc_nulls_last("driver_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "driver_id", "wins", "seasons_raced")


def constructor_pit_stop_stats(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Per (season, constructor): stops made, timed stops, median, mean and best stop in ms.

    The constructor of a stop is the one its driver raced for in that race
    (silver results, one row per entry); stops whose entry has no result, or
    whose round is unknown, fall under a NULL constructor. A group is one
    team's season, bounded by the calendar, so the exact median stays cheap.
    """
    teams = results.select("season", "round", "driver_id", "constructor_id")
    stops = pit_stops.select("season", "round", "driver_id", "duration_ms").join(
        teams, ["season", "round", "driver_id"], "left")
    return stops.groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("duration_ms").alias("timed_stops"),
        F.median("duration_ms").cast("double").alias("median_stop_ms"),
        F.avg("duration_ms").alias("avg_stop_ms"),
        F.min("duration_ms").alias("best_stop_ms"))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Per season and constructor, each pair of teammates and how often each beat the other.

    Pairs are made within one team's entries of one race, a handful of rows.
    A race counts for neither driver when a position is missing or equal.
    """
    entries = results.where(F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull()).select(
        "season", "round", "constructor_id", "driver_id", "qualifying_position", "finish_position")
    race = ["season", "round", "constructor_id"]
    first, second = (entries.select(*race, *[F.col(c).alias(f"{c}_{side}") for c in entries.columns if c not in race])
                     for side in "ab")
    pairs = first.join(second, race).where("driver_id_a < driver_id_b")

    def beats(column: str, one: str, other: str):
        return F.count_if(F.col(f"{column}_{one}") < F.col(f"{column}_{other}"))

    return (pairs.groupBy("season", "constructor_id", F.col("driver_id_a").alias("driver_a"), F.col("driver_id_b").alias("driver_b"))
            .agg(F.count(F.lit(1)).alias("races_together"),
                 beats("qualifying_position", "a", "b").alias("a_outqualified"),
                 beats("qualifying_position", "b", "a").alias("b_outqualified"),
                 beats("finish_position", "a", "b").alias("a_outfinished"),
                 beats("finish_position", "b", "a").alias("b_outfinished")))


def lap_time_consistency(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each driver's lap times in a race, laps with a pit stop left out."""
    pit = stops.select("season", "round", "driver_id", F.col("lap").alias("lap_number"))
    clean = laps.where(F.col("round").isNotNull()).join(pit, ["season", "round", "driver_id", "lap_number"], "left_anti")
    return clean.groupBy("season", "round", "driver_id").agg(
        F.count(F.lit(1)).alias("clean_laps"), F.avg("lap_time_ms").alias("mean_lap_ms"),
        F.stddev_samp("lap_time_ms").alias("stddev_lap_ms"))


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """The pace of each stint between pit stops, and how it changes with tyre age, in races with known stops.

    ``laps`` are timed laps and ``stops`` cleaned pit stops. Pit laps end a stint and belong to none. The straight line
    ``fitted_first_ms`` to ``fitted_last_ms`` is fitted to the stint's lap times; one lap alone is its own line.
    """
    race, entry = ["season", "round"], ["season", "round", "driver_id"]
    pits = stops.where("round is not null and lap is not null").select(*entry, F.col("lap").alias("lap_number"))
    timed = laps.where("round is not null").join(pits.select(*race).distinct(), race, "left_semi")
    driven = timed.select(*entry, "lap_number", "lap_time_ms", F.lit(0).alias("pit")).unionByName(
        pits.select(*entry, "lap_number", F.lit(None).cast("int").alias("lap_time_ms"), F.lit(1).alias("pit")))
    each = driven.groupBy(*entry, "lap_number").agg(F.max("lap_time_ms").alias("lap_time_ms"), F.max("pit").alias("pit"))
    before = Window.partitionBy(*entry).orderBy("lap_number").rowsBetween(Window.unboundedPreceding, -1)
    cut = each.withColumn("stint", (F.coalesce(F.sum("pit").over(before), F.lit(0)) + 1).cast("int")).where("pit = 0")
    slope = F.coalesce(F.regr_slope("lap_time_ms", "lap_number"), F.lit(0.0))
    stints = cut.groupBy(*entry, "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.avg("lap_time_ms").alias("mean_lap_ms"), F.avg("lap_number").alias("middle"), slope.alias("slope"))

    def fitted(lap: str):
        return (F.col("mean_lap_ms") + F.col("slope") * (F.col(lap) - F.col("middle"))).alias(f"fitted_{lap.removesuffix('_lap')}_ms")

    return stints.select(*entry, "stint", "laps", "first_lap", "last_lap", "mean_lap_ms", fitted("first_lap"), fitted("last_lap"))


def sector_time_gaps(laps: DataFrame, sectors: DataFrame) -> DataFrame:
    """In which sector each driver loses time to the leader of the same lap.

    ``laps`` are cleaned laps and ``sectors`` raw sector times, of which the latest row of a lap counts. The leader is the
    driver in the smallest position, ties to the first id. Gaps are negative where the driver was faster.
    """
    race, lap, key = ["season", "round"], ["season", "round", "lap_number"], ["season", "round", "lap_number", "driver_id"]
    times = latest_per_key(sectors.dropna(subset=key), key, "_line", unique_order=True, together=race).select(
        *key, F.lit(True).alias("timed"), *[F.when(F.col(f"sector_{k}_ms") > 0, F.col(f"sector_{k}_ms")).alias(f"t{k}") for k in (1, 2, 3)])
    driven = laps.where("round is not null").select(*key, "position", F.lit(True).alias("driven"))
    # A race's laps and times share a task, where one sort serves both windows
    both = driven.unionByName(times, allowMissingColumns=True).repartition(*race)
    own, of_lap = Window.partitionBy(*key), Window.partitionBy(*lap)
    each = both.withColumns({c: F.max(c).over(own) for c in ("timed", "t1", "t2", "t3")})
    leader = F.min(F.when(F.col("position").isNotNull(), F.struct("position", "driver_id", "t1", "t2", "t3")))
    gaps = each.withColumn("ahead", leader.over(of_lap)).where("driven and timed").select(
        *key, F.col("ahead.driver_id").alias("leader_id"), *[(F.col(f"t{k}") - F.col(f"ahead.t{k}")).alias(f"gap_{k}_ms") for k in (1, 2, 3)])
    most = F.greatest(*[F.coalesce(f"gap_{k}_ms", F.lit(0)) for k in (1, 2, 3)])
    worst = F.when(most > 0, F.array_position(F.array("gap_1_ms", "gap_2_ms", "gap_3_ms"), most).cast("int"))
    return gaps.withColumn("worst_sector", worst)


def circuit_history_before_race(races: DataFrame, laps: DataFrame) -> DataFrame:
    """What was known of each race's circuit beforehand: races held there, and their mean lap time over all laps."""
    per_race = laps.where("round is not null").groupBy("season", "round").agg(
        F.sum(F.col("lap_time_ms").cast("bigint")).alias("ms"), F.count("lap_time_ms").alias("laps"))
    before = Window.partitionBy("circuit_id").orderBy("season", "round").rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("circuit_id").isNotNull()
    return races.select("race_id", "season", "round", "circuit_id").join(per_race, ["season", "round"], "left").select(
        "race_id", "season", "round", "circuit_id",
        F.when(known, F.count(F.lit(1)).over(before)).otherwise(0).alias("races_held_before"),
        F.when(known, F.try_divide(F.sum("ms").over(before), F.sum("laps").over(before))).cast("double").alias("avg_lap_time_ms_before"))
