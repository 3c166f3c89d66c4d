"""Pre-race features and finish labels for every race entry.

Form features are windows over (season, driver) ordered by round; prior
season strength comes from the season aggregates shifted by one season and
joined on equality, so a gap year gives NULL rather than an older season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = [
    "season", "grid_position", "qualifying_position", "grid_penalty_positions",
    "driver_prior_season_points", "driver_prior_season_wins", "constructor_prior_season_points",
    "constructor_prior_season_dnf_rate", "circuit_avg_lap_time_ms", "circuit_races_held",
    "is_rookie_or_new_team", "driver_points_this_season_so_far", "driver_avg_finish_last_3",
]
ID_COLUMNS = ["race_id", "race_date", "driver_id", "constructor_id", "circuit_id", "finish_position"]
LABEL_COLUMNS = ["top10_finish", "podium_finish"]
TABLE_COLUMNS = ID_COLUMNS + FEATURE_COLUMNS + LABEL_COLUMNS
PRIOR_COLUMNS = ["driver_prior_season_points", "driver_prior_season_wins",
                 "constructor_prior_season_points", "constructor_prior_season_dnf_rate"]


def points_before_race(df: DataFrame) -> DataFrame:
    """Points the driver scored in earlier rounds of the season (NULL counts 0; 0 at the first race)."""
    w = Window.partitionBy("season", "driver_id").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).over(w)
    return df.withColumn("driver_points_this_season_so_far", F.coalesce(so_far, F.lit(0.0)))


def avg_finish_last_n(df: DataFrame, n: int = 3) -> DataFrame:
    """Mean finish over the previous ``n`` rows; a NULL finish takes a slot but is not averaged."""
    w = Window.partitionBy("season", "driver_id").orderBy("round").rowsBetween(-n, -1)
    return df.withColumn("driver_avg_finish_last_3", F.avg("finish_position").over(w))


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill NULLs in ``col`` with the exact median of its non-NULL values over all rows.

    The median is a scalar subquery: one aggregate, evaluated once and
    inlined as a constant.
    """
    median = df.select(F.median(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), median))


def with_prior_season(df: DataFrame, driver_stats: DataFrame, constructor_stats: DataFrame) -> DataFrame:
    """Attach driver and constructor statistics of exactly the previous season."""
    d = driver_stats.select((F.col("season") + 1).alias("season"), "driver_id",
                            F.col("total_points").alias("driver_prior_season_points"),
                            F.col("wins").alias("driver_prior_season_wins"))
    c = constructor_stats.where(F.col("constructor_id").isNotNull()).select(
        (F.col("season") + 1).alias("season"), "constructor_id",
        F.col("total_points").alias("constructor_prior_season_points"),
        F.col("dnf_rate_pct").alias("constructor_prior_season_dnf_rate"))
    return df.join(d, ["season", "driver_id"], "left").join(c, ["season", "constructor_id"], "left")


def flag_and_fill_missing(df: DataFrame) -> DataFrame:
    """``is_rookie_or_new_team`` = 1 when any prior-season value is missing; then fill those with 0."""
    missing = None
    for c in PRIOR_COLUMNS:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    flagged = df.withColumn("is_rookie_or_new_team", F.when(missing, 1).otherwise(0))
    return flagged.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in PRIOR_COLUMNS})


def race_feature_table(facts: DataFrame, races: DataFrame, driver_stats: DataFrame,
                       constructor_stats: DataFrame, circuit_stats: DataFrame) -> DataFrame:
    """Thirteen pre-race features and two labels for every race-entry fact row, unrun races included."""
    base = facts.select("race_id", "season", "round", "driver_id", "constructor_id", "grid_position",
                        "finish_position", "qualifying_position", "points")
    cal = races.select("race_id", "circuit_id", "race_date")
    df = base.join(cal, "race_id", "left")
    df = avg_finish_last_n(points_before_race(df))
    df = impute_median(df, "driver_avg_finish_last_3")
    df = flag_and_fill_missing(with_prior_season(df, driver_stats, constructor_stats))
    circ = circuit_stats.where(F.col("circuit_id").isNotNull()).select(
        "circuit_id", F.col("avg_lap_time_ms").alias("circuit_avg_lap_time_ms"),
        F.col("total_races").alias("circuit_races_held"))
    df = df.join(circ, "circuit_id", "left")
    fin = F.col("finish_position")
    df = df.withColumns({
        "grid_penalty_positions": F.col("grid_position") - F.col("qualifying_position"),
        "top10_finish": F.when(fin <= 10, 1).otherwise(0),
        "podium_finish": F.when(fin <= 3, 1).otherwise(0),
    })
    return df.select(*TABLE_COLUMNS)


def training_dataset(features: DataFrame) -> DataFrame:
    """Feature rows with a grid, a finish and a qualifying position (drops retirements and unrun races)."""
    return features.dropna(subset=["grid_position", "finish_position", "qualifying_position"])


def label_summary(training: DataFrame) -> DataFrame:
    """Row count, label rates and the number of newcomer rows of the training set."""
    return training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("top10_finish").alias("top10_rate"),
        F.avg("podium_finish").alias("podium_rate"),
        F.count_if(F.col("is_rookie_or_new_team") == 1).alias("newcomer_rows"))


TARGET_RULES = {"top10_finish": 10, "podium_finish": 3}


def grid_baseline_accuracy(training: DataFrame) -> DataFrame:
    """Accuracy of "grid position within the target's cut" on the latest season, per target.

    All seasons are counted in one pass, and the latest season's few rows are kept.
    """
    hits = {t: (F.col("grid_position") <= cut).cast("int") == F.col(t) for t, cut in TARGET_RULES.items()}
    seasons = training.groupBy("season").agg(F.count(F.lit(1)).alias("test_rows"),
                                             *[F.avg(h.cast("double")).alias(t) for t, h in hits.items()])
    latest = seasons.agg(F.max_by(F.struct("season", "test_rows", *TARGET_RULES), "season").alias("last"))
    stacked = latest.select("last", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"last.{t}").alias("baseline_accuracy")) for t in TARGET_RULES])))
    return stacked.select("target", F.col("last.season").cast("int").alias("test_season"),
                          F.coalesce("last.test_rows", F.lit(0).cast("long")).alias("test_rows"), "baseline_accuracy")


def grid_auc_by_season(training: DataFrame) -> DataFrame:
    """Per season and target, the ROC area of the score -grid (ties count one half).

    Rows are first reduced to (season, target, grid) positive and negative
    counts; the pair count then needs only a running sum over those few
    groups, never the pairs themselves.
    """
    stacked = training.select("season", "grid_position", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in TARGET_RULES])))
    counts = stacked.groupBy("season", "target", "grid_position").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    worse = (Window.partitionBy("season", "target").orderBy(F.desc("grid_position"))
             .rowsBetween(Window.unboundedPreceding, -1))
    scored = counts.withColumn("neg_worse", F.coalesce(F.sum("neg").over(worse), F.lit(0)))
    per = scored.groupBy("season", "target").agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * F.col("neg_worse") + F.col("pos") * F.col("neg") * F.lit(0.5)).alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives") * F.col("negatives")).cast("double"))
    return per.select("season", "target", "positives", "negatives", auc.alias("auc"))
