"""The warehouse star: dense surrogate keys over raw (not cleaned) tables.

Dimensions keep the first arrival per natural key (smallest ``_line``), so a
later correction loses; facts keep every row (results keep the first per
entry). Surrogate keys are numbered 1..n in arrival order with the
distributed numbering operator, and facts look their foreign keys up with
left joins that keep a row whose key is missing. Text that is exactly ``''``
counts as NULL, as after a CSV round trip into a relational database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.functions import blank_to_null, calendar_parts, mixed_ms
from pitwall.operators.dedup import first_per_key
from pitwall.operators.numbering import number_rows


def blanks_as_null(df: DataFrame) -> DataFrame:
    """Every text column with exactly ``''`` turned into NULL."""
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _first_arrivals(raw: DataFrame, keys) -> DataFrame:
    clean = blanks_as_null(raw).dropna(subset=list(keys))
    return first_per_key(clean, keys, "_line")


def _parse_date(c: str):
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def star_dim_drivers(raw_drivers: DataFrame) -> DataFrame:
    """First record per driver with ``driver_key`` and a typed birth date."""
    kept = _first_arrivals(raw_drivers, ["driver_id"]).withColumn("date_of_birth", _parse_date("date_of_birth"))
    numbered = number_rows(kept, "_line", "driver_key")
    return numbered.select("driver_key", "driver_id", "code", "permanent_number", "full_name", "given_name",
                           "family_name", "date_of_birth", "nationality")


def star_dim_constructors(raw_constructors: DataFrame) -> DataFrame:
    """First record per constructor with ``constructor_key``."""
    kept = _first_arrivals(raw_constructors, ["constructor_id"])
    return number_rows(kept, "_line", "constructor_key").select(
        "constructor_key", "constructor_id", "name", "nationality")


def star_dim_circuits(raw_circuits: DataFrame) -> DataFrame:
    """First record per circuit with ``circuit_key`` and DECIMAL(9,6) coordinates."""
    kept = _first_arrivals(raw_circuits, ["circuit_id"]).withColumns({
        "lat": F.round(F.col("lat"), 6).try_cast("decimal(9,6)"),
        "long": F.round(F.col("long"), 6).try_cast("decimal(9,6)"),
    })
    return number_rows(kept, "_line", "circuit_key").select(
        "circuit_key", "circuit_id", "circuit_name", "locality", "country", "lat", "long")


def star_dim_races(raw_races: DataFrame) -> DataFrame:
    """First record per (season, round) with ``race_key``; a rescheduled race keeps its first date."""
    kept = _first_arrivals(raw_races, ["season", "round"]).withColumn("race_date", _parse_date("date"))
    return number_rows(kept, "_line", "race_key").select(
        "race_key", "season", "round", "race_name", "race_date", "circuit_id")


def star_dim_dates(raw_races: DataFrame) -> DataFrame:
    """Every distinct parseable race date, keyed in date order, with calendar parts."""
    dates = (raw_races.select(_parse_date("date").alias("full_date"))
             .where(F.col("full_date").isNotNull()).distinct())
    parts = calendar_parts("full_date")
    numbered = number_rows(dates, "full_date", "date_key")
    return numbered.select("date_key", "full_date", *[v.alias(k) for k, v in parts.items()])


def _lookup(facts: DataFrame, dim: DataFrame, on: list[str], key: str, fact_cols: list[str] | None = None) -> DataFrame:
    """Left-join ``dim``'s surrogate ``key`` onto ``facts`` by natural key ``on``.

    ``fact_cols`` renames the fact's join columns when they differ from the
    dimension's. The optimizer broadcasts the dimension when its measured
    size is small and shuffles both sides otherwise.
    """
    fact_cols = fact_cols or on
    right = dim.select(*[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(on)], F.col(key))
    cond = None
    for i, f in enumerate(fact_cols):
        c = F.col(f) == F.col(f"_lk_{i}")
        cond = c if cond is None else cond & c
    joined = facts.join(right, cond, "left")
    return joined.drop(*[f"_lk_{i}" for i in range(len(on))])


def _race_and_driver_keys(facts: DataFrame, dims: dict) -> DataFrame:
    facts = _lookup(facts, dims["races"], ["season", "round"], "race_key")
    return _lookup(facts, dims["drivers"], ["driver_id"], "driver_key")


def star_fact_results(raw_results: DataFrame, raw_races: DataFrame, dims: dict) -> DataFrame:
    """First record per entry with five foreign keys and DECIMAL(5,2) points.

    Circuit and date come from the first-arrived races row of the entry's
    race; retired drivers keep their numeric position.
    """
    kept = first_per_key(blanks_as_null(raw_results), ["season", "round", "driver_id"], "_line")
    numbered = number_rows(kept, "_line", "result_key")
    first_races = (first_per_key(blanks_as_null(raw_races).dropna(subset=["season", "round"]),
                                 ["season", "round"], "_line")
                   .select(F.col("season").alias("_r_season"), F.col("round").alias("_r_round"),
                           F.col("circuit_id").alias("_r_circuit_id"),
                           _parse_date("date").alias("_r_date")))
    with_race = numbered.join(first_races, (F.col("season") == F.col("_r_season"))
                              & (F.col("round") == F.col("_r_round")), "left")
    keyed = _race_and_driver_keys(with_race, dims)
    keyed = _lookup(keyed, dims["constructors"], ["constructor_id"], "constructor_key")
    keyed = _lookup(keyed, dims["circuits"], ["circuit_id"], "circuit_key", ["_r_circuit_id"])
    keyed = _lookup(keyed, dims["dates"], ["full_date"], "date_key", ["_r_date"])
    return keyed.select(
        "result_key", "race_key", "driver_key", "constructor_key", "circuit_key", "date_key",
        F.col("grid").alias("grid_position"), F.col("position").alias("finish_position"), "position_text",
        F.col("points").try_cast("decimal(5,2)").alias("points"), F.col("laps").alias("laps_completed"),
        "status", "fastest_lap_rank", "fastest_lap_time")


def star_fact_lap_times(raw_laps: DataFrame, dims: dict) -> DataFrame:
    """Every raw lap row with race and driver keys; milliseconds from either duration form."""
    numbered = number_rows(blanks_as_null(raw_laps), "_line", "lap_key")
    keyed = _race_and_driver_keys(numbered, dims)
    return keyed.select("lap_key", "race_key", "driver_key", "lap_number", "position",
                        F.col("time").alias("lap_time"), mixed_ms("time").alias("lap_time_ms"))


def star_fact_pit_stops(raw_stops: DataFrame, dims: dict) -> DataFrame:
    """Every raw stop row with race and driver keys; the duration stays text."""
    numbered = number_rows(blanks_as_null(raw_stops), "_line", "pitstop_key")
    keyed = _race_and_driver_keys(numbered, dims)
    return keyed.select("pitstop_key", "race_key", "driver_key", F.col("stop").alias("stop_number"), "lap",
                        F.col("time").alias("time_of_day"), "duration")


def star_fact_qualifying(raw_qualifying: DataFrame, dims: dict) -> DataFrame:
    """Every raw qualifying row with race, driver and constructor keys; session times stay text."""
    numbered = number_rows(blanks_as_null(raw_qualifying), "_line", "qual_key")
    keyed = _race_and_driver_keys(numbered, dims)
    keyed = _lookup(keyed, dims["constructors"], ["constructor_id"], "constructor_key")
    return keyed.select("qual_key", "race_key", "driver_key", "constructor_key", "position",
                        F.col("q1").alias("q1_time"), F.col("q2").alias("q2_time"), F.col("q3").alias("q3_time"))


# dimension name -> (raw table it is built from, builder)
DIMENSION_BUILDERS = {
    "drivers": ("drivers", star_dim_drivers),
    "constructors": ("constructors", star_dim_constructors),
    "circuits": ("circuits", star_dim_circuits),
    "races": ("races", star_dim_races),
    "dates": ("races", star_dim_dates),
}

# fact name -> dimensions whose keys it looks up
FACT_DIMENSIONS = {
    "fact_results": ("races", "drivers", "constructors", "circuits", "dates"),
    "fact_lap_times": ("races", "drivers"),
    "fact_pit_stops": ("races", "drivers"),
    "fact_qualifying": ("races", "drivers", "constructors"),
}


def star_dimension(name: str, raw: dict) -> DataFrame:
    """One warehouse dimension from the raw tables (``raw`` maps table name to frame)."""
    table, build = DIMENSION_BUILDERS[name]
    return build(raw[table])


def star_dimensions(raw: dict) -> dict:
    """The five warehouse dimensions from the raw tables (``raw`` maps table name to frame)."""
    return {name: star_dimension(name, raw) for name in DIMENSION_BUILDERS}


def star_fact(name: str, raw: dict, dims: dict) -> DataFrame:
    """One warehouse fact; ``dims`` needs only the dimensions in :data:`FACT_DIMENSIONS`."""
    if name == "fact_results":
        return star_fact_results(raw["race_results"], raw["races"], dims)
    if name == "fact_lap_times":
        return star_fact_lap_times(raw["lap_times"], dims)
    if name == "fact_pit_stops":
        return star_fact_pit_stops(raw["pit_stops"], dims)
    if name == "fact_qualifying":
        return star_fact_qualifying(raw["qualifying"], dims)
    raise KeyError(name)
