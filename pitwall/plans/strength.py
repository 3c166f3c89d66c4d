"""How good a driver is beyond the car: finishes split into a part of the driver and a part of the car."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import drop_staged, stage_table

TOLERANCE = 1e-18  # of the squared remainder, against that of the start
MOST_STEPS = 200
SIDES = ("y", "one")


def driver_strength(facts: DataFrame, shrink: float = 10.0) -> DataFrame:
    """The finish each driver could expect in an average car: ``expected_finish``, lower is better.

    Finishes are explained by one number for all, one per driver and one per car (season and constructor), which
    minimise the squared errors plus ``shrink`` times the squares of the drivers' and cars' numbers. Entries are
    first added up per driver and car. The cars' numbers follow from the drivers', so conjugate gradients solve for the
    drivers alone; each step is two joins over those sums, and only a few totals reach Spark's driver.
    """
    if shrink <= 0:
        raise ValueError("shrink must be above 0")
    rows = facts.where("finish_position is not null and constructor_id is not null and driver_id is not null")
    cells = stage_table(rows.groupBy("season", "constructor_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("finish_position").cast("double").alias("total")), "cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    # Solve for two right-hand sides at once: the finishes around their mean, and ones, from which the common number follows
    start = cells.select("season", "constructor_id", "driver_id", "n", (F.col("total") - mean * F.col("n")).alias("y"),
                         F.col("n").cast("double").alias("one"))
    cars = start.groupBy("season", "constructor_id").agg(
        *[(F.sum(s) / (F.sum("n") + F.lit(shrink))).alias(f"car_{s}") for s in SIDES])
    state = start.join(cars, ["season", "constructor_id"]).groupBy("driver_id").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(s) - F.col("n") * F.col(f"car_{s}")).alias(f"right_{s}") for s in SIDES])
    solved = _solve(cells, stage_table(state, "drivers"), shrink).select("driver_id", *[f"x_{s}" for s in SIDES])

    # The common number makes the errors add up to 0: what is left of the finishes, over what is left of the ones
    left = start.join(solved, "driver_id").groupBy("season", "constructor_id").agg(*[
        (F.sum(F.col(s) - F.col("n") * F.col(f"x_{s}")) * F.lit(shrink) / (F.sum("n") + F.lit(shrink))).alias(s) for s in SIDES])
    y, one = left.agg(*[F.sum(s) for s in SIDES]).first()
    shift = y / one if one else 0.0
    expected = F.lit(mean + shift) + F.col("x_y") - F.lit(shift) * F.col("x_one")
    means = cells.groupBy("driver_id").agg(F.sum("n").alias("races"), (F.sum("total") / F.sum("n")).alias("avg_finish"))
    found = stage_table(means.join(solved, "driver_id").select("driver_id", "races", "avg_finish", expected.alias("expected_finish")), "strength")
    drop_staged(cells)
    return found


def _solve(cells: DataFrame, drivers: DataFrame, shrink: float) -> DataFrame:
    """Conjugate gradients for both right-hand sides at once, scaled by the drivers' entries; returns ``x_<side>`` per driver."""
    scale, car = F.col("n") + F.lit(shrink), ["season", "constructor_id"]
    now = drivers.select("driver_id", "n", *[c for s in SIDES for c in (
        F.lit(0.0).alias(f"x_{s}"), F.col(f"right_{s}").alias(f"rest_{s}"), (F.col(f"right_{s}") / scale).alias(f"step_{s}"))])
    sizes = first = [v or 0.0 for v in now.agg(*[F.sum(F.col(f"rest_{s}") ** 2 / scale) for s in SIDES]).first()]
    stored = drivers
    for _ in range(MOST_STEPS):
        if all(size <= TOLERANCE * start for size, start in zip(sizes, first)):
            return now
        # What cars take up when each driver's finishes move by a step
        taken = cells.join(now.drop("n"), "driver_id").groupBy(*car).agg(
            *[(F.sum(F.col("n") * F.col(f"step_{s}")) / (F.sum("n") + F.lit(shrink))).alias(f"car_{s}") for s in SIDES])
        taken = cells.join(taken, car).groupBy("driver_id").agg(*[F.sum(F.col("n") * F.col(f"car_{s}")).alias(f"taken_{s}") for s in SIDES])
        moved = stage_table(now.join(taken, "driver_id").select(now.columns + [
            (scale * F.col(f"step_{s}") - F.col(f"taken_{s}")).alias(f"moved_{s}") for s in SIDES]), "moved")
        drop_staged(stored)
        stored, columns = moved, ["driver_id", "n"]
        sums = moved.agg(*[F.sum(x) for s in SIDES for x in (
            F.col(f"rest_{s}") ** 2 / scale, F.col(f"step_{s}") * F.col(f"moved_{s}"), F.col(f"rest_{s}") * F.col(f"moved_{s}") / scale, F.col(f"moved_{s}") ** 2 / scale)]).first()
        for k, s in enumerate(SIDES):
            now_size, along, cross, square = sums[4 * k:4 * k + 4]
            length = now_size / along if along else 0.0
            size = max(now_size - 2 * length * cross + length ** 2 * square, 0.0)
            rest = F.col(f"rest_{s}") - F.lit(length) * F.col(f"moved_{s}")
            turn = size / now_size if now_size else 0.0
            columns += [(F.col(f"x_{s}") + F.lit(length) * F.col(f"step_{s}")).alias(f"x_{s}"), rest.alias(f"rest_{s}"),
                        (rest / scale + F.lit(turn) * F.col(f"step_{s}")).alias(f"step_{s}")]
            sizes = [*sizes[:k], size, *sizes[k + 1:]]
        now = moved.select(columns)
    raise ArithmeticError(f"no solution within {MOST_STEPS} steps")
