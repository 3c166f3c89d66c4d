"""Race identifiers and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def race_id(season="season", round_="round") -> Column:
    """``season_round`` with the round zero-padded to at least two digits (``2024_01``, ``2024_100``).

    NULL when either part is NULL.
    """
    r = _col(round_).cast("string")
    padded = F.when(F.length(r) < 2, F.lpad(r, 2, "0")).otherwise(r)
    return F.concat(_col(season).cast("string"), F.lit("_"), padded)


def result_id(race, driver="driver_id") -> Column:
    """``race_id`` and driver id joined by ``_``; NULL when either is NULL."""
    return F.concat(_col(race), F.lit("_"), _col(driver))


def calendar_parts(c) -> dict[str, Column]:
    """Year, month, quarter, day, full English month name and a weekend flag of a date."""
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day": F.dayofmonth(d),
        "month_name": F.date_format(d, "MMMM"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }
