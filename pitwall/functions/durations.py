"""Duration text to integer milliseconds.

Three grammars exist in the data: lap and session times as ``m:ss.mmm``
(clock), pit-stop durations as ``ss.mmm`` (seconds), and a lenient form that
accepts either (mixed). All truncate toward zero after double arithmetic.
The parts are cut with ``substring_index``, which needs no regular
expression, so the expressions stay cheap even when the optimizer inlines
them into several filter terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import plain_number


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_int_ms(value: Column) -> Column:
    """Truncate a double toward zero to INT; NaN, infinities and overflow give NULL."""
    return value.try_cast("int")


def _colons(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(":"), F.lit("")))


def _clock_value(text: Column) -> Column:
    minutes = F.substring_index(text, ":", 1).try_cast("bigint").cast("double")
    seconds = plain_number(F.substring_index(F.substring_index(text, ":", 2), ":", -1))
    return minutes * F.lit(60000.0) + seconds * F.lit(1000.0)


def clock_ms(c) -> Column:
    """``m:ss.mmm`` to ms: minutes (integer) x 60000 + seconds x 1000, truncated.

    No colon, a non-numeric part, blank or NULL gives NULL; a third part is
    ignored, so ``1:02:03.000`` is 62000 and ``59.123`` is NULL.
    """
    text = _col(c)
    return _to_int_ms(F.when(F.instr(text, ":") > 0, _clock_value(text)))


def seconds_ms(c) -> Column:
    """``ss.mmm`` to ms: seconds x 1000, truncated; text with a colon or junk gives NULL."""
    return _to_int_ms(plain_number(c) * F.lit(1000.0))


def mixed_ms(c) -> Column:
    """Either form to ms, after trimming: one colon is ``m:ss.mmm``, none is seconds.

    Blank, NULL, ``nan``, two or more colons, or any non-numeric part give NULL.
    """
    text = F.trim(_col(c))
    colons = _colons(text)
    value = (F.when(colons == 0, plain_number(text) * F.lit(1000.0))
             .when(colons == 1, _clock_value(text)))
    return _to_int_ms(value)
