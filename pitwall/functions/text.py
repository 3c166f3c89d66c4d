"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Exactly ``''`` becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def null_when_code(value, code, codes) -> Column:
    """NULL ``value`` when ``code`` is one of ``codes``; any other code or NULL keeps it."""
    return F.when(_col(code).isin(list(codes)), F.lit(None)).otherwise(_col(value))


def is_numeric_text(c) -> Column:
    """True when the text is one or more ASCII digits, false otherwise, NULL for NULL."""
    return _col(c).rlike(r"^[0-9]+\z")


def plain_number(c) -> Column:
    """The text's value as a double if it is a plain decimal number, else NULL.

    A cast alone would also take forms such as ``1.5f``, ``0x1p3`` or ``NaN``.
    """
    text = _col(c)
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), text.try_cast("double"))


def whole_number(c) -> Column:
    """The text's value as an INT if it is a whole number in that range, such as ``2`` or ``2.0``, else NULL."""
    value = plain_number(c)
    return F.when(value == F.floor(value), value.try_cast("int"))


def full_name(given, family) -> Column:
    """Given name, a space, family name, trimmed; a missing part counts as empty."""
    return F.trim(F.concat(F.coalesce(_col(given), F.lit("")), F.lit(" "),
                           F.coalesce(_col(family), F.lit(""))))
