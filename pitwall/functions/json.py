"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "_end_of_value"


def parse_strictly(text: Column) -> Column:
    """Wrap ``text`` as the field ``v`` of a parsed object; NULL unless it is exactly one JSON value.

    The parser alone would stop at the end of a first value and ignore what follows. Inside an object, following text
    must be another field, and inside a list another value; nothing is both, so only a whole value passes as each.
    An object that names a field twice is ambiguous and gives NULL as well.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(f',"{_END}":true}}')))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), as_field)


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for NULL."""
    kind = F.schema_of_variant(F.try_variant_get(parse_strictly(text), "$.v", "variant"))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def whole_number_at(parsed: Column, path: str) -> Column:
    """The whole number, quoted or not, at a path below ``v`` of a strictly parsed value, else NULL."""
    text = F.try_variant_get(parsed, f"$.v.{path}", "string")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
