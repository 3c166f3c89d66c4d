"""Column expressions for the racing data: durations, text, identifiers, calendar parts.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never throw under ANSI mode (``try_cast``, ``get``).
"""

from pitwall.functions.durations import clock_ms, mixed_ms, seconds_ms
from pitwall.functions.text import blank_to_null, full_name, is_numeric_text, null_when_code
from pitwall.functions.calendar import race_id, result_id, calendar_parts

__all__ = ["clock_ms", "mixed_ms", "seconds_ms", "blank_to_null", "full_name", "is_numeric_text",
           "null_when_code", "race_id", "result_id", "calendar_parts"]
