"""Strict format validation for raw feed fields.

Spark's casts alone are too lenient: they accept `2026-1` as a date and `NaN` or `12d` as a
number. The text must therefore match a pattern first, and the cast only has to check the range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for typed fields. Integers and numbers allow surrounding spaces; dates do not.
INTEGER_FORMAT = r" *[+-]?[0-9]+ *"
NUMBER_FORMAT = r" *[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *"
DATE_FORMAT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_FORMATS = {
    "smallint": INTEGER_FORMAT,
    "bigint": INTEGER_FORMAT,
    "double": NUMBER_FORMAT,
    "date": DATE_FORMAT,
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing line break, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid(text: Column, data_type: str) -> Column:
    """Check whether the text is non-null and parses as the SQL type `data_type`. Never returns null."""
    if data_type == "string":
        return text.isNotNull()
    value = text.try_cast(data_type)
    in_range = F.abs(value) < math.inf if data_type == "double" else value.isNotNull()
    return text.isNotNull() & matches_fully(text, _FORMATS[data_type]) & in_range
