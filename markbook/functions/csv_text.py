"""Column expressions for strict CSV parsing.

Fields are comma-separated. A field that starts with a double quote ends at its closing quote, and a
doubled quote inside it is an escaped quote; quotes elsewhere are literal. Spark's CSV reader silently
repairs malformed quoting and applies one header to a whole directory, so it cannot validate input files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.parsing import matches_fully

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_FIELD_IN_FILE = rf"(?:{_QUOTED})?+[^,\r\n]*+"


def split_fields(record: Column) -> Column:
    """Split a record into field values; return null if a quoted field is unclosed or followed by text."""
    plain_fields = F.split(record, ",")
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    has_valid_quoting = matches_fully(record, f"{_FIELD}(?:,{_FIELD})*+")
    return F.when(~record.contains('"'), plain_fields).when(
        has_valid_quoting, F.transform(quoted_fields, _unquote)
    )


def split_records(content: Column) -> Column:
    """Split a file's content into records, allowing line breaks inside quoted fields."""
    return F.regexp_extract_all(
        content, F.lit(rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r\n|\r|\n|\z)")
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
