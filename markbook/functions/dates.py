"""Date key, academic year and term expressions, all independent of the session time zone.

A date key is a date encoded as a yyyyMMdd integer. Its parts are extracted arithmetically, so reports
can group by month or academic year without joining the date dimension.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for the current version of a dimension row.
OPEN_END_DATE = date(9999, 12, 31)

# The academic year begins in September, and its second term runs to the end of March.
FIRST_ACADEMIC_MONTH = 9
LAST_WINTER_TERM_MONTH = 3

SECONDS_PER_DAY = 86_400


def date_key(date_col: Column | str) -> Column:
    """Convert a date to its yyyyMMdd key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def key_to_date(key: Column | str) -> Column:
    """Convert a valid date key to a date."""
    return F.make_date(key_to_year(key), key_to_month(key), F.pmod(key, 100))


def key_to_year(key: Column | str) -> Column:
    """Extract the calendar year from a date key."""
    return _integer_divide(key, 10_000).cast("smallint")


def key_to_month(key: Column | str) -> Column:
    """Extract the month (1 to 12) from a date key."""
    return (_integer_divide(key, 100) % 100).cast("smallint")


def key_to_year_month(key: Column | str) -> Column:
    """Truncate a date key to a yyyyMM integer."""
    return _integer_divide(key, 100).cast("int")


def academic_start_year(key: Column | str) -> Column:
    """Return the calendar year in which the date key's academic year starts."""
    return _integer_divide(key_to_year_month(key) - FIRST_ACADEMIC_MONTH, 100).cast(
        "int"
    )


def academic_year(start_year: Column) -> Column:
    """Return the label of the academic year that begins in `start_year`, such as 2024-2025."""
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


def term(key: Column | str) -> Column:
    """Return the term number: 1 for September to December, 2 for January to March, 3 for April to August."""
    month = key_to_month(key)
    return (
        F.when(month >= FIRST_ACADEMIC_MONTH, 1)
        .when(month <= LAST_WINTER_TERM_MONTH, 2)
        .otherwise(3)
    )


def term_key(key: Column | str) -> Column:
    """Convert a date key to a term key: the academic start year followed by the term number."""
    return academic_start_year(key) * 10 + term(key)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return iso_weekday(date_col) >= 6


def monday_week(date_col: Column | str) -> Column:
    """Return the week number (0 to 53), with week 1 starting on the year's first Monday. This is not the ISO week."""
    return _integer_divide(F.dayofyear(date_col) + 6 - F.weekday(date_col), 7)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _integer_divide(dividend: Column | str, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
