"""Derived attributes of a student version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate the first and last name as stored, separated by a space."""
    return F.concat("first_name", F.lit(" "), "last_name")


def normalized_full_name() -> Column:
    """Return the full name with both parts trimmed and lowercased. Accents are preserved."""
    return F.concat(
        F.lower(F.trim("first_name")), F.lit(" "), F.lower(F.trim("last_name"))
    )
