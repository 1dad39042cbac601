"""Operators on half-open validity ranges, [`valid_from`, `valid_to`).

The work per key is bounded by the number of distinct dates: rows are reduced to one per key and
date before a window sorts them, and empty ranges are dropped before a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.joins import splittable_join
from markbook.operators.ordered import preceding_rows_window

_OVERLAP_SALTS = 4096


def contains_date(date: Column) -> Column:
    """Return whether a row's validity range contains `date`."""
    return (F.col("valid_from") <= date) & (date < F.col("valid_to"))


def is_nonempty_range() -> Column:
    """Return whether a row's range is neither empty nor reversed, or null if either bound is null."""
    return F.col("valid_from") < F.col("valid_to")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Add `columns` from the version of each row's key that is valid on `as_of_date`.

    The versions of a key must not overlap. This is an equi-join with the range as a residual
    condition: a row is compared with at most one version per day of history, and adaptive query
    execution (AQE) splits skewed keys in `df`.
    """
    bounds = F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    candidates = versions.filter(is_nonempty_range()).select(*keys, *bounds, *columns)
    in_range = (F.col("_from") <= as_of_date) & (as_of_date < F.col("_to"))
    return splittable_join(df, candidates, keys, how, also=in_range).drop(
        "_from", "_to"
    )


def merge_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges per key; `merged_rows` counts the input rows in each merged range."""
    island_id = F.count_if(_follows_gap()).over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return (
        _starts(df, keys)
        .withColumn("_island", island_id)
        .groupBy(*keys, "_island")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("_rows").alias("merged_rows"),
        )
        .drop("_island")
    )


def find_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps [`gap_from`, `gap_to`) between the ranges of each key."""
    ranges_after_gaps = _starts(df, keys).filter(_follows_gap())
    return ranges_after_gaps.select(
        *keys, F.col("_reached").alias("gap_from"), F.col("valid_from").alias("gap_to")
    )


def find_overlaps(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Return the rows that overlap an earlier row with the same key, including duplicates after the first.

    Within a salt bucket, a range nested in an earlier one is a definite overlap and cannot affect any
    other row. Only the remaining rows, at most one per bucket and end date, are compared across buckets.
    """
    order = ["valid_from", *tie_breakers]
    is_nested = F.col("_nested")
    local_max_end = F.max("valid_to").over(
        preceding_rows_window([*keys, "_salt"], order)
    )
    global_max_end = F.max("valid_to").over(
        preceding_rows_window([*keys, F.when(is_nested, F.col("_salt"))], order)
    )
    return (
        df.filter(is_nonempty_range())
        .withColumn("_salt", F.spark_partition_id() % _OVERLAP_SALTS)
        .repartition(*keys, "_salt")
        .withColumn(
            "_nested", F.coalesce(F.col("valid_to") <= local_max_end, F.lit(False))
        )
        .withColumn("_reached", global_max_end)
        .filter(is_nested | (F.col("valid_from") < F.col("_reached")))
        .drop("_salt", "_nested", "_reached")
    )


def _starts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and start date, with the maximum end date of earlier rows as `_reached`."""
    return (
        df.filter(is_nonempty_range())
        .groupBy(*keys, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.count("*").alias("_rows"))
        .withColumn(
            "_reached",
            F.max("valid_to").over(preceding_rows_window(keys, ["valid_from"])),
        )
    )


def _follows_gap() -> Column:
    return F.col("_reached") < F.col("valid_from")
