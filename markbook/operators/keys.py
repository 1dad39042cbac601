"""Surrogate key generation and key-based inserts and updates for tables without enforced constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.numbering import number_rows
from markbook.operators.ordered import first_per_key
from markbook.session import run_concurrently


def assign_keys(
    df: DataFrame, stored: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive `key` values to `df`, sorted by `order` and starting after the maximum in `stored`.

    The keys are deterministic, so task retries and reruns assign the same values.
    """
    jobs = [
        partial(number_rows, df, order, key),
        stored.select(F.zeroifnull(F.max(key))).first,
    ]
    numbered, (max_key,) = run_concurrently(df.sparkSession, jobs)
    return numbered.withColumn(key, F.col(key) + max_key)


def fill_missing_keys(
    df: DataFrame, stored: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Fill null `key` values as in `assign_keys` and flag those rows `is_new`. All rows are materialized once."""
    # Nulls sort first, so the new rows get the next available keys.
    numbered = assign_keys(
        df.withColumnRenamed(key, "_known"), stored, key, ["_known", *order]
    )
    return numbered.withColumns(
        {key: F.coalesce("_known", key), "is_new": F.isnull("_known")}
    ).drop("_known")


def absent_rows(
    incoming: DataFrame, stored: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the rows to insert: the first incoming row for each key that is not in `stored`.

    Deduplication runs first, so the anti-join has no hot keys and reuses the partitioning and sort order.
    Stored keys compress so well that Spark underestimates their size, so the merge hint prevents a broadcast.
    """
    return first_per_key(incoming, [key], order).join(
        stored.select(key).hint("merge"), key, "left_anti"
    )


def stored_keys(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the keys of `stored` that also occur in `incoming`. If `incoming` is small, `stored` is not shuffled."""
    return stored.select(key).join(incoming.select(key).distinct(), key, "left_semi")


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows of `stored` with the columns of `changes`, which must have one row per key."""
    update_cols = [column for column in changes.columns if column != key]
    change = F.col("_change")
    updates = {
        column: F.when(change.isNull(), F.col(column)).otherwise(change[column])
        for column in update_cols
    }
    joined = stored.join(
        changes.select(key, F.struct(*update_cols).alias("_change")), key, "left"
    )
    return joined.withColumns(updates).select(*stored.columns)
