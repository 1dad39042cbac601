"""Join helpers that let Spark split skewed keys and broadcast small key sets to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_of, all_not_null

MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(rows: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if `key_count`, the number of integer keys a join reads from `rows`, is small enough.

    Spark estimates from the full table size and starts shuffling the other side before it has runtime statistics.
    """
    return F.broadcast(rows) if key_count <= MAX_BROADCAST_KEYS else rows


def splittable_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Perform a skew-tolerant `rows.join(other, keys, how)`, with an optional extra join condition `also`.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that join alone,
    not when an upstream aggregate or a downstream window shares the partitioning. Spark partitions a
    null-safe join by derived expressions rather than the plain join keys, which prevents that sharing.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    candidates = other.filter(all_not_null(keys)).withColumnsRenamed(key_aliases)
    return rows.join(
        candidates, keys_match if also is None else keys_match & also, how
    ).drop(*key_aliases.values())
