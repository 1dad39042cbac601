"""Type 1 slowly changing dimensions (SCD): one row per natural key, overwritten in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.operators.keys import fill_missing_keys


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    surrogate_key: str,
    order: Sequence[str],
) -> DataFrame:
    """Upsert `incoming` into the dimension, setting `load_action` to inserted, updated or untouched.

    `incoming` must have the non-null `order` columns and every dimension column except the surrogate key.
    The latest row per natural key is kept; stored rows have null `order` values and so count as the earliest.
    Existing surrogate keys are preserved, and new ones are assigned in order of first appearance.
    """
    attributes = [
        column
        for column in stored.columns
        if column not in (natural_key, surrogate_key)
    ]
    sort_key = F.struct(*order)
    has_no_key = F.isnull(surrogate_key)
    load_action = first_matching_label(
        {"inserted": has_no_key, "untouched": F.isnull("first_seen")}, "updated"
    )
    merged = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(natural_key)
        .agg(
            F.max(surrogate_key).alias(surrogate_key),
            F.max_by(F.struct(*attributes), sort_key).alias("latest"),
            F.min(F.when(has_no_key, sort_key)).alias("first_seen"),
        )
        .select(
            surrogate_key,
            natural_key,
            "latest.*",
            "first_seen.*",
            load_action.alias("load_action"),
        )
    )
    return fill_missing_keys(merged, stored, surrogate_key, order).select(
        *stored.columns, "load_action"
    )
