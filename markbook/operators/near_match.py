"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64


def find_one_edit_pairs(
    df: DataFrame, id_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return pairs (`id_a`, `id_b`) that share `blocking_keys` and whose strings differ by exactly one code point.

    Strings must be distinct within a block. Each is expanded to itself and its single-deletion variants.
    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if one equals a deletion variant of the other. The join therefore yields no false positives,
    and block size does not matter, even for a hot key such as a placeholder birth date. All deletions in
    a run of repeated characters give the same variant, which is emitted once with its position range.
    """
    chars, variant = F.col("letters"), F.col("rest")
    run_end_markers = F.transform(
        chars, lambda char, i: F.when(~char.eqNullSafe(F.get(chars, i + 1)), i + 1)
    )
    # Represent the unmodified string as a run at position 0.
    run_ends = F.array_prepend(F.array_compact(run_end_markers), 0)
    runs = F.transform(
        "ends", lambda end, i: F.struct(F.zeroifnull(F.get("ends", i - 1) + 1), end)
    )
    variants = (
        df.withColumn("letters", F.regexp_extract_all(text_col, F.lit("(?s)."), 0))
        .withColumn("ends", run_ends)
        .select(*blocking_keys, id_col, text_col, F.inline(runs).alias("first", "last"))
        .withColumn(
            "rest",
            F.when(F.col("last") == 0, F.col(text_col)).otherwise(
                F.overlay(text_col, F.lit(""), "last", 1)
            ),
        )
        .select(
            *blocking_keys,
            F.when(F.length(variant) < _DIGEST_LENGTH, variant)
            .otherwise(F.sha2(variant, 256))
            .alias("variant"),
            F.col(id_col).alias("id"),
            "first",
            "last",
        )
    )
    is_substitution = F.expr("a.first <= b.last AND b.first <= a.last")
    is_insertion = F.expr("a.last = 0 OR b.last = 0")
    # There are far more variants than the size of `df` suggests, so the merge hint prevents a broadcast.
    # The condition is symmetric, so both sides reuse the same shuffle.
    return (
        variants.alias("a")
        .join(variants.alias("b").hint("merge"), [*blocking_keys, "variant"])
        .filter(F.expr("a.id < b.id") & (is_substitution | is_insertion))
        .selectExpr("a.id AS id_a", "b.id AS id_b")
    )
