"""Integrity constraints for the star schema, applicable to any table with the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.loading.lookups import FOREIGN_KEYS, Dimensions
from markbook.operators.intervals import find_gaps, find_overlaps
from markbook.operators.keys import stored_keys
from markbook.quality.rules import satisfies_value_rules


class IntegrityError(ValueError):
    """Raised when rows about to be written violate an integrity constraint."""


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls in a single pass and return one row per column."""
    return (
        df.select(
            F.count("*").alias("row_count"),
            *(F.count(column).alias(column) for column in df.columns),
        )
        .unpivot("row_count", df.columns, "column_name", "filled")
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            "filled = row_count AS passed",
        )
    )


def domain_violations(df: DataFrame, column: str) -> DataFrame:
    """Return each invalid non-null value in `column` with its row count."""
    return (
        df.filter(~satisfies_value_rules(column))
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def range_violations(facts: DataFrame) -> DataFrame:
    """Return facts with an out-of-range grade or a non-positive attempt number. Nulls are not violations."""
    bad_grade = ~satisfies_value_rules("grade_value")
    bad_attempt = ~satisfies_value_rules("attempt_number")
    return facts.filter(bad_grade | bad_attempt).select(
        "grade_id",
        "grade_value",
        "attempt_number",
        F.coalesce(bad_grade, F.lit(False)).alias("bad_grade"),
        F.coalesce(bad_attempt, F.lit(False)).alias("bad_attempt"),
    )


def key_conflicts(staged_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return staged keys that are duplicated or already exist as a primary key in `target_df`.

    A `staged_variants` value of 1 means all staged rows for the key are identical.
    """
    variants = (
        staged_df.filter(F.isnotnull(key))
        .groupBy(*staged_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        variants.groupBy(key)
        .agg(
            F.sum("copies").alias("staged_rows"), F.count("*").alias("staged_variants")
        )
        .join(
            stored_keys(staged_df, target_df, key).withColumn(
                "found", F.lit(1).cast("bigint")
            ),
            key,
            "left",
        )
        .select(
            F.col(key).alias("key_value"),
            "staged_rows",
            F.zeroifnull("found").alias("stored_rows"),
            "staged_variants",
        )
        .filter("staged_rows + stored_rows > 1")
    )


def unmatched_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, checking all four in one scan of the facts."""
    dimension_keys = [
        keys_df.select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("bigint").alias("key_value"),
        )
        for key, keys_df in dimensions.key_values().items()
    ]
    return (
        facts.unpivot("grade_id", list(FOREIGN_KEYS), "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"), F.min("grade_id").alias("first_grade_id"))
        .join(
            reduce(DataFrame.union, dimension_keys),
            ["column_name", "key_value"],
            "left_anti",
        )
    )


def validity_violations(versions: DataFrame) -> DataFrame:
    """Return student versions whose validity range is `reversed` or has an `overlap` with an earlier version."""
    ranges = versions.filter("student_code IS NOT NULL").select(
        "student_code", "student_sk", "valid_from", "valid_to"
    )
    reversed_ranges = ranges.filter("valid_to < valid_from").withColumn(
        "problem", F.lit("reversed")
    )
    overlaps = find_overlaps(
        ranges, ["student_code"], [F.asc_nulls_last("student_sk"), "valid_to"]
    )
    return reversed_ranges.union(overlaps.withColumn("problem", F.lit("overlap")))


def current_violations(versions: DataFrame) -> DataFrame:
    """Return students without exactly one current version. Null student codes are grouped together."""
    return (
        versions.groupBy("student_code")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if("is_current").alias("current_count"),
        )
        .filter("current_count != 1")
    )


def history_gaps(versions: DataFrame) -> DataFrame:
    """Return gaps between each student's validity ranges. A load would drop exams dated within a gap."""
    gaps = find_gaps(versions.filter("student_code IS NOT NULL"), ["student_code"])
    return gaps.withColumn("gap_days", F.datediff("gap_to", "gap_from"))


def validate_student_history(versions: DataFrame) -> None:
    """Raise `IntegrityError` unless every student has one current version and no bad range."""
    range_errors = validity_violations(versions).select("student_code", "problem")
    count_errors = current_violations(versions).selectExpr(
        "student_code", "concat(current_count, ' current versions')"
    )
    if violation := range_errors.union(count_errors).first():
        raise IntegrityError(
            f"History of student {violation.student_code!r}: {violation.problem}"
        )
