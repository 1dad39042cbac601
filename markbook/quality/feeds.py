"""Profile and validate feed files before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_of, first_matching_label
from markbook.functions.parsing import is_valid
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import Feed
from markbook.sources.feeds import Delivery, cast_fields, cast_grade_fields


def field_errors(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid field, labeled `missing` or `bad_format`, with its raw value.

    Only malformed lines are exploded into per-field rows.
    """
    checks = {
        name: is_valid(F.col(name), data_type)
        for name, data_type in feed.fields.items()
    }
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            passed.alias("passed"),
        )
        for name, passed in checks.items()
    ]
    error_type = F.when(F.isnull("raw_value"), "missing").otherwise("bad_format")
    return (
        lines.filter(~all_of(checks.values()))
        .select("line_id", "file_id", F.inline(F.array(*field_structs)))
        .filter("NOT passed")
        .select(
            "line_id", "field_name", "file_id", error_type.alias("problem"), "raw_value"
        )
    )


def profile_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute each field's null, empty, padded and distinct counts, maximum length and most frequent value.

    All metrics derive from counts grouped by field and value, so a heavily skewed value reduces to one row.
    """
    fields = list(feed.fields)
    value_counts = (
        lines.unpivot([], fields, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # Zero-count placeholder rows keep every field in the result when the feed is empty.
    placeholders = lines.sparkSession.tvf.explode(F.lit(fields)).select(
        "col", F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated"), value))
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        value_counts.union(placeholders)
        .groupBy("field_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_lines_where(value.isNull()).alias("null_count"),
            count_lines_where(value == "").alias("empty_count"),
            count_lines_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["negated"]).alias("top_count"),
        )
    )


def check_csv_readability(delivery: Delivery, feed: Feed) -> DataFrame:
    """Report each CSV file's most severe parse error, the number of affected lines and the first one's ID."""

    def summarize_errors(has_error: Column) -> Column:
        return F.struct(
            F.count_if(has_error).alias("lines"),
            F.min(F.when(has_error, F.col("line_id"))).alias("first_id"),
        )

    file_stats = (
        cast_fields(delivery.lines, feed)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            summarize_errors(F.col("is_broken")).alias("broken"),
            summarize_errors(~F.col("well_formed")).alias("malformed"),
        )
    )
    error_conditions = {
        "bad_header": F.col("bad_header"),
        "broken_line": F.col("broken.lines") > 0,
        "bad_value": F.col("malformed.lines") > 0,
    }
    line_errors = F.when(error_conditions["broken_line"], F.col("broken")).otherwise(
        F.col("malformed")
    )
    reported_errors = F.when(~error_conditions["bad_header"], line_errors)
    return delivery.files.join(file_stats, "file_id", "left").select(
        "file_id",
        F.zeroifnull("data_lines").alias("data_lines"),
        first_matching_label(error_conditions, "readable").alias("verdict"),
        F.zeroifnull(reported_errors["lines"]).alias("bad_lines"),
        reported_errors["first_id"].alias("first_bad_line_id"),
    )


def assign_grade_letters(grade_lines: DataFrame) -> DataFrame:
    """Return the value to store, letter grade, and passing and in-range flags for each line with a numeric grade."""
    return (
        cast_grade_fields(grade_lines, "grade_value")
        .filter("well_formed")
        .select(
            "line_id",
            "raw_grade",
            F.col("grade_value").alias("stored_grade"),
            "grade_letter",
            "is_passing",
            F.coalesce(satisfies_value_rules("grade_value"), F.lit(False)).alias(
                "in_range"
            ),
        )
    )
