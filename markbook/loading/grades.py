"""Validate grade files and build new rows for the fact table.

A line resolves if its course, school and exam date exist in the dimensions and its student has a version
valid on that date. Unresolved lines are dropped and may load in a later run. Invalid values reject a
file only if they are on a resolved line, whereas a malformed line always rejects it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_not_null
from markbook.loading.lookups import FOREIGN_KEYS, NATURAL_KEYS, Dimensions
from markbook.loading.verdicts import (
    ValidationResult,
    filter_accepted_lines,
    add_validation_status,
    line_stats_aggregates,
    with_line_hash,
)
from markbook.operators.id_screen import IdBitmapIndex
from markbook.operators.joins import broadcast_if_small
from markbook.operators.keys import absent_rows
from markbook.operators.ordered import block_index
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import FACT_GRADES, GRADE_FEED, LOAD_ORDER
from markbook.scratch import materialize_and_measure
from markbook.sources.feeds import Delivery, cast_grade_fields, well_formed_lines

# Flag columns that explain why a well-formed line fails its dimension lookups.
UNRESOLVED_REASONS = (
    "unknown_student",
    "no_valid_version",
    "unknown_course",
    "unknown_school",
    "outside_calendar",
)

# Approximate limit on the ids, or id blocks, broadcast per delivery (8 MB of values).
MAX_BROADCAST_IDS = 1_000_000


def new_facts(
    stored: DataFrame, dimensions: Dimensions, delivery: Delivery
) -> ValidationResult:
    """Return the facts to append, with their source `file_id` and `line_id` but without `loaded_at`.

    The first resolved line is kept for each new grade id. The delivery is read twice: once to validate
    its files, with minimal shuffle, and once to load the accepted ones. Existing ids are read only within
    the delivery's id range, and shuffled only if they share an id block with an incoming line.

    Large deliveries are first prefiltered with a bitmap index, at the cost of extra scans. Lines that are
    already stored, e.g. on a reload, then skip the dimension lookups and the shuffle, and lines with a
    new, unique id are not shuffled or sorted by id.
    """
    lines = cast_grade_fields(with_line_hash(delivery.lines, GRADE_FEED))
    is_accepted = F.isnull("rejection")
    file_statuses, stats = materialize_and_measure(
        add_validation_status(_aggregate_file_stats(lines, dimensions), delivery),
        "file-verdicts",
        lowest=F.min(F.when(is_accepted, F.col("lowest_id"))),
        highest=F.max(F.when(is_accepted, F.col("highest_id"))),
        count=F.zeroifnull(F.sum(F.when(is_accepted, F.col("line_count")))),
        rejected=F.count("rejection"),
    )
    accepted = filter_accepted_lines(
        delivery.lines, broadcast_if_small(file_statuses, stats.pop("rejected"))
    )
    existing = stored.filter(
        F.col("grade_id").between(stats["lowest"], stats["highest"])
    )
    unique_fact_dfs = []
    if stats["count"] > MAX_BROADCAST_IDS:
        dimensions = _with_shuffle_hash_hint(dimensions)
        if index := IdBitmapIndex.build(
            cast_grade_fields(accepted), existing, "grade_id"
        ):
            incoming_id = F.col("grade_id").try_cast("bigint")
            unique_fact_dfs.append(
                _resolve_to_facts(index.fresh(accepted, incoming_id), dimensions)
            )
            accepted = index.unsettled(accepted, incoming_id)
            existing = index.unsettled(existing, F.col("grade_id"))
    existing = _filter_by_id_blocks(existing, cast_grade_fields(accepted), **stats)
    deduplicated = absent_rows(
        _resolve_to_facts(accepted, dimensions), existing, "grade_id", LOAD_ORDER
    )
    return ValidationResult(
        reduce(DataFrame.union, [*unique_fact_dfs, deduplicated]), file_statuses
    )


def build_file_report(grade_lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count malformed, unresolved and invalid lines per file, and flag whether a load would accept the file."""
    lines = cast_grade_fields(grade_lines).select(
        "file_id",
        "well_formed",
        *NATURAL_KEYS,
        _violates_constraints().alias("illegal"),
    )
    is_well_formed = F.col("well_formed")
    is_resolved = all_not_null(FOREIGN_KEYS)
    return (
        dimensions.resolve(lines, "left")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_well_formed).alias("malformed_lines"),
            F.count_if(is_well_formed & ~is_resolved).alias("unresolved_lines"),
            F.count_if(is_well_formed & is_resolved & F.col("illegal")).alias(
                "illegal_lines"
            ),
        )
        .withColumn("accepted", F.expr("malformed_lines = 0 AND illegal_lines = 0"))
    )


def unresolved_lines(grade_lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the well-formed lines a load would drop, with their raw values and the `UNRESOLVED_REASONS` flags."""
    lines = well_formed_lines(
        grade_lines.withColumn("delivered", F.struct(*GRADE_FEED.fields)), GRADE_FEED
    )
    # Each stored student code has exactly one current version.
    known_students = dimensions.dim_student.filter("is_current").selectExpr(
        "student_code", "true AS is_registered"
    )
    return (
        dimensions.resolve(lines, "left")
        .filter(~all_not_null(FOREIGN_KEYS))
        .join(known_students, "student_code", "left")
        .selectExpr(
            "line_id",
            "file_id",
            "delivered.*",
            "is_registered IS NULL AS unknown_student",
            "is_registered IS NOT NULL AND student_sk IS NULL AS no_valid_version",
            "course_sk IS NULL AS unknown_course",
            "school_sk IS NULL AS unknown_school",
            "exam_date_sk IS NULL AS outside_calendar",
        )
    )


def _with_shuffle_hash_hint(dimensions: Dimensions) -> Dimensions:
    """Hint a shuffle hash join if `dim_student` is too large to broadcast, to avoid sorting the grade lines."""
    if dimensions.dim_student.count() <= MAX_BROADCAST_IDS:
        return dimensions
    return dimensions._replace(dim_student=dimensions.dim_student.hint("shuffle_hash"))


def _resolve_to_facts(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Convert raw lines to the output schema of `new_facts`, dropping those that do not resolve."""
    columns = [column for column in FACT_GRADES if column != "loaded_at"]
    return dimensions.resolve(cast_grade_fields(lines), "inner").select(
        *columns, *LOAD_ORDER
    )


def _filter_by_id_blocks(
    stored: DataFrame, lines: DataFrame, lowest: int, highest: int, count: int
) -> DataFrame:
    """Filter stored facts to those that share an id block with any of the `count` incoming lines.

    Small inputs use one id per block. Otherwise, blocks are just wide enough to stay within the broadcast limit.
    """
    bits = (
        0
        if count <= MAX_BROADCAST_IDS
        else ((highest - lowest) // MAX_BROADCAST_IDS).bit_length()
    )
    incoming_blocks = lines.select(block_index("grade_id", bits).alias("block"))
    if count > MAX_BROADCAST_IDS:
        incoming_blocks = incoming_blocks.distinct()
    return stored.join(
        F.broadcast(incoming_blocks),
        block_index("grade_id", bits) == F.col("block"),
        "left_semi",
    )


def _violates_constraints() -> Column:
    """Check whether a line violates a fact table constraint. A grade that overflows to null is a violation."""
    return ~F.coalesce(satisfies_value_rules(*GRADE_FEED.fields), F.lit(False))


def _aggregate_file_stats(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each file's validation stats and id range, resolving only the few lines with invalid values."""
    invalid_line_keys = F.when(
        F.col("well_formed") & _violates_constraints(), F.struct(*NATURAL_KEYS)
    )
    partial_stats = lines.groupBy("file_id", invalid_line_keys.alias("suspect")).agg(
        *line_stats_aggregates(),
        F.min("grade_id").alias("lowest_id"),
        F.max("grade_id").alias("highest_id"),
    )
    return (
        dimensions.resolve(partial_stats.select("*", "suspect.*"), "left")
        .groupBy("file_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.bit_xor("digest").alias("digest"),
            F.min("bad_line_id").alias("bad_line_id"),
            F.sum(F.when(all_not_null(FOREIGN_KEYS), F.col("line_count"))).alias(
                "illegal_lines"
            ),
            F.min("lowest_id").alias("lowest_id"),
            F.max("highest_id").alias("highest_id"),
        )
    )
