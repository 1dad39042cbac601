"""Anonymized student results for external release, with names and codes removed and rare attributes suppressed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.measures import avg_grade
from markbook.operators.joins import splittable_join
from markbook.operators.totals import aggregate_student_totals
from markbook.scratch import materialize

MIN_GROUP_SIZE = 5
# Quasi-identifiers are suppressed from last to first. The first two are never suppressed in released records.
QUASI_IDENTIFIERS = ("gender", "birth_year", "parent_education", "city")
MAX_SUPPRESSED_IDENTIFIERS = 2


def anonymize_student_records(
    facts: DataFrame, students: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return k-anonymized `QUASI_IDENTIFIERS`, `hidden_traits`, `exam_count` and `avg_grade` per student with exams.

    Each pass suppresses one more quasi-identifier and releases the remaining records that form groups of at
    least `min_group_size`. `hidden_traits` is the number of suppressed quasi-identifiers, or null if the record
    must be withheld. The passes operate on group counts, so the records themselves are joined only once.
    """
    profiles = students.filter("is_current").withColumn(
        "birth_year", F.year("birth_date")
    )
    results = aggregate_student_totals(facts, students).join(profiles, "student_code")
    records = materialize(
        results.select(
            *QUASI_IDENTIFIERS, "exam_count", avg_grade().alias("avg_grade")
        ),
        "research-records",
    )
    groups = records.groupBy(*QUASI_IDENTIFIERS).agg(F.count("*").alias("size"))
    groups = materialize(
        groups.withColumn("hidden_traits", F.when(F.col("size") >= min_group_size, 0)),
        "trait-groups",
    )
    for suppressed_count in range(1, MAX_SUPPRESSED_IDENTIFIERS + 1):
        retained_columns = list(QUASI_IDENTIFIERS[:-suppressed_count])
        pooled_sizes = (
            groups.filter("hidden_traits IS NULL")
            .groupBy(retained_columns)
            .agg(F.sum("size").alias("pooled"))
        )
        suppression_level = F.coalesce(
            "hidden_traits", F.when(F.col("pooled") >= min_group_size, suppressed_count)
        )
        groups = (
            groups.join(pooled_sizes, retained_columns, "left")
            .withColumn("hidden_traits", suppression_level)
            .drop("pooled")
        )
    masked_columns = [
        F.when(
            F.col("hidden_traits") < len(QUASI_IDENTIFIERS) - index, F.col(column)
        ).alias(column)
        for index, column in enumerate(QUASI_IDENTIFIERS)
    ]
    return splittable_join(records, groups, QUASI_IDENTIFIERS).select(
        *masked_columns, "hidden_traits", "exam_count", "avg_grade"
    )
