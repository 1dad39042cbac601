"""Approximate queries that use mergeable sketches where an exact result would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.functions.dates import SECONDS_PER_DAY, academic_year, key_to_date
from markbook.operators.bloom import BloomFilterTable
from markbook.operators.frequent import find_frequent_values
from markbook.operators.totals import with_academic_start_year
from markbook.schemas import GRADE_FEED
from markbook.sources.feeds import well_formed_lines

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
HEAVY_HITTER_SHARE = 0.003


def estimate_distinct_students(
    facts: DataFrame, students: DataFrame, courses: DataFrame, schools: DataFrame
) -> DataFrame:
    """Estimate distinct students with exams per academic year, region and subject area, merging sketches for totals."""
    # Hash the codes because the sketch would skip an empty string.
    hashed_students = students.select(
        "student_sk", F.xxhash64("student_code").alias("person")
    )
    group_keys = ["first_year", "region", "subject_area"]
    level = first_matching_label(
        {"year": F.grouping("region") == 1, "region": F.grouping("subject_area") == 1},
        "subject",
    )
    return (
        with_academic_start_year(facts)
        .join(courses, "course_sk")
        .groupBy("student_sk", "school_sk", "first_year", "subject_area")
        .count()
        .join(schools, "school_sk")
        .join(hashed_students, "student_sk")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("exams"),
            F.hll_sketch_agg("person", HLL_BITS).alias("sketch"),
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            F.sum("exams").alias("exam_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("student_estimate"),
        )
        .withColumn("academic_year", academic_year(F.col("first_year")))
        .select(
            "level",
            "academic_year",
            "region",
            "subject_area",
            "exam_count",
            "student_estimate",
        )
    )


def estimate_load_delays(facts: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of the load delay per region.

    The delay is the number of seconds from the start of the exam day to `loaded_at`.
    """
    exam_day_start = (
        F.unix_date(key_to_date("exam_date_sk")).cast("bigint") * SECONDS_PER_DAY
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.withColumn("delay", F.unix_seconds("loaded_at") - exam_day_start)
        .join(schools, "school_sk")
        .groupBy("region")
        .agg(
            F.count("*").alias("exam_count"),
            F.min("delay").alias("min_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_hitter_codes(
    grade_lines: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the student, course and school codes that appear in more than approximately `min_share` of the lines."""
    heavy_hitters = find_frequent_values(
        grade_lines, ["student_code", "course_code", "school_code"], min_share
    )
    return heavy_hitters.toDF("field_name", "code", "line_estimate", "total_lines")


def flag_possibly_stored(grade_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Check each line with an integer grade id against a Bloom filter of the stored ids.

    `maybe_stored` is true for every stored id and for a small number of false positives.
    """
    incoming_ids = well_formed_lines(grade_lines, GRADE_FEED, "grade_id").select(
        "line_id", "grade_id"
    )
    return BloomFilterTable.build(facts, "grade_id").screen(
        incoming_ids, "grade_id", "maybe_stored"
    )
