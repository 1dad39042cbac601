"""Results by school and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.analytics.standard_reports import MIN_RANKED_EXAMS, TOP_STUDENT_COUNT
from markbook.functions.conditions import first_matching_label
from markbook.functions.dates import academic_year, key_to_date
from markbook.functions.measures import (
    TOTAL_COLUMNS,
    avg_grade,
    summary_metrics,
    merged_totals,
    sample_variance,
)
from markbook.operators.ordered import preceding_rows_window, top_per_key
from markbook.operators.totals import (
    aggregate_student_totals,
    aggregate_totals,
    with_academic_start_year,
    with_student_code,
)
from markbook.schemas import GENDERS
from markbook.scratch import materialize


def top_students(
    facts: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    top_n: int = TOP_STUDENT_COUNT,
) -> DataFrame:
    """Return each school's `top_n` students by mean grade at that school, across all student versions."""
    candidates = (
        aggregate_student_totals(facts, students, "school_sk")
        .filter(F.col("exam_count") >= MIN_RANKED_EXAMS)
        .withColumn("avg_grade", avg_grade())
    )
    top_ranked = top_per_key(
        candidates, ["school_sk"], [F.desc("avg_grade"), "student_code"], top_n, "place"
    )
    return top_ranked.join(schools, "school_sk").select(
        "school_code", "student_code", "place", "exam_count", "avg_grade"
    )


def regional_results(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Roll up results and exact distinct student counts by school, city and region, with a grand total."""
    rollup_columns = {"total": "region", "region": "city", "city": "school_code"}
    level = first_matching_label(
        {name: F.grouping(column) == 1 for name, column in rollup_columns.items()},
        "school",
    )
    return (
        with_student_code(aggregate_totals(facts, "student_sk", "school_sk"), students)
        .join(schools, "school_sk")
        .rollup("region", "city", "school_code")
        .agg(
            level.alias("level"),
            F.count_distinct("student_code").alias("student_count"),
            *merged_totals(),
        )
        .select(
            "level",
            "region",
            "city",
            "school_code",
            "exam_count",
            "student_count",
            *summary_metrics(),
        )
    )


def regional_gender_gap(
    facts: DataFrame, students: DataFrame, courses: DataFrame, schools: DataFrame
) -> DataFrame:
    """Compute the gap between female and male mean grades, and its standard error, per region and subject."""
    totals_per_gender = [
        F.sum(F.when(F.col("gender") == gender, F.col(total)).otherwise(0)).alias(
            f"{gender.lower()}_{total}"
        )
        for gender in GENDERS
        for total in TOTAL_COLUMNS
    ]
    gap_variance = F.try_divide(sample_variance("f_"), "f_exam_count") + F.try_divide(
        sample_variance("m_"), "m_exam_count"
    )
    return (
        aggregate_totals(
            facts.join(courses, "course_sk"), "student_sk", "school_sk", "subject_area"
        )
        .join(schools, "school_sk")
        .join(students.select("student_sk", "gender"), "student_sk")
        .groupBy("region", "subject_area")
        .agg(*totals_per_gender)
        .withColumns(
            {
                "f_avg": avg_grade("f_"),
                "m_avg": avg_grade("m_"),
                "std_error": F.sqrt(gap_variance),
            }
        )
        .selectExpr(
            "region",
            "subject_area",
            "f_exam_count AS f_count",
            "m_exam_count AS m_count",
            "f_avg",
            "m_avg",
            "round(f_avg - m_avg, 2) AS gap",
            "std_error",
        )
    )


def year_over_year(facts: DataFrame, schools: DataFrame) -> DataFrame:
    """Rank schools within each region and academic year, with the change from the immediately preceding year.

    Ranks are derived from school counts per rounded mean grade. There are at most 2,001 distinct means
    per region and year, so no task has to sort all schools in a region.
    """
    yearly_results = materialize(
        aggregate_totals(with_academic_start_year(facts), "school_sk", "first_year")
        .join(schools, "school_sk")
        .select(
            "school_code",
            "first_year",
            "region",
            "exam_count",
            avg_grade().alias("avg_grade"),
        ),
        "school-years",
    )
    rank_keys = ["region", "first_year", "avg_grade"]
    higher_ranked_count = F.sum("count").over(
        preceding_rows_window(["region", "first_year"], [F.desc("avg_grade")])
    )
    ranks = (
        yearly_results.groupBy(*rank_keys)
        .count()
        .withColumn("region_rank", (F.zeroifnull(higher_ranked_count) + 1).cast("int"))
    )

    school_window = Window.partitionBy("school_code").orderBy("first_year")

    def previous_year_value(column: str) -> Column:
        return F.when(
            F.lag("first_year").over(school_window) == F.col("first_year") - 1,
            F.lag(column).over(school_window),
        )

    return yearly_results.join(ranks, rank_keys).select(
        "school_code",
        academic_year(F.col("first_year")).alias("academic_year"),
        "region",
        "exam_count",
        "avg_grade",
        "region_rank",
        F.round(F.col("avg_grade") - previous_year_value("avg_grade"), 2).alias(
            "grade_change"
        ),
        (previous_year_value("region_rank") - F.col("region_rank")).alias(
            "places_gained"
        ),
    )


def rolling_results(
    facts: DataFrame, schools: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each school's results over a trailing window ending on each of its exam dates, inclusive.

    The window runs over daily totals, so it processes at most one row per school and day.
    """
    window = (
        Window.partitionBy("school_sk")
        .orderBy(F.unix_date("exam_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        aggregate_totals(facts, "school_sk", "exam_date_sk")
        .withColumns(
            {"exam_date": key_to_date("exam_date_sk"), "day_exams": F.col("exam_count")}
        )
        .withColumns({total: F.sum(total).over(window) for total in TOTAL_COLUMNS})
        .join(schools, "school_sk")
        .select(
            "school_code",
            "exam_date",
            "day_exams",
            F.col("exam_count").alias("window_exams"),
            *summary_metrics(),
        )
    )


def sample_for_regrading(
    facts: DataFrame, schools: DataFrame, sample_size: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Sample up to `sample_size` facts per school, with weights that sum to the school's fact count.

    The facts with the lowest SHA-256 of `salt` and the grade id are selected, so the sample is reproducible
    and independent of row order and of other schools.
    """
    hashed_facts = facts.withColumn(
        "ticket", F.sha2(F.concat(F.lit(salt), F.col("grade_id").cast("string")), 256)
    )
    weights = facts.groupBy("school_sk").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return (
        top_per_key(
            hashed_facts, ["school_sk"], ["ticket", "grade_id"], sample_size, "draw_no"
        )
        .join(weights, "school_sk")
        .join(schools, "school_sk")
        .select(
            "grade_id",
            "school_code",
            "draw_no",
            "exam_date_sk",
            "grade_value",
            "weight",
        )
    )
