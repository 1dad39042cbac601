"""School value-added scores: student performance relative to predictions from the previous year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import academic_year
from markbook.functions.measures import mean_grade, merged_totals
from markbook.operators.joins import splittable_join
from markbook.operators.totals import aggregate_student_totals, with_academic_start_year
from markbook.scratch import materialize


def value_added(facts: DataFrame, students: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the mean of actual minus expected marks, and its standard error, per main school and academic year.

    A student's mark is their mean grade for the year. Expected marks come from a per-year linear regression
    on the previous year's marks; the slope is zero if those are all equal.
    """
    yearly_marks = materialize(
        _build_year_over_year_marks(facts, students, schools), "yearly-progress"
    )
    slope = F.when(
        F.min("previous") < F.max("previous"), F.regr_slope("mark", "previous")
    ).otherwise(0.0)
    regression_params = yearly_marks.groupBy("first_year").agg(
        F.avg("mark").alias("mean_mark"),
        F.avg("previous").alias("mean_previous"),
        slope.alias("slope"),
    )
    residual = F.expr("mark - mean_mark - slope * (previous - mean_previous)")
    return (
        splittable_join(yearly_marks, regression_params, ["first_year"])
        .groupBy(
            "school_code", academic_year(F.col("first_year")).alias("academic_year")
        )
        .agg(
            F.count("*").alias("student_count"),
            F.avg(residual).alias("value_added"),
            (F.stddev_samp(residual) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def _build_year_over_year_marks(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return the main school, `mark` and `previous` mark per student and year, where the prior year has a mark."""
    main_school = F.min_by("school_code", F.struct(-F.col("exam_count"), "school_code"))
    year_window = Window.partitionBy("student_code").orderBy("first_year")
    is_consecutive = F.lag("first_year").over(year_window) == F.col("first_year") - 1
    return (
        aggregate_student_totals(
            with_academic_start_year(facts), students, "school_sk", "first_year"
        )
        .join(schools, "school_sk")
        .groupBy("student_code", "first_year")
        .agg(main_school.alias("school_code"), *merged_totals())
        .withColumns(
            {
                "mark": mean_grade(),
                "previous": F.when(
                    is_consecutive, F.lag(mean_grade()).over(year_window)
                ),
            }
        )
        .filter("previous IS NOT NULL")
        .select("school_code", "first_year", "mark", "previous")
    )
