"""Jobs that run the seven standard reports on a data directory, directly or as published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.analytics import standard_reports
from markbook.loading.loaders import load_files
from markbook.plans.inputs import read_input_tables
from markbook.plans.sandbox import clone_tables, clone_star_schema, registered
from markbook.plans.shapes import union_with_labels
from markbook.schemas import GRADE_FEED
from markbook.scratch import materialize
from markbook.sources.tables import table_path
from markbook.warehouse.catalog import Catalog
from markbook.warehouse.views import publish_views, query_view

PREVIEW_ROWS = 10


def report_school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by mean grade, with pass rates. Schools with the same name, type and city are grouped together."""
    return _run_standard_report(
        spark, data_dir, standard_reports.SCHOOL_RANKING, "fact_grades", "dim_school"
    )


def report_subject_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of grades by subject area."""
    return _run_standard_report(
        spark, data_dir, standard_reports.SUBJECT_SPREAD, "fact_grades", "dim_course"
    )


def report_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 students by mean grade, among those with at least three exams on their current version."""
    return _run_standard_report(
        spark, data_dir, standard_reports.TOP_STUDENTS, "fact_grades", "dim_student"
    )


def report_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade by subject area and gender, for exams linked to current student versions."""
    return _run_standard_report(
        spark,
        data_dir,
        standard_reports.GENDER_GAP,
        "fact_grades",
        "dim_student",
        "dim_course",
    )


def report_study_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade and pass rate by weekly study hours as of the exam date."""
    return _run_standard_report(
        spark, data_dir, standard_reports.STUDY_HOURS, "fact_grades", "dim_student"
    )


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam count and mean grade for each month that had exams."""
    return _run_standard_report(
        spark, data_dir, standard_reports.MONTHLY_TREND, "fact_grades"
    )


def report_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with more than one version and the date range of their history."""
    return _run_standard_report(
        spark, data_dir, standard_reports.HISTORY_AUDIT, "dim_student"
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and return each one's row count and total before and after loading the grade feed."""
    warehouse = clone_star_schema(spark, data_dir)
    with registered(warehouse) as catalog:
        publish_views(catalog)
        totals_before = materialize(_compute_view_totals(catalog), "view-totals").toDF(
            "view_name", "rows_before", "total_before"
        )
        load_files(warehouse, GRADE_FEED, table_path(data_dir, GRADE_FEED.table))
        totals_after = _compute_view_totals(catalog).toDF(
            "view_name", "rows_after", "total_after"
        )
    return totals_before.join(totals_after, "view_name").select(
        "view_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the first ten rows of the published top-students view, as a dashboard would."""
    with registered(
        clone_tables(spark, data_dir, "fact_grades", "dim_student")
    ) as catalog:
        publish_views(catalog, "v_top_students")
        return query_view(catalog, "v_top_students", PREVIEW_ROWS)


def _run_standard_report(
    spark: SparkSession, data_dir: str, report: str, *names: str
) -> DataFrame:
    tables = dict(zip(names, read_input_tables(spark, data_dir, *names), strict=True))
    return standard_reports.run_report(report, **tables)


def _compute_view_totals(catalog: Catalog) -> DataFrame:
    """Return each published view's row count and the sum of its `exam_count` or `version_count`."""

    def aggregate_view(view: str) -> DataFrame:
        df = query_view(catalog, view)
        count_column = "exam_count" if "exam_count" in df.columns else "version_count"
        return df.select(
            F.count("*").alias("rows"), F.zeroifnull(F.sum(count_column)).alias("total")
        )

    return union_with_labels(
        "view_name", {view: aggregate_view(view) for view in standard_reports.VIEWS}
    )
