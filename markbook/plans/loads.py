"""Jobs that load the data directory's feeds into a sandbox warehouse and return the stored results."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.analytics.standard_reports import SCHOOL_RANKING, run_report
from markbook.analytics.star import control_totals
from markbook.functions.conditions import first_matching_label
from markbook.loading import loaders
from markbook.loading.dimensions import merge_courses, merge_schools, merge_students
from markbook.loading.full_load import LoadOptions, LoadStopped, bootstrap, load_all
from markbook.loading.grades import new_facts
from markbook.loading.lookups import Dimensions
from markbook.loading.verdicts import ValidationResult
from markbook.plans.inputs import read_csv_delivery, read_feed_delivery
from markbook.plans.sandbox import (
    STORED_TABLES,
    clone_tables,
    clone_star_schema,
    registered,
)
from markbook.plans.shapes import (
    cast_to_double,
    format_facts,
    union_with_labels,
    format_student_versions,
)
from markbook.quality.constraints import IntegrityError
from markbook.schemas import (
    COURSE_FEED,
    DIMENSION_FEEDS,
    GRADE_FEED,
    SCHOOL_FEED,
    STAR_SCHEMA,
    STUDENT_FEED,
    Feed,
)
from markbook.scratch import materialize, new_scratch_path
from markbook.session import run_concurrently
from markbook.sources.calendar import calendar
from markbook.sources.feeds import Delivery
from markbook.sources.tables import empty_table, table_path
from markbook.warehouse.store import Warehouse


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the star schema from the feeds alone (Parquet or CSV) and return the facts joined to their dimensions."""
    location = location or new_scratch_path(spark, "warehouse")
    bootstrap(spark, data_dir, location)
    dim_date, dim_school, dim_course, dim_student, facts = Warehouse(
        spark, location
    ).tables(*STAR_SCHEMA)
    return (
        facts.join(dim_student, "student_sk")
        .join(dim_school.drop("city"), "school_sk")
        .join(dim_course, "course_sk")
        .join(dim_date.withColumnRenamed("date_sk", "exam_date_sk"), "exam_date_sk")
        .selectExpr(
            "grade_id",
            "student_code",
            "valid_from",
            "city AS student_city",
            "course_code",
            "subject_area",
            "school_code",
            "school_name",
            "full_date AS exam_date",
            "academic_year",
            "double(grade_value) AS grade_value",
            "grade_letter",
            "is_passing",
        )
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds into a clone of the star schema and return each step's metrics with its table's row count."""
    warehouse = clone_tables(spark, data_dir, *STORED_TABLES)
    reports = loaders.reports_to_dataframe(
        spark, load_all(spark, data_dir, warehouse.root.location)
    )
    row_counts = {
        name: warehouse.table(name).select(F.count("*").alias("table_rows"))
        for name in STAR_SCHEMA
    }
    return reports.join(union_with_labels("step", row_counts), "step")


def load_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the school feed and return the dimension with each row's `load_action`."""
    return _upsert_dimension(spark, data_dir, SCHOOL_FEED, "dim_school")


def load_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the course feed and return the dimension with each row's `load_action`."""
    return _upsert_dimension(spark, data_dir, COURSE_FEED, "dim_course")


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the student snapshots and return the full SCD Type 2 history."""
    warehouse = clone_tables(spark, data_dir, "dim_student")
    _load_feed(warehouse, data_dir, STUDENT_FEED)
    return format_student_versions(warehouse.table("dim_student"))


def load_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the grade feed and return the inserted facts."""
    return format_facts(_append_grades(clone_star_schema(spark, data_dir), data_dir))


def load_grades_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the grades delivered as CSV text and return the inserted facts with their source line IDs.

    `loaders.load_files` does the same for CSV files on disk.
    """
    warehouse = clone_star_schema(spark, data_dir)
    snapshot_before = warehouse.snapshot()
    with warehouse.update() as update:
        loaders.load_grades(
            update, read_csv_delivery(spark, data_dir, GRADE_FEED), keep_origins=True
        )
    snapshot_after = warehouse.snapshot()
    lineage = snapshot_after.table("grade_origins").select("grade_id", "line_id")
    return lineage.join(
        format_facts(snapshot_after.appended_since(snapshot_before, "fact_grades")),
        "grade_id",
    )


def reload_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grades before and after updating the dimensions, and report which pass inserted each fact.

    A third pass verifies that the load is idempotent.
    """
    warehouse = clone_star_schema(spark, data_dir)
    first_pass = _append_grades(warehouse, data_dir).withColumn("load_pass", F.lit(1))
    with warehouse.update() as update:
        deliveries = {
            feed.label: read_feed_delivery(spark, data_dir, feed)
            for feed in DIMENSION_FEEDS
        }
        run_concurrently(
            spark,
            [
                partial(loaders.LOADERS[label], update, delivery)
                for label, delivery in deliveries.items()
            ],
        )
    second_pass = _append_grades(warehouse, data_dir).withColumn("load_pass", F.lit(2))
    if rows_inserted := _load_feed(warehouse, data_dir, GRADE_FEED).rows_inserted:
        raise IntegrityError(f"Repeating the load inserted {rows_inserted} facts")
    facts = cast_to_double(first_pass.union(second_pass), "grade_value").join(
        warehouse.table("dim_student"), "student_sk"
    )
    return facts.select(
        "grade_id",
        "load_pass",
        "student_code",
        "valid_from",
        "exam_date_sk",
        "grade_value",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt a full load between two grade batches, restart it and return control totals.

    The second batch is written but not committed when the load stops. The restart receives only the
    data directory and the warehouse location.
    """
    location = clone_tables(spark, data_dir, *STORED_TABLES).root.location
    batch_counter = count(1)

    def is_second_grade_batch(report: loaders.StepReport) -> bool:
        return report.step == "fact_grades" and next(batch_counter) == 2

    with suppress(LoadStopped):
        load_all(
            spark,
            data_dir,
            location,
            LoadOptions(grade_batches=2, should_stop=is_second_grade_batch),
        )
    load_all(spark, data_dir, location)
    return control_totals(
        *Warehouse(spark, location).tables("fact_grades", "dim_student", "dim_school")
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a clone of the star schema and return each catalog table's row count before and after."""
    warehouse = clone_tables(spark, data_dir, *STORED_TABLES)
    with registered(warehouse) as catalog:
        counts_before = materialize(catalog.describe(*STAR_SCHEMA), "table-counts")
        warehouse.reset()
        counts_after = catalog.describe(*STAR_SCHEMA).withColumnRenamed(
            "row_count", "rows_after"
        )
    return counts_before.selectExpr("table_name", "row_count AS rows_before").join(
        counts_after, "table_name"
    )


def feeds_to_school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools directly from the feeds, applying the full-load rules without a warehouse."""

    def build_dimension(
        table: str,
        feed: Feed,
        merge_fn: Callable[[DataFrame, Delivery], ValidationResult],
    ) -> DataFrame:
        return materialize(
            merge_fn(
                empty_table(spark, STAR_SCHEMA[table]),
                read_feed_delivery(spark, data_dir, feed),
            ).rows,
            table,
        )

    now = datetime.now(UTC)
    tasks = [
        partial(
            build_dimension, "dim_school", SCHOOL_FEED, partial(merge_schools, now=now)
        ),
        partial(
            build_dimension, "dim_course", COURSE_FEED, partial(merge_courses, now=now)
        ),
        partial(build_dimension, "dim_student", STUDENT_FEED, merge_students),
    ]
    dimensions = Dimensions(calendar(spark), *run_concurrently(spark, tasks))
    grade_delivery = read_feed_delivery(spark, data_dir, GRADE_FEED)
    facts = new_facts(
        empty_table(spark, STAR_SCHEMA["fact_grades"]), dimensions, grade_delivery
    ).rows
    return run_report(
        SCHOOL_RANKING, fact_grades=facts, dim_school=dimensions.dim_school
    )


def _load_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> loaders.StepReport:
    return loaders.load_files(warehouse, feed, table_path(data_dir, feed.table))


def _append_grades(warehouse: Warehouse, data_dir: str) -> DataFrame:
    snapshot_before = warehouse.snapshot()
    _load_feed(warehouse, data_dir, GRADE_FEED)
    return warehouse.snapshot().appended_since(snapshot_before, "fact_grades")


def _upsert_dimension(
    spark: SparkSession, data_dir: str, feed: Feed, table: str
) -> DataFrame:
    """Upsert an SCD Type 1 dimension and derive each row's `load_action` from the change in `updated_at`."""
    warehouse = clone_tables(spark, data_dir, table)
    surrogate_key, natural_key, *attributes, _ = STAR_SCHEMA[table]
    timestamps_before = warehouse.table(table).selectExpr(
        natural_key, "updated_at AS stamp_before"
    )
    _load_feed(warehouse, data_dir, feed)
    actions = {
        "inserted": F.isnull("stamp_before"),
        "updated": F.col("updated_at") != F.col("stamp_before"),
    }
    joined = warehouse.table(table).join(timestamps_before, natural_key, "left")
    return joined.select(
        natural_key,
        surrogate_key,
        *attributes,
        first_matching_label(actions, "untouched").alias("load_action"),
    )
