"""Point-in-time queries and snapshot change detection for the student register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.functions.measures import rounded_ratio
from markbook.functions.students import full_name
from markbook.operators.intervals import as_of_join, contains_date
from markbook.operators.keys import absent_rows, assign_keys
from markbook.operators.ordered import with_previous
from markbook.schemas import GRADE_FEED, LOAD_ORDER, STUDENT_FEED, TRACKED_COLUMNS
from markbook.sources.calendar import DEFAULT_YEARS, YearRange
from markbook.sources.feeds import well_formed_lines

# Short aliases for the tracked columns, used in derived column names.
_TRACKED_COLUMN_ALIASES = dict(
    zip(TRACKED_COLUMNS, ("city", "hours", "education"), strict=True)
)


def get_current_register(students: DataFrame) -> DataFrame:
    """Return each student's current version, along with the tracked values as of the day before its `valid_from`."""
    current_versions = students.filter("is_current").select(
        "student_sk",
        "student_code",
        full_name().alias("full_name"),
        "gender",
        "birth_date",
        *TRACKED_COLUMNS,
        "valid_from",
    )
    previous_values = [
        F.col(column).alias(f"previous_{alias}")
        for column, alias in _TRACKED_COLUMN_ALIASES.items()
    ]
    day_before = F.date_sub("valid_from", 1)
    return as_of_join(
        current_versions,
        students.filter("NOT is_current"),
        ["student_code"],
        day_before,
        previous_values,
        "left",
    )


def get_register_as_of(students: DataFrame, as_of_date: date) -> DataFrame:
    """Return the register as of the given date, with the columns of a snapshot file."""
    return (
        students.filter(contains_date(F.lit(as_of_date)))
        .withColumn("snapshot_date", F.lit(as_of_date))
        .select(*STUDENT_FEED.fields)
    )


def join_student_versions(grade_lines: DataFrame, students: DataFrame) -> DataFrame:
    """Join each grade line to the student version valid on the exam date. Unmatched lines are dropped."""
    exams = well_formed_lines(grade_lines, GRADE_FEED, "exam_date").select(
        "line_id", "student_code", "exam_date"
    )
    return as_of_join(
        exams,
        students,
        ["student_code"],
        F.col("exam_date"),
        ["student_sk", *TRACKED_COLUMNS, "is_current"],
    )


def detect_student_changes(student_lines: DataFrame, students: DataFrame) -> DataFrame:
    """Classify each well-formed line as new, changed or unchanged against the previous line or stored version."""
    current_versions = students.filter("is_current").selectExpr(
        "student_code", *TRACKED_COLUMNS, "false", "0L", "0L"
    )
    valid_lines = well_formed_lines(student_lines, STUDENT_FEED)
    history = valid_lines.selectExpr(
        "student_code", *TRACKED_COLUMNS, "true AS is_line", *LOAD_ORDER
    ).union(current_versions)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    previous_values = F.col("earlier")
    change_type = first_matching_label(
        {"new": previous_values.isNull(), "changed": previous_values != tracked_values},
        "unchanged",
    )
    change_flags = [
        F.coalesce(F.col(column) != previous_values[column], F.lit(False)).alias(
            f"{alias}_changed"
        )
        for column, alias in _TRACKED_COLUMN_ALIASES.items()
    ]
    return (
        with_previous(
            history,
            ["student_code"],
            ["is_line", *LOAD_ORDER],
            tracked_values,
            "earlier",
        )
        .filter("is_line")
        .select(
            "line_id", "student_code", change_type.alias("change_type"), *change_flags
        )
    )


def assign_new_student_keys(student_lines: DataFrame, students: DataFrame) -> DataFrame:
    """Assign consecutive surrogate keys to new student codes, in order of first appearance."""
    incoming_codes = student_lines.filter("student_code IS NOT NULL").select(
        "student_code", *LOAD_ORDER
    )
    new_codes = absent_rows(
        incoming_codes, students.filter("is_current"), "student_code", LOAD_ORDER
    )
    return assign_keys(new_codes, students, "student_sk", LOAD_ORDER).select(
        "student_code", "student_sk", *LOAD_ORDER
    )


def monthly_headcounts(
    students: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Count students per home city on the first of each month.

    Versions are pre-aggregated by the range of months they cover, so only the aggregates are exploded
    into monthly rows.
    """
    month_count = 12 * (years.last - years.first + 1)

    def next_census_index(date_column: str) -> Column:
        """Return the zero-based index of the first month start on or after the date, clamped to [0, month_count]."""
        month_index = (
            (F.year(date_column) - years.first) * 12
            + F.month(date_column)
            - (F.dayofmonth(date_column) == 1).cast("int")
        )
        return F.least(F.greatest(month_index, F.lit(0)), F.lit(month_count))

    return (
        students.groupBy(
            "city",
            next_census_index("valid_from").alias("since"),
            next_census_index("valid_to").alias("until"),
        )
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("gender") == "F").alias("female"),
            F.sum("study_hours_per_week").alias("hours"),
        )
        .filter("since < until")
        .withColumn("census", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy(
            F.add_months(F.lit(years.first_day), "census").alias("census_date"), "city"
        )
        .agg(
            F.sum("versions").alias("student_count"),
            F.sum("female").alias("female_count"),
            rounded_ratio(F.sum("hours"), F.sum("versions"), 2).alias(
                "avg_study_hours"
            ),
        )
    )


def get_snapshot_membership(student_lines: DataFrame) -> DataFrame:
    """Return `student_code` and `snapshot_date` for lines that have both, ignoring errors in other fields."""
    fields = ("student_code", "snapshot_date")
    return well_formed_lines(student_lines, STUDENT_FEED, *fields).select(*fields)


def turnover(student_lines: DataFrame) -> DataFrame:
    """For each snapshot date, count the students who stayed, joined, returned or left since the previous snapshot."""
    last_seen = F.lag("snapshot_date").over(
        Window.partitionBy("student_code").orderBy("snapshot_date")
    )
    snapshots = (
        get_snapshot_membership(student_lines)
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("snapshot_date", "last_seen")
        .count()
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias("listed"),
            F.sum(F.when(F.isnull("last_seen"), F.col("count")).otherwise(0)).alias(
                "joined"
            ),
            # Retained students, if any, are the group with the latest `last_seen`.
            F.max(F.struct("last_seen", "count")).alias("recent"),
        )
    )
    # There is at most one row per calendar day, so this window needs no partitioning.
    previous_snapshot = F.lag(F.struct("snapshot_date", "listed")).over(
        Window.orderBy("snapshot_date")
    )
    return (
        snapshots.withColumn("before", previous_snapshot)
        .withColumn(
            "stayed",
            F.expr("if(recent.last_seen = before.snapshot_date, recent.count, 0)"),
        )
        .selectExpr(
            "snapshot_date",
            "before.snapshot_date AS previous_date",
            "listed",
            "stayed",
            "joined",
            "listed - stayed - joined AS returned",
            "coalesce(before.listed - stayed, 0) AS vanished",
        )
    )
