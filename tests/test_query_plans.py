"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from markbook.analytics.students import retakes
from markbook.loading.grades import new_facts
from markbook.operators.joins import splittable_join
from markbook.plans.directory import JOBS
from markbook.plans.inputs import read_input_dimensions
from markbook.schemas import GRADE_FEED
from markbook.sources.csv_files import parse_csv_fields
from markbook.sources.feeds import Delivery, cast_grade_fields, well_formed_lines
from markbook.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows
from tests.support.rows import files, grade_line, table

# Make a few thousand rows behave like a table too large to broadcast, with a skewed partition for AQE to split.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_final_plan(df):
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


def get_load_plan_for_ids_5_and_8(spark, data_dir):
    delivery = Delivery(
        table(spark, "grade_feed", files([grade_line(5), grade_line(8)])).repartition(2)
    )
    stored_df = read_table(spark, data_dir, "fact_grades")
    return get_plan(
        new_facts(stored_df, read_input_dimensions(spark, data_dir), delivery).rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_join",
        "current_students",
        "grade_file_verdicts",
        "check_no_overlap",
        "duplicate_student_pairs",
    ],
)
def test_range_and_similarity_joins_are_equi_joins_without_python_udfs(
    spark, small_dir, name
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InArrow", get_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["audit_sample", "top_students_per_school"])
def test_top_n_per_school_is_limited_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_plan(JOBS[name](spark, small_dir))
    )


def test_top_students_prunes_fact_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_plan(JOBS["report_top_students"](spark, small_dir))
    assert (
        "ReadSchema: struct<student_sk:bigint,grade_value:decimal(4,1),is_passing:boolean>"
        in plan
    )
    assert "EqualTo(is_current,true)" in plan
    assert "TakeOrderedAndProject" in plan


def test_grade_load_pushes_down_id_range_and_validates_formats_once(spark, small_dir):
    plan = get_load_plan_for_ids_5_and_8(spark, small_dir)
    assert "GreaterThanOrEqual(grade_id,5), LessThanOrEqual(grade_id,8)" in plan
    assert "ReadSchema: struct<grade_id:bigint>" in plan
    assert "RLIKE" not in plan


@pytest.mark.parametrize(("max_broadcast_ids", "block_bits"), [(1, "2"), (2, "0")])
def test_incoming_ids_are_broadcast_as_blocks_above_threshold(
    spark, small_dir, monkeypatch, max_broadcast_ids, block_bits
):
    monkeypatch.setattr("markbook.loading.grades.MAX_BROADCAST_IDS", max_broadcast_ids)
    plan = get_load_plan_for_ids_5_and_8(spark, small_dir)
    assert "BroadcastHashJoin LeftSemi" in plan
    assert (
        re.search(r"Left keys \[1\]: \[shiftright\(grade_id#\w+, (\d+)", plan)[1]
        == block_bits
    )
    assert "SortMergeJoin LeftAnti" in plan


def test_csv_line_is_parsed_once_despite_downstream_filters(spark, small_dir):
    lines_df = parse_csv_fields(
        read_table(spark, small_dir, "csv_lines"), GRADE_FEED
    ).lines
    assert (
        get_plan(well_formed_lines(lines_df, GRADE_FEED)).count("regexp_extract_all")
        == 1
    )


def test_splittable_join_uses_skew_join_between_aggregations_on_join_key(
    spark, configure
):
    configure(LARGE_TABLE_SETTINGS)
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 100), 1) AS key"
    )
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("highest"))
    baseline_df, splittable_df = (
        joined_df.groupBy("key").agg(F.sum(F.col("highest") - F.col("id")))
        for joined_df in (
            df.join(max_ids_df, "key", "left"),
            splittable_join(df, max_ids_df, ["key"], "left"),
        )
    )
    assert "skew=true" not in get_final_plan(baseline_df)
    assert "skew=true" in get_final_plan(splittable_df)
    assert_same_rows(splittable_df, baseline_df.collect())


def test_version_lookup_uses_skew_join_for_hot_key(spark, configure, medium_dir):
    configure(LARGE_TABLE_SETTINGS)
    lines_df = cast_grade_fields(
        read_table(spark, medium_dir, "grade_feed").repartition(8)
    )
    skewed_code = F.when(F.col("line_id") % 3 == 0, "shared").otherwise(
        F.col("student_code")
    )
    resolved_df = read_input_dimensions(spark, medium_dir).resolve(
        lines_df.withColumn("student_code", skewed_code), "left"
    )
    last_join = re.search(r"SortMergeJoin\S*", get_final_plan(resolved_df)).group()
    assert last_join == "SortMergeJoin(skew=true)"


def test_earlier_attempt_lookup_uses_skew_join_for_hot_key(
    spark, configure, medium_dir
):
    configure(LARGE_TABLE_SETTINGS)
    facts_df, students_df = read_tables(spark, medium_dir, "fact_grades", "dim_student")
    hot_key = facts_df.select("student_sk", "course_sk", "exam_type").first().asDict()
    skewed_cols = {
        name: F.when(F.col("grade_id") % 3 == 0, value).otherwise(F.col(name))
        for name, value in hot_key.items()
    }
    plan = get_final_plan(
        retakes(facts_df.repartition(8).withColumns(skewed_cols), students_df)
    )
    assert "SortMergeJoin(skew=true) LeftSemi" in plan


def test_audit_rescans_only_the_fact_id_column(spark, small_dir):
    plan = get_plan(JOBS["audit_warehouse"](spark, small_dir))
    scans = re.findall(r"fact_grades\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL)
    assert len(scans) == 2
    assert "struct<grade_id:bigint>" in scans
