"""Test the approximate jobs against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from markbook.analytics.sketches import DELAY_QUANTILES
from markbook.operators.bloom import BloomFilterTable
from markbook.operators.frequent import find_frequent_values
from markbook.plans import estimates
from markbook.plans.common_sql import EXAMS, GRADE_LINES
from tests.support.compare import query_duckdb


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_student_estimates_are_within_five_percent(spark, data_dir):
    query = f"""WITH {EXAMS}
        SELECT academic_year, region, subject_area, count(*), count(DISTINCT student_code)
        FROM exams GROUP BY academic_year, ROLLUP (region, subject_area)"""
    exact = {row[:3]: row[3:] for row in query_duckdb(data_dir, query)}
    estimated = estimates.approx_distinct_students(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        exam_count, student_count = exact[row[1:4]]
        assert row.level == ("subject", "region", "year")[row[1:4].count(None)]
        assert (row.exam_count, row.student_estimate) == (
            exam_count,
            pytest.approx(student_count, rel=0.05),
        )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""WITH {EXAMS}
        SELECT region, list_sort(list(epoch_us(loaded_at) // 1000000 - CAST(epoch(exam_date) AS BIGINT)))
        FROM exams GROUP BY region"""
    exact = dict(query_duckdb(data_dir, query))
    estimated = estimates.approx_load_delay(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        delays = exact[row.region]
        assert (row.exam_count, row.min_delay, row.max_delay) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for name, quantile in DELAY_QUANTILES.items():
            assert (
                bisect_left(delays, row[name]) <= (quantile + 0.002) * len(delays) + 1
            )
            assert (
                bisect_right(delays, row[name]) >= (quantile - 0.002) * len(delays) - 1
            )


def test_frequent_codes_include_all_heavy_hitters_and_exclude_rare_codes(
    spark, data_dir
):
    query = """SELECT name, value, count(*) FROM (UNPIVOT grade_feed ON student_code, course_code, school_code)
        GROUP BY ALL"""
    exact = {
        (field, code): line_count
        for field, code, line_count in query_duckdb(data_dir, query)
    }
    [(total,)] = query_duckdb(data_dir, "SELECT count(*) FROM grade_feed")
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_frequent_codes(spark, data_dir).collect()
    }
    assert {
        code for code, line_count in exact.items() if line_count > 0.004 * total
    } <= set(estimated)
    for code, counts in estimated.items():
        assert exact[code] >= 0.002 * total
        assert counts == (pytest.approx(exact[code], abs=0.001 * total), total)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "if(id % 200 = 0, 'common', string(id)) AS code"
    )
    [heavy_hitter] = find_frequent_values(df, ["code"], 0.003).collect()
    assert tuple(heavy_hitter) == (
        "code",
        "common",
        pytest.approx(2_000, abs=240),
        400_000,
    )


def test_known_grade_id_check_has_no_false_negatives(spark, data_dir):
    query = f"""WITH {GRADE_LINES}
        SELECT line_id, grade_id, grade_id IN (SELECT grade_id FROM fact_grades)
        FROM grade_lines WHERE grade_id IS NOT NULL"""
    is_stored = {row[:2]: row[2] for row in query_duckdb(data_dir, query)}
    maybe_stored = {
        row[:2]: row[2]
        for row in estimates.approx_known_grade_ids(spark, data_dir).collect()
    }
    assert maybe_stored.keys() == is_stored.keys()
    assert all(maybe_stored[line] for line in is_stored if is_stored[line])
    new_id_matches = {
        line[1]: maybe_stored[line] for line in is_stored if not is_stored[line]
    }
    assert sum(new_id_matches.values()) <= 0.01 * len(new_id_matches) + 1


def test_bloom_filter_has_few_false_positives(spark):
    probed_df = BloomFilterTable.build(spark.range(50_000), "id").screen(
        spark.range(150_000), "id", "maybe"
    )
    positives_by_membership = dict(
        probed_df.groupBy(F.col("id") < 50_000).agg(F.count_if("maybe")).collect()
    )
    assert positives_by_membership[True] == 50_000
    assert positives_by_membership[False] < 300
