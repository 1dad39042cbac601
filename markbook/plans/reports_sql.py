"""Reference SQL for the expected results of the standard reports, including row order."""

from __future__ import annotations

from markbook.plans.common_sql import EXAMS, PASS_RATE, mean, new_facts, resolved_lines

_COUNT_AND_MEAN = f"count(*) AS exam_count, {mean()} AS avg_grade"
_EXAM_METRICS = f"{_COUNT_AND_MEAN}, {PASS_RATE} AS pass_rate_pct"

REPORT_SCHOOL_RANKING = f"""
WITH {EXAMS} SELECT school_name, school_type, city, {_EXAM_METRICS} FROM exams GROUP BY ALL ORDER BY avg_grade DESC, 1, 2, 3
"""

REPORT_SUBJECT_SPREAD = f"""
WITH {EXAMS} SELECT subject_area, {_COUNT_AND_MEAN}, round(stddev_samp(grade) + 1e-12, 2) AS stddev_grade
FROM exams GROUP BY ALL ORDER BY avg_grade DESC, 1
"""

REPORT_TOP_STUDENTS = f"""
WITH {EXAMS} SELECT student_code, concat_ws(' ', first_name, last_name) AS full_name, gender, {_EXAM_METRICS}
FROM exams WHERE is_current GROUP BY ALL HAVING exam_count >= 3 ORDER BY avg_grade DESC, 1 LIMIT 20
"""

REPORT_GENDER_GAP = f"""
WITH {EXAMS} SELECT subject_area, gender, {_COUNT_AND_MEAN} FROM exams WHERE is_current GROUP BY ALL ORDER BY 1, 2
"""

REPORT_STUDY_HOURS = f"""
WITH {EXAMS},
buckets (study_bucket, fewest, most) AS (
    VALUES ('0-2 h/wk', -32768, 2), ('3-5 h/wk', 3, 5), ('6-10 h/wk', 6, 10), ('10+ h/wk', 11, 32767)
)
SELECT study_bucket, {_EXAM_METRICS} FROM exams JOIN buckets ON study_hours_per_week BETWEEN fewest AND most
GROUP BY study_bucket, most ORDER BY most
"""

REPORT_MONTHLY_TREND = f"""
WITH {EXAMS}
SELECT CAST(year(exam_date) AS SMALLINT) AS year, CAST(month(exam_date) AS SMALLINT) AS month,
       monthname(exam_date) AS month_name, {_COUNT_AND_MEAN}
FROM exams GROUP BY ALL ORDER BY 1, 2
"""

REPORT_HISTORY_AUDIT = """
SELECT DISTINCT student_code, count(*) OVER code AS version_count, min(valid_from) OVER code AS first_seen,
       CAST(max(valid_to) OVER code AS VARCHAR) AS last_seen, max(is_current) OVER code AS has_current_row
FROM dim_student WINDOW code AS (PARTITION BY student_code) QUALIFY version_count > 1 ORDER BY 2 DESC, 1
"""

PREVIEW_REPORT = f"SELECT * FROM ({REPORT_TOP_STUDENTS}) ORDER BY avg_grade DESC, student_code LIMIT 10"

_VIEW_TOTALS = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS size, CAST(coalesce(sum({count_column}), 0) AS BIGINT) AS total "
    f"FROM ({report_sql})"
    for view, count_column, report_sql in (
        ("v_avg_grade_by_school", "exam_count", REPORT_SCHOOL_RANKING),
        ("v_grade_by_subject_area", "exam_count", REPORT_SUBJECT_SPREAD),
        ("v_top_students", "exam_count", REPORT_TOP_STUDENTS),
        ("v_gender_gap", "exam_count", REPORT_GENDER_GAP),
        ("v_study_hours_impact", "exam_count", REPORT_STUDY_HOURS),
        ("v_grade_trend_by_month", "exam_count", REPORT_MONTHLY_TREND),
        ("v_scd2_audit", "version_count", REPORT_HISTORY_AUDIT),
    )
)

PUBLISH_REPORTS = f"""
WITH {resolved_lines()}, {new_facts()},
all_facts AS (SELECT * FROM fact_grades UNION ALL BY NAME SELECT * FROM new_facts),
earlier AS ({_VIEW_TOTALS}),
later AS (WITH fact_grades AS (SELECT * FROM all_facts) {_VIEW_TOTALS})
SELECT view_name, earlier.size AS rows_before, later.size AS rows_after, earlier.total AS total_before,
       later.total AS total_after
FROM earlier JOIN later USING (view_name)
"""
