"""The seven standard reports.

They are written in Spark SQL because the catalog stores views as text: the same query runs over
DataFrames here and over the warehouse tables in a published view. Facts are pre-aggregated by
surrogate key before any dimension is joined, so the joins process one row per key, not per exam.
As in `functions.measures`, all sums are integers and each measure is rounded once, half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The number of students in a ranking, and the minimum number of exams needed to qualify.
TOP_STUDENT_COUNT = 20
MIN_RANKED_EXAMS = 3

_AVG_GRADE = "(20 * sum(tenths) + sum(exams)) DIV (2 * sum(exams)) / 100 AS avg_grade"
_PASS_RATE = (
    "(2000 * sum(passes) + sum(exams)) DIV (2 * sum(exams)) / 10 AS pass_rate_pct"
)


def _build_totals_subquery(group_keys: str, source: str = "{fact_grades}") -> str:
    return f"""(
    SELECT {group_keys}, count(*) AS exams, sum(grade) AS tenths, sum(grade * grade) AS squares,
           count_if(is_passing) AS passes
    FROM (SELECT *, bigint(rint(double(grade_value) * 10)) AS grade FROM {source})
    GROUP BY {group_keys}
)"""


SCHOOL_RANKING = f"""
SELECT school_name, school_type, city, sum(exams) AS exam_count, {_AVG_GRADE}, {_PASS_RATE}
FROM {_build_totals_subquery("school_sk")}
JOIN {{dim_school}} USING (school_sk)
GROUP BY school_name, school_type, city
ORDER BY avg_grade DESC, school_name, school_type, city
"""

# The integer square root is in units of 0.005 grade points, so rounding ties are resolved exactly.
SUBJECT_SPREAD = f"""
WITH subjects AS (
    SELECT subject_area, sum(exams) AS exam_count, {_AVG_GRADE},
           CAST(sum(exams) AS DECIMAL(19)) AS n, CAST(sum(tenths) AS DECIMAL(19)) AS total, sum(squares) AS squared
    FROM {_build_totals_subquery("course_sk")}
    JOIN {{dim_course}} USING (course_sk)
    GROUP BY subject_area
)
SELECT subject_area, exam_count, avg_grade,
       (floor(sqrt(400 * (n * squared - total * total) DIV nullifzero(n * (n - 1)))) + 1) DIV 2 / 100 AS stddev_grade
FROM subjects
ORDER BY avg_grade DESC, subject_area
"""

# TOP_STUDENTS and GENDER_GAP only count exams linked to a current student version.
TOP_STUDENTS = f"""
WITH results AS (
    SELECT student_sk, sum(exams) AS exam_count, {_AVG_GRADE}, {_PASS_RATE}
    FROM {_build_totals_subquery("student_sk")}
    GROUP BY student_sk
)
SELECT student_code, concat(first_name, ' ', last_name) AS full_name, gender, exam_count, avg_grade, pass_rate_pct
FROM results
JOIN {{dim_student}} USING (student_sk)
WHERE is_current AND exam_count >= {MIN_RANKED_EXAMS}
ORDER BY avg_grade DESC, student_code
LIMIT {TOP_STUDENT_COUNT}
"""

# A student has few exams per course, so pre-aggregating before this join would shuffle nearly all facts twice.
_CURRENT_EXAMS = "{fact_grades} JOIN {dim_student} USING (student_sk) WHERE is_current"

GENDER_GAP = f"""
SELECT subject_area, gender, sum(exams) AS exam_count, {_AVG_GRADE}
FROM {_build_totals_subquery("gender, course_sk", _CURRENT_EXAMS)}
JOIN {{dim_course}} USING (course_sk)
GROUP BY subject_area, gender
ORDER BY subject_area, gender
"""

# Inclusive upper bound on weekly study hours for each bucket. Higher values fall in the open-ended bucket.
STUDY_BUCKETS = {"0-2 h/wk": 2, "3-5 h/wk": 5, "6-10 h/wk": 10}
OPEN_STUDY_BUCKET = "10+ h/wk"

_STUDY_BUCKET_CASES = " ".join(
    f"WHEN study_hours_per_week <= {max_hours} THEN '{label}'"
    for label, max_hours in STUDY_BUCKETS.items()
)

STUDY_HOURS = f"""
SELECT CASE {_STUDY_BUCKET_CASES} ELSE '{OPEN_STUDY_BUCKET}' END AS study_bucket,
       sum(exams) AS exam_count, {_AVG_GRADE}, {_PASS_RATE}
FROM {_build_totals_subquery("student_sk")}
JOIN {{dim_student}} USING (student_sk)
GROUP BY study_bucket
ORDER BY max(study_hours_per_week)
"""

MONTHLY_TREND = f"""
SELECT year, month, date_format(make_date(2000, month, 1), 'MMMM') AS month_name, sum(exams) AS exam_count, {_AVG_GRADE}
FROM (
    SELECT *, smallint(exam_date_sk DIV 10000) AS year, smallint(exam_date_sk DIV 100 % 100) AS month
    FROM {_build_totals_subquery("exam_date_sk")}
)
GROUP BY year, month
ORDER BY year, month
"""

# last_seen is a string because many clients cannot represent the sentinel end date 9999-12-31 as a date.
HISTORY_AUDIT = """
WITH spans AS (
    SELECT student_code, count(*) AS version_count, min(valid_from) AS first_seen,
           string(max(valid_to)) AS last_seen, any(is_current) AS has_current_row
    FROM {dim_student}
    GROUP BY student_code
)
SELECT * FROM spans WHERE version_count > 1
ORDER BY version_count DESC, student_code
"""

# Maps each published view name to its report query.
VIEWS = {
    "v_avg_grade_by_school": SCHOOL_RANKING,
    "v_grade_by_subject_area": SUBJECT_SPREAD,
    "v_top_students": TOP_STUDENTS,
    "v_gender_gap": GENDER_GAP,
    "v_study_hours_impact": STUDY_HOURS,
    "v_grade_trend_by_month": MONTHLY_TREND,
    "v_scd2_audit": HISTORY_AUDIT,
}


def run_report(query: str, **tables: DataFrame) -> DataFrame:
    """Run a report query over DataFrames passed as keyword arguments named after their tables."""
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(query, **tables)
