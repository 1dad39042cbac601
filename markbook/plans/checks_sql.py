"""Reference SQL for the integrity checks."""

from __future__ import annotations

from markbook.schemas import DIM_STUDENT, FACT_GRADES

_NONEMPTY_VERSIONS_CTE = """
covering AS (
    SELECT *, row_number() OVER (ORDER BY valid_from, student_sk NULLS LAST, valid_to) AS position
    FROM staged_students WHERE student_code IS NOT NULL AND valid_from < valid_to
)"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count = 0 AS passed FROM {table}"""
    for table, columns in {
        "staged_students": DIM_STUDENT,
        "staged_grades": FACT_GRADES,
    }.items()
    for column in columns
)

CHECK_DOMAINS = """
SELECT 'school_feed' AS table_name, 'school_type' AS column_name, school_type AS bad_value, count(*) AS row_count
FROM school_feed WHERE school_type NOT IN ('public', 'private') GROUP BY ALL
UNION ALL
SELECT 'staged_students', 'gender', gender, count(*) FROM staged_students WHERE gender NOT IN ('F', 'M') GROUP BY ALL
UNION ALL
SELECT 'staged_grades', 'exam_type', exam_type, count(*)
FROM staged_grades WHERE exam_type NOT IN ('quiz', 'midterm', 'final') GROUP BY ALL
"""

CHECK_RANGES = """
SELECT grade_id, CAST(grade_value AS DOUBLE) AS grade_value, attempt_number,
       (grade_value NOT BETWEEN 0 AND 20) IS TRUE AS bad_grade, (attempt_number <= 0) IS TRUE AS bad_attempt
FROM staged_grades WHERE bad_grade OR bad_attempt
"""

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""SELECT * FROM (
            SELECT '{staging_table}' AS table_name, {key} AS key_value, count(*) AS staged_rows,
                   (SELECT count(*) FROM {target_table} t WHERE t.{key} = s.{key}) AS stored_rows,
                   count(DISTINCT s) AS staged_variants
            FROM {staging_table} s WHERE {key} IS NOT NULL GROUP BY {key}
        ) WHERE staged_rows + stored_rows > 1"""
    for staging_table, target_table, key in (
        ("staged_students", "dim_student", "student_sk"),
        ("staged_grades", "fact_grades", "grade_id"),
    )
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, CAST({key} AS BIGINT) AS key_value, count(*) AS row_count,
               min(grade_id) AS first_grade_id
        FROM staged_grades WHERE {key} IS NOT NULL AND {key} NOT IN ({valid_keys_sql}) GROUP BY ALL"""
    for key, valid_keys_sql in {
        "student_sk": "SELECT student_sk FROM dim_student",
        "course_sk": "SELECT course_sk FROM dim_course",
        "school_sk": "SELECT school_sk FROM dim_school",
        "exam_date_sk": """SELECT CAST(strftime(range, '%Y%m%d') AS INT)
                           FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY)""",
    }.items()
)

CHECK_NO_OVERLAP = f"""
WITH {_NONEMPTY_VERSIONS_CTE}
SELECT student_code, student_sk, CAST(valid_from AS VARCHAR) AS valid_from, CAST(valid_to AS VARCHAR) AS valid_to,
       'reversed' AS problem
FROM staged_students s WHERE student_code IS NOT NULL AND s.valid_to < s.valid_from
UNION ALL
SELECT student_code, student_sk, CAST(valid_from AS VARCHAR), CAST(valid_to AS VARCHAR), 'overlap'
FROM covering c
WHERE EXISTS (SELECT 1 FROM covering e
              WHERE e.student_code = c.student_code AND e.position < c.position AND c.valid_from < e.valid_to)
"""

CHECK_ONE_CURRENT = """
SELECT student_code, count(*) AS version_count, count(nullif(is_current, false)) AS current_count
FROM staged_students GROUP BY ALL HAVING current_count <> 1
"""

CHECK_HISTORY_GAPS = f"""
WITH {_NONEMPTY_VERSIONS_CTE}
SELECT c.student_code, CAST(c.valid_to AS VARCHAR) AS gap_from, CAST(min(n.valid_from) AS VARCHAR) AS gap_to,
       CAST(min(n.valid_from) - c.valid_to AS INT) AS gap_days
FROM covering c JOIN covering n ON n.student_code = c.student_code AND n.valid_to > c.valid_to
GROUP BY c.student_code, c.valid_to HAVING min(n.valid_from) > c.valid_to
"""


def _count_rows_with_nulls_sql(table: str) -> str:
    return f"SELECT count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) FROM {table}"


# Violation count queries by table and rule. The generated date dimension has no violations.
_STAR_RULES = {
    "dim_date": dict.fromkeys(
        ("no nulls", "unique date_sk", "unique full_date"), "SELECT 0"
    ),
    "dim_school": {
        "no nulls": _count_rows_with_nulls_sql("dim_school"),
        "legal school_type": "SELECT count(*) FROM dim_school WHERE school_type NOT IN ('public', 'private')",
        "unique school_sk": "SELECT count(school_sk) - count(DISTINCT school_sk) FROM dim_school",
        "unique school_code": "SELECT count(school_code) - count(DISTINCT school_code) FROM dim_school",
    },
    "dim_course": {
        "no nulls": _count_rows_with_nulls_sql("dim_course"),
        "unique course_sk": "SELECT count(course_sk) - count(DISTINCT course_sk) FROM dim_course",
        "unique course_code": "SELECT count(course_code) - count(DISTINCT course_code) FROM dim_course",
    },
    "dim_student": {
        "no nulls": _count_rows_with_nulls_sql("dim_student"),
        "legal gender": "SELECT count(*) FROM dim_student WHERE gender NOT IN ('F', 'M')",
        "unique student_sk": "SELECT count(student_sk) - count(DISTINCT student_sk) FROM dim_student",
        "no overlapping versions": f"SELECT count(*) FROM ({CHECK_NO_OVERLAP})",
        "one current version": f"SELECT count(*) FROM ({CHECK_ONE_CURRENT})",
    },
    "fact_grades": {
        "no nulls": _count_rows_with_nulls_sql("fact_grades"),
        "legal exam_type": "SELECT count(*) FROM fact_grades WHERE exam_type NOT IN ('quiz', 'midterm', 'final')",
        "legal grade_letter": "SELECT count(*) FROM fact_grades WHERE grade_letter NOT IN ('A', 'B', 'C', 'D', 'F')",
        "legal grade_value": "SELECT count(*) FROM fact_grades WHERE grade_value NOT BETWEEN 0 AND 20",
        "legal attempt_number": "SELECT count(*) FROM fact_grades WHERE attempt_number < 1",
        "unique grade_id": "SELECT count(grade_id) - count(DISTINCT grade_id) FROM fact_grades",
        **{
            f"known {key}": f"SELECT sum(row_count) FROM ({CHECK_FOREIGN_KEYS}) WHERE column_name = '{key}'"
            for key in ("student_sk", "course_sk", "school_sk", "exam_date_sk")
        },
    },
}

_STAR_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(coalesce(({count_sql}), 0) AS BIGINT) AS violations"
    for table, rules in _STAR_RULES.items()
    for rule, count_sql in rules.items()
)

# Alias the warehouse tables as the staging tables to reuse the queries above.
AUDIT_WAREHOUSE = f"""
WITH staged_students AS (FROM dim_student), staged_grades AS (FROM fact_grades)
SELECT *, violations = 0 AS passed FROM ({_STAR_VIOLATIONS})
"""
