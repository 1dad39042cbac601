"""Reference SQL for the expected results of the load jobs."""

from __future__ import annotations

from markbook.plans.common_sql import (
    CSV_FEEDS,
    PASS_RATE,
    STUDENT_LINES,
    academic_start_year,
    parse_integer,
    mean,
    new_facts,
    resolved_lines,
    academic_year_label,
)

_PROFILE_COLUMNS = "first_name, last_name, gender, birth_date, city, study_hours_per_week, parent_education"


def _upsert_cte(
    entity: str, target: str, source: str, valid_condition: str, attributes: str
) -> str:
    natural_key = f"{entity}_code"
    surrogate_key = f"{entity}_sk"
    return f"""
{entity}_files AS (SELECT file_id, count(*) AS lines, bool_and(coalesce({valid_condition}, false)) AS ok FROM {source} GROUP BY 1),
{entity}_lines AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_id) AS position
    FROM {source} JOIN {entity}_files USING (file_id) WHERE ok
),
{entity}_latest AS (
    SELECT *, min(position) OVER (PARTITION BY {natural_key}) AS first_position FROM {entity}_lines
    QUALIFY position = max(position) OVER (PARTITION BY {natural_key})
),
{entity}s AS (
    SELECT {natural_key},
           coalesce({surrogate_key}, (SELECT coalesce(max({surrogate_key}), 0) FROM {target})
                           + row_number() OVER (PARTITION BY {surrogate_key} IS NULL ORDER BY first_position)) AS {surrogate_key},
           {attributes}, if(known.{surrogate_key} IS NULL, 'inserted', 'updated') AS load_action
    FROM {entity}_latest LEFT JOIN (SELECT {natural_key}, {surrogate_key} FROM {target}) known USING ({natural_key})
    UNION ALL
    SELECT {natural_key}, {surrogate_key}, {attributes}, 'untouched' FROM {target} ANTI JOIN {entity}_latest USING ({natural_key})
)"""


def loaded_schools_cte(target: str = "dim_school") -> str:
    valid_condition = "(school_code || school_name || city || region) IS NOT NULL AND school_type IN ('public', 'private')"
    return _upsert_cte(
        "school",
        target,
        "school_feed",
        valid_condition,
        "school_name, school_type, city, region",
    )


def loaded_courses_cte(target: str = "dim_course") -> str:
    source = f"(SELECT * REPLACE ({parse_integer('credit_hours')} AS credit_hours) FROM course_feed)"
    valid_condition = (
        "(course_code || course_name || subject_area || credit_hours) IS NOT NULL"
    )
    return _upsert_cte(
        "course",
        target,
        source,
        valid_condition,
        "course_name, subject_area, credit_hours",
    )


def loaded_students_cte(target: str = "dim_student") -> str:
    """Build the student load CTEs, which validate each file in order by replaying it after those already accepted."""
    return f"""{STUDENT_LINES},
formed_files AS (
    SELECT file_id, row_number() OVER (ORDER BY file_id) AS turn
    FROM student_lines GROUP BY 1 HAVING bool_and(well_formed)
),
observations AS MATERIALIZED (
    SELECT *, (city, study_hours_per_week, parent_education) AS tracked,
           row_number() OVER (ORDER BY file_id NULLS FIRST, line_id) AS position
    FROM (SELECT NULL AS file_id, NULL AS line_id, student_sk, student_code, {_PROFILE_COLUMNS}, valid_from
          FROM {target} WHERE is_current
          UNION ALL
          SELECT file_id, line_id, NULL, student_code, {_PROFILE_COLUMNS}, snapshot_date FROM student_lines)
),
trials (turn, accepted) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT f.turn, if(EXISTS (
               SELECT 1
               FROM (SELECT * FROM observations o
                     WHERE o.file_id IS NULL OR o.file_id = f.file_id OR list_contains(t.accepted, o.file_id)
                     QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_code ORDER BY position))
               QUALIFY valid_from < lag(valid_from) OVER (PARTITION BY student_code ORDER BY position)
                    OR gender NOT IN ('F', 'M')
           ), t.accepted, list_append(t.accepted, f.file_id))
    FROM trials t JOIN formed_files f ON f.turn = t.turn + 1
),
student_files AS (
    SELECT file_id, count(*) AS lines, list_contains((SELECT arg_max(accepted, turn) FROM trials), file_id) AS ok
    FROM student_feed GROUP BY 1
),
openings AS (
    SELECT * FROM observations WHERE file_id IS NULL OR file_id IN (SELECT file_id FROM student_files WHERE ok)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_code ORDER BY position)
),
students AS (
    SELECT * FROM {target} WHERE NOT is_current
    UNION ALL
    SELECT coalesce(student_sk, (SELECT coalesce(max(student_sk), 0) FROM {target})
                                + count(file_id) OVER (ORDER BY position)),
           student_code, {_PROFILE_COLUMNS}, valid_from, coalesce(lead(valid_from) OVER by_code, DATE '9999-12-31'),
           lead(valid_from) OVER by_code IS NULL
    FROM openings WINDOW by_code AS (PARTITION BY student_code ORDER BY position)
)"""


def _empty_table_sql(table: str) -> str:
    return f"(SELECT * FROM {table} LIMIT 0)"


def _step_report_sql(
    table: str, files_cte: str, loaded_cte: str, closed_count_sql: str = "0"
) -> str:
    return f"""
SELECT '{table}', count(*) FILTER (ok), count(*) FILTER (NOT ok), CAST(coalesce(sum(lines) FILTER (ok), 0) AS BIGINT),
       (SELECT count(*) FROM {loaded_cte}) - (SELECT count(*) FROM {table}), {closed_count_sql},
       (SELECT count(*) FROM {loaded_cte})
FROM {files_cte}"""


_RESOLVED_AFTER_DIMENSIONS = resolved_lines("schools", "courses", "students")

_FULL_LOAD = f"""RECURSIVE {loaded_schools_cte()}, {loaded_courses_cte()}, {loaded_students_cte()},
{_RESOLVED_AFTER_DIMENSIONS}, {new_facts()},
facts AS (SELECT * FROM fact_grades UNION ALL BY NAME SELECT * FROM new_facts)"""

_INITIAL_LOAD = f"""RECURSIVE {loaded_schools_cte(_empty_table_sql("dim_school"))}, {loaded_courses_cte(_empty_table_sql("dim_course"))},
{loaded_students_cte(_empty_table_sql("dim_student"))}, {_RESOLVED_AFTER_DIMENSIONS}, {new_facts(_empty_table_sql("fact_grades"))}"""

_NEWLY_CLOSED_COUNT = """
(SELECT count(*) FROM students WHERE NOT is_current) - (SELECT count(*) FROM dim_student WHERE NOT is_current)"""

BOOTSTRAP_WAREHOUSE = f"""
WITH {_INITIAL_LOAD}
SELECT f.grade_id, s.student_code, valid_from, s.city AS student_city, c.course_code, subject_area, h.school_code,
       school_name, exam_date, {academic_year_label(academic_start_year("exam_date"))} AS academic_year,
       CAST(f.grade_value AS DOUBLE) AS grade_value, f.grade_letter, f.is_passing
FROM new_facts f JOIN students s USING (student_sk) JOIN courses c USING (course_sk) JOIN schools h USING (school_sk)
JOIN grade_lines USING (line_id)
"""

LOAD_WAREHOUSE = f"""
WITH {_FULL_LOAD},
grade_files AS (
    SELECT file_id, count(*) AS lines, bool_and(well_formed AND (legal OR NOT resolves)) AS ok
    FROM resolved_lines GROUP BY 1
)
SELECT 'dim_date' AS step, 0 AS files_loaded, 0 AS files_rejected, 1096 AS rows_offered, 1096 AS rows_inserted,
       0 AS rows_closed, 1096 AS table_rows
UNION ALL {_step_report_sql("dim_school", "school_files", "schools")}
UNION ALL {_step_report_sql("dim_course", "course_files", "courses")}
UNION ALL {_step_report_sql("dim_student", "student_files", "students", _NEWLY_CLOSED_COUNT)}
UNION ALL {_step_report_sql("fact_grades", "grade_files", "facts")}
"""

LOAD_SCHOOLS = f"WITH {loaded_schools_cte()} SELECT * FROM schools"

LOAD_COURSES = f"WITH {loaded_courses_cte()} SELECT * FROM courses"

LOAD_STUDENTS = f"""
WITH RECURSIVE {loaded_students_cte()}
SELECT student_code, CAST(row_number() OVER (PARTITION BY student_code ORDER BY student_sk) AS INT) AS version_no,
       student_sk, {_PROFILE_COLUMNS}, valid_from, CAST(valid_to AS VARCHAR) AS valid_to, is_current
FROM students
"""

LOAD_GRADES = f"""
WITH {resolved_lines()}, {new_facts()}
SELECT * EXCLUDE (line_id) REPLACE (CAST(grade_value AS DOUBLE) AS grade_value) FROM new_facts
"""

LOAD_GRADES_FROM_CSV = f"""
WITH {CSV_FEEDS}, {resolved_lines()}, {new_facts()}
SELECT * REPLACE (CAST(grade_value AS DOUBLE) AS grade_value) FROM new_facts
"""

RELOAD_GRADES = f"""
WITH {_FULL_LOAD},
first_pass AS (WITH {resolved_lines()}, {new_facts()} SELECT * FROM new_facts),
added AS (
    SELECT *, 1 AS load_pass FROM first_pass
    UNION ALL SELECT *, 2 FROM new_facts ANTI JOIN first_pass USING (grade_id)
)
SELECT grade_id, load_pass, student_code, valid_from, exam_date_sk, CAST(grade_value AS DOUBLE) AS grade_value
FROM added JOIN students USING (student_sk)
"""

RESUME_STOPPED_LOAD = f"""
WITH {_FULL_LOAD}
SELECT school_code, exam_date_sk // 100 AS exam_month, count(*) AS fact_count,
       count(DISTINCT grade_id) AS distinct_grade_ids,
       CAST(sum(grade_value) AS DOUBLE) AS grade_sum, count(DISTINCT student_sk) AS student_versions,
       count(*) FILTER (is_current) AS on_current_version
FROM facts JOIN students USING (student_sk) JOIN schools USING (school_sk) GROUP BY ALL
"""

RESET_WAREHOUSE = """
SELECT 'dim_date' AS table_name, CAST(NULL AS BIGINT) AS rows_before, CAST(0 AS BIGINT) AS rows_after,
       'date_sk,full_date,year,quarter,month,month_name,day_of_month,day_of_week,day_name,week_of_year,'
       || 'is_weekend,academic_year' AS column_names
""" + "".join(
    f"UNION ALL SELECT '{table}', count(*), 0, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) "
    f"FROM {table}\n"
    for table in ("dim_school", "dim_course", "dim_student", "fact_grades")
)

FEEDS_TO_SCHOOL_RANKING = f"""
WITH {_INITIAL_LOAD}
SELECT school_name, school_type, city, count(*) AS exam_count, {mean()} AS avg_grade, {PASS_RATE} AS pass_rate_pct
FROM new_facts JOIN schools USING (school_sk) GROUP BY ALL ORDER BY avg_grade DESC, 1, 2, 3
"""
