"""Reference SQL for the expected results of the student history jobs."""

from __future__ import annotations

from markbook.plans.common_sql import GRADE_LINES, STUDENT_LINES, ratio

_TRACKED_COLUMNS = "city, study_hours_per_week, parent_education"

# DuckDB's levenshtein counts bytes, so check for a single edit explicitly on code points.
_MATCHES_CTE = """
people AS (
    SELECT student_code, birth_date, gender, lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name
    FROM dim_student WHERE is_current
),
matches AS (
    SELECT a.student_code AS code_a, b.student_code AS code_b, birth_date,
           CAST(a.name <> b.name AS INT) AS name_distance
    FROM people a JOIN people b USING (birth_date, gender)
    WHERE a.student_code <> b.student_code AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
                                               OR substr(a.name, i + 1) = substr(b.name, i + 2))
        FOR i IN range(length(a.name) + 1)])
)"""

CURRENT_STUDENTS = """
SELECT c.student_sk, c.student_code, concat_ws(' ', c.first_name, c.last_name) AS full_name,
       c.gender, c.birth_date, c.city,
       c.study_hours_per_week, c.parent_education, c.valid_from, p.city AS previous_city,
       p.study_hours_per_week AS previous_hours, p.parent_education AS previous_education
FROM dim_student c
LEFT JOIN dim_student p
    ON p.student_code = c.student_code AND p.valid_from < c.valid_from AND c.valid_from <= p.valid_to
WHERE c.is_current
"""

POINT_IN_TIME_JOIN = f"""
WITH {GRADE_LINES}
SELECT line_id, student_code, exam_date, student_sk, {_TRACKED_COLUMNS}, is_current
FROM grade_lines JOIN dim_student USING (student_code) WHERE valid_from <= exam_date AND exam_date < valid_to
"""

CLASSIFY_STUDENT_CHANGES = f"""
WITH {STUDENT_LINES},
compared AS (
    SELECT *, lag(struct_pack({_TRACKED_COLUMNS})) OVER (PARTITION BY student_code ORDER BY file_id NULLS FIRST, line_id)
                  AS earlier
    FROM (SELECT * FROM student_lines WHERE well_formed UNION ALL BY NAME SELECT * FROM dim_student WHERE is_current)
)
SELECT line_id, student_code,
       CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = struct_pack({_TRACKED_COLUMNS}) THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       (earlier.city <> city) IS TRUE AS city_changed,
       (earlier.study_hours_per_week <> study_hours_per_week) IS TRUE AS hours_changed,
       (earlier.parent_education <> parent_education) IS TRUE AS education_changed
FROM compared WHERE line_id IS NOT NULL
"""

ASSIGN_SURROGATE_KEYS = """
SELECT student_code,
       (SELECT coalesce(max(student_sk), 0) FROM dim_student)
       + row_number() OVER (ORDER BY file_id, line_id) AS student_sk,
       file_id, line_id
FROM (SELECT * FROM student_feed ANTI JOIN dim_student USING (student_code) WHERE student_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_code ORDER BY file_id, line_id) = 1)
"""

COMPACT_STAGED_HISTORY = f"""
WITH ranges AS (
    SELECT *, dense_rank() OVER (ORDER BY student_code, {_TRACKED_COLUMNS}) AS profile
    FROM staged_students WHERE student_code IS NOT NULL AND valid_from < valid_to
),
starts AS (
    SELECT DISTINCT profile, valid_from AS start FROM ranges r
    WHERE NOT EXISTS (SELECT 1 FROM ranges e
                      WHERE e.profile = r.profile AND e.valid_from < r.valid_from AND r.valid_from <= e.valid_to)
)
SELECT student_code, {_TRACKED_COLUMNS}, CAST(start AS VARCHAR) AS valid_from, CAST(max(valid_to) AS VARCHAR) AS valid_to,
       count(*) AS merged_rows
FROM ranges r ASOF JOIN starts s ON r.profile = s.profile AND r.valid_from >= s.start GROUP BY ALL
"""

MONTHLY_HEADCOUNT = f"""
SELECT CAST(range AS DATE) AS census_date, city, count(*) AS student_count,
       count(*) FILTER (gender = 'F') AS female_count,
       {ratio("sum(study_hours_per_week)", "count(*)", 2)} AS avg_study_hours
FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)
JOIN dim_student ON valid_from <= range AND range < valid_to GROUP BY ALL
"""

SNAPSHOT_TURNOVER = f"""
WITH {STUDENT_LINES},
seen AS (SELECT DISTINCT student_code, snapshot_date FROM student_lines
         WHERE (student_code || snapshot_date) IS NOT NULL),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date FROM seen GROUP BY 1),
presence AS (
    SELECT d.snapshot_date, previous_date, bool_or(s.snapshot_date = d.snapshot_date) AS here,
           bool_or(s.snapshot_date = previous_date) IS TRUE AS last_time,
           bool_or(s.snapshot_date < d.snapshot_date) AS known
    FROM days d JOIN seen s ON s.snapshot_date <= d.snapshot_date GROUP BY 1, 2, student_code
)
SELECT snapshot_date, previous_date, count(*) FILTER (here) AS listed, count(*) FILTER (here AND last_time) AS stayed,
       count(*) FILTER (here AND NOT known) AS joined, count(*) FILTER (here AND known AND NOT last_time) AS returned,
       count(*) FILTER (last_time AND NOT here) AS vanished
FROM presence GROUP BY ALL
"""

DUPLICATE_STUDENT_PAIRS = (
    f"WITH {_MATCHES_CTE} SELECT * FROM matches WHERE code_a < code_b"
)

DUPLICATE_STUDENT_GROUPS = f"""
WITH RECURSIVE {_MATCHES_CTE},
reach (student_code, other) AS (
    SELECT code_a, code_a FROM matches UNION SELECT student_code, code_b FROM reach JOIN matches ON code_a = other
)
SELECT student_code, min(other) AS master_code, count(*) AS group_size FROM reach GROUP BY ALL
"""
