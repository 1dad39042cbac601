"""Reference SQL for the expected results of the maintenance and export jobs."""

from __future__ import annotations

from markbook.plans.common_sql import (
    EXAMS,
    GRADE_LINES,
    PASS_RATE,
    STUDENT_LINES,
    mean,
    new_facts,
    resolved_lines,
    academic_year_label,
)
from markbook.plans.history_sql import DUPLICATE_STUDENT_GROUPS

_PROFILE_COLUMNS = "first_name, last_name, gender, birth_date, city, study_hours_per_week, parent_education"
_TIE_BREAKERS = (
    "loaded_at, student_sk, course_sk, school_sk, exam_date_sk, exam_type, grade_value, grade_letter, is_passing, "
    "attempt_number"
)

PROMOTE_STAGED_GRADES = f"""
WITH faults AS (
    SELECT *, CASE
        WHEN ('' || grade_id || {_TIE_BREAKERS.replace(",", " ||")}) IS NULL THEN 'null_value'
        WHEN exam_type NOT IN ('quiz', 'midterm', 'final') OR grade_letter NOT IN ('A', 'B', 'C', 'D', 'F')
             OR grade_value NOT BETWEEN 0 AND 20 OR attempt_number < 1 THEN 'illegal_value'
        WHEN student_sk NOT IN (SELECT student_sk FROM dim_student)
             OR course_sk NOT IN (SELECT course_sk FROM dim_course)
             OR school_sk NOT IN (SELECT school_sk FROM dim_school) OR exam_date_sk NOT BETWEEN 20240101 AND 20261231
             OR try_strptime(CAST(exam_date_sk AS VARCHAR), '%Y%m%d') IS NULL THEN 'unknown_key'
        WHEN grade_id IN (SELECT grade_id FROM fact_grades) THEN 'already_stored' END AS fault
    FROM staged_grades
)
SELECT grade_id, student_sk, exam_date_sk, CAST(grade_value AS DOUBLE) AS grade_value,
       coalesce(fault, if(row_number() OVER (PARTITION BY grade_id, fault ORDER BY {_TIE_BREAKERS}) = 1,
                          'inserted', 'duplicate')) AS outcome
FROM faults
"""

BACKFILL_STUDENT_HISTORY = f"""
WITH {STUDENT_LINES},
daily AS (
    SELECT *, (city, study_hours_per_week, parent_education) AS tracked
    FROM (SELECT student_code, valid_from, {_PROFILE_COLUMNS}, [0, student_sk] AS precedence FROM dim_student
          UNION ALL
          SELECT student_code, snapshot_date, {_PROFILE_COLUMNS}, [1, file_id, line_id]
          FROM student_lines WHERE well_formed AND gender IN ('F', 'M'))
    QUALIFY precedence = max(precedence) OVER (PARTITION BY student_code, valid_from)
),
openings AS (
    SELECT * FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_code ORDER BY valid_from)
)
SELECT student_code, valid_from, coalesce(CAST(lead(valid_from) OVER code AS VARCHAR), '9999-12-31') AS valid_to,
       lead(valid_from) OVER code IS NULL AS is_current, {_PROFILE_COLUMNS}
FROM openings WINDOW code AS (PARTITION BY student_code ORDER BY valid_from)
"""

REPOINT_STALE_FACTS = f"""
WITH {EXAMS}
SELECT grade_id, e.student_code, exam_date, e.student_sk AS old_student_sk, s.student_sk AS new_student_sk
FROM exams e
LEFT JOIN dim_student s ON s.student_code = e.student_code AND s.valid_from <= exam_date AND exam_date < s.valid_to
WHERE exam_date < e.valid_from OR exam_date >= e.valid_to
"""

MERGE_GRADE_CORRECTIONS = f"""
WITH {GRADE_LINES},
remarks AS (
    SELECT * FROM grade_lines WHERE well_formed AND grade_value BETWEEN 0 AND 20
    QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY file_id DESC, line_id DESC) = 1
)
SELECT grade_id, line_id, CAST(f.grade_value AS DOUBLE) AS old_grade, CAST(r.grade_value AS DOUBLE) AS new_grade,
       f.grade_letter AS old_letter, r.grade_letter AS new_letter,
       f.is_passing AS old_passing, r.is_passing AS new_passing
FROM fact_grades f JOIN remarks r USING (grade_id)
WHERE (old_grade, old_letter, old_passing) <> (new_grade, new_letter, new_passing)
"""

REFRESH_SCHOOL_SUMMARY = f"""
WITH {EXAMS}
SELECT school_code, exam_date_sk // 100 AS exam_month, count(*) AS exam_count,
       count(*) FILTER (epoch(loaded_at) >= epoch(TIMESTAMP '2025-07-01')) AS added_exams,
       {mean()} AS avg_grade, {PASS_RATE} AS pass_rate_pct
FROM exams GROUP BY ALL
"""

EXPORT_STUDENT_SNAPSHOT = f"""
SELECT student_code, {_PROFILE_COLUMNS}, DATE '2025-09-01' AS snapshot_date
FROM dim_student WHERE valid_from <= snapshot_date AND snapshot_date < valid_to
"""

EXPORT_STAR_JOIN = f"""
WITH {EXAMS}
SELECT grade_id, exam_date, academic_year, isodow(exam_date) > 5 AS is_weekend, student_code,
       concat_ws(' ', first_name, last_name) AS full_name, gender, student_city, study_hours_per_week, parent_education,
       is_current, course_code, subject_area, credit_hours, school_code, school_name, school_type, region, exam_type,
       grade AS grade_value, grade_letter, is_passing, attempt_number
FROM exams
"""

MERGE_DUPLICATE_STUDENTS = f"""
WITH {EXAMS}
SELECT grade_id, e.student_code AS old_code, e.student_sk AS old_student_sk, master_code,
       coalesce(m.student_sk, (SELECT min(student_sk) FROM dim_student WHERE student_code = master_code))
           AS new_student_sk,
       m.student_sk IS NOT NULL AS covers_exam
FROM exams e JOIN ({DUPLICATE_STUDENT_GROUPS}) g ON g.student_code = e.student_code AND master_code <> e.student_code
LEFT JOIN dim_student m ON m.student_code = master_code AND m.valid_from <= exam_date AND exam_date < m.valid_to
"""

PURGE_EXPIRED_STUDENTS = f"""
WITH {EXAMS},
activity AS (
    SELECT student_code AS code, max(valid_from) AS last_activity
    FROM (SELECT student_code, valid_from FROM dim_student UNION ALL SELECT student_code, exam_date FROM exams)
    GROUP BY ALL
)
SELECT code AS student_code, last_activity,
       (SELECT count(*) FROM dim_student WHERE student_code = code) AS versions_deleted,
       (SELECT count(*) FROM exams WHERE student_code = code) AS facts_deleted,
       (SELECT count(*) FROM staged_grades JOIN dim_student USING (student_sk) WHERE student_code = code)
           AS staged_deleted,
       (SELECT count(*) FROM grade_feed WHERE student_code = code) AS lines_deleted
FROM activity
WHERE last_activity < DATE '2024-09-01' AND NOT EXISTS (FROM student_feed WHERE student_code = code)
"""

MIGRATE_WAREHOUSE = f"""
WITH {resolved_lines()}, {new_facts()},
terms AS (
    SELECT CAST(y * 10 + term AS INT) AS term_sk, {academic_year_label("y")} AS academic_year, term,
           make_date(y + later, first_month, 1) AS start_date, make_date(y + later, last_month, 31) AS end_date,
           CAST(strftime(start_date, '%Y%m%d') AS INT) AS low, CAST(strftime(end_date, '%Y%m%d') AS INT) AS high
    FROM range(1900, 2100) years(y), (VALUES (1, 0, 9, 12), (2, 1, 1, 3), (3, 1, 4, 8))
         months(term, later, first_month, last_month)
)
SELECT * FROM (
    SELECT * EXCLUDE (low, high),
           (SELECT count(*) FROM fact_grades WHERE exam_date_sk BETWEEN low AND high) AS migrated_facts,
           (SELECT count(*) FROM new_facts WHERE exam_date_sk BETWEEN low AND high) AS loaded_facts
    FROM terms
) WHERE year(start_date) BETWEEN 2024 AND 2026 OR migrated_facts > 0
"""

EXPORT_RESEARCH_EXTRACT = f"""
WITH {EXAMS},
records AS (
    SELECT gender, CAST(year(birth_date) AS INT) AS birth_year, parent_education, city, exam_count, avg_grade
    FROM (SELECT student_code, count(*) AS exam_count, {mean()} AS avg_grade FROM exams GROUP BY ALL)
    JOIN dim_student USING (student_code) WHERE is_current
),
round0 AS (SELECT *, count(*) OVER (PARTITION BY gender, birth_year, parent_education, city) AS n0 FROM records),
round1 AS (SELECT *, count(*) OVER (PARTITION BY gender, birth_year, parent_education) AS n1 FROM round0 WHERE n0 < 5),
round2 AS (SELECT *, count(*) OVER (PARTITION BY gender, birth_year) AS n2 FROM round1 WHERE n1 < 5)
SELECT gender, birth_year, parent_education, city, 0 AS hidden_traits, exam_count, avg_grade FROM round0 WHERE n0 >= 5
UNION ALL SELECT gender, birth_year, parent_education, NULL, 1, exam_count, avg_grade FROM round1 WHERE n1 >= 5
UNION ALL SELECT gender, birth_year, NULL, NULL, 2, exam_count, avg_grade FROM round2 WHERE n2 >= 5
"""
