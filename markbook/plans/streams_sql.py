"""Reference SQL for the expected results of the streaming jobs after all input is processed."""

from __future__ import annotations

from markbook.plans.common_sql import EXAMS, GRADE_LINES, PASS_RATE, STUDENT_LINES, mean
from markbook.plans.loads_sql import LOAD_GRADES, LOAD_STUDENTS

STREAM_LOAD_GRADES = LOAD_GRADES

STREAM_STUDENT_HISTORY = LOAD_STUDENTS

STREAM_MONTHLY_TREND = f"""
WITH {EXAMS}
SELECT subject_area, CAST(year(exam_date) AS SMALLINT) AS year, CAST(month(exam_date) AS SMALLINT) AS month,
       count(*) AS exam_count, {mean()} AS avg_grade, {PASS_RATE} AS pass_rate_pct
FROM exams GROUP BY ALL
"""

STREAM_STUDENT_STANDING = f"""
WITH {EXAMS},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY student_code ORDER BY exam_date DESC, grade_id DESC) <= 5 AS recent
    FROM exams
)
SELECT student_code, count(*) AS exam_count, {mean()} AS avg_grade, max(exam_date) AS last_exam_date,
       {mean("if(recent, grade_value, NULL)")} AS recent_avg,
       CAST(count(*) FILTER (recent AND NOT is_passing) AS INT) AS recent_fails
FROM aged GROUP BY ALL
"""

STREAM_DELIVERY_WINDOWS = f"""
WITH {GRADE_LINES}
SELECT window_date, school_code, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed AND window_date - exam_date > 30) AS late_lines
FROM (SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS window_date FROM grade_lines) GROUP BY ALL
"""

STREAM_RESENT_GRADES = f"""
WITH {GRADE_LINES}
SELECT line_id, grade_id, lag(line_id) OVER id AS previous_line_id, file_id = lag(file_id) OVER id AS same_file,
       raw_grade <> lag(raw_grade) OVER id AS grade_changed
FROM grade_lines WHERE grade_id IS NOT NULL AND raw_grade IS NOT NULL
WINDOW id AS (PARTITION BY grade_id ORDER BY received_at, line_id)
QUALIFY epoch_us(received_at) - epoch_us(lag(received_at) OVER id) <= 720 * 3600e6
"""

STREAM_PENDING_GRADES = f"""
WITH {GRADE_LINES}, {STUDENT_LINES}
SELECT line_id, student_code, exam_date,
       if(EXISTS (SELECT 1 FROM student_lines s
                  WHERE s.well_formed AND s.student_code = g.student_code AND snapshot_date <= exam_date),
          'released', 'waiting') AS status
FROM grade_lines g ANTI JOIN dim_student USING (student_code) WHERE well_formed
"""
