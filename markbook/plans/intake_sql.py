"""Reference SQL for the expected results of the delivery validation jobs."""

from __future__ import annotations

from markbook.plans.common_sql import (
    CSV_FEEDS,
    GRADE_FIELDS,
    GRADE_LINES,
    STUDENT_FIELDS,
    STUDENT_LINES,
    day,
    parse_integer,
    number,
    resolved_lines,
)
from markbook.plans.loads_sql import loaded_students_cte

_FIELDS = [
    (feed, field)
    for feed, fields in {
        "school_feed": ["school_code", "school_name", "school_type", "city", "region"],
        "course_feed": ["course_code", "course_name", "subject_area", "credit_hours"],
        "student_feed": STUDENT_FIELDS,
        "grade_feed": GRADE_FIELDS,
    }.items()
    for field in fields
]
_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, line_id, '{field}' AS field_name, file_id, {field} AS raw_value FROM {feed}"
    for feed, field in _FIELDS
)

READ_GRADE_CSV = f"WITH {CSV_FEEDS} SELECT * FROM grade_feed"

READ_STUDENT_CSV = f"""
WITH {CSV_FEEDS}, {STUDENT_LINES}
SELECT line_id, file_id, {", ".join(STUDENT_FIELDS)} FROM student_lines
QUALIFY bool_and(well_formed) OVER (PARTITION BY file_id)
"""

CSV_FILE_VERDICTS = f"""
WITH {CSV_FEEDS}, {STUDENT_LINES}, {GRADE_LINES},
faults AS (
    SELECT feed, file_id, line_id,
           CASE WHEN is_broken THEN 'broken_line' WHEN NOT well_formed THEN 'bad_value' END AS fault
    FROM (SELECT 'grades' AS feed, file_id, line_id, is_broken, well_formed FROM grade_lines
          UNION ALL SELECT 'students', file_id, line_id, is_broken, well_formed FROM student_lines)
),
verdicts AS (
    SELECT feed, file_id, count(line_id) AS data_lines,
           if(list_has_all(any_value(names), if(feed = 'grades', {GRADE_FIELDS}, {STUDENT_FIELDS})),
              coalesce(max(fault), 'readable'), 'bad_header') AS verdict
    FROM (SELECT DISTINCT feed, file_id FROM csv_lines WHERE feed IN ('grades', 'students'))
    LEFT JOIN csv_headers USING (feed, file_id) LEFT JOIN faults USING (feed, file_id)
    GROUP BY feed, file_id
)
SELECT v.*, count(line_id) AS bad_lines, min(line_id) AS first_bad_line_id
FROM verdicts v LEFT JOIN faults f ON f.feed = v.feed AND f.file_id = v.file_id AND fault = verdict GROUP BY ALL
"""

FEED_FIELD_ERRORS = f"""
SELECT feed, line_id, field_name, file_id, if(raw_value IS NULL, 'missing', 'bad_format') AS problem, raw_value
FROM ({_FIELD_VALUES})
WHERE CASE WHEN field_name = 'grade_id' THEN {parse_integer("raw_value", "BIGINT")} IS NULL
           WHEN field_name IN ('credit_hours', 'study_hours_per_week', 'attempt_number')
               THEN {parse_integer("raw_value")} IS NULL
           WHEN field_name = 'grade_value' THEN {number("raw_value")} IS NULL
           WHEN field_name IN ('birth_date', 'snapshot_date', 'exam_date') THEN {day("raw_value")} IS NULL
           ELSE raw_value IS NULL END
"""

FEED_PROFILE = f"""
WITH counted AS (SELECT *, count(raw_value) OVER (PARTITION BY feed, field_name, raw_value) AS copies
                 FROM ({_FIELD_VALUES}))
SELECT feed, field_name, count(line_id) AS row_count, count(line_id) - count(raw_value) AS null_count,
       count(*) FILTER (raw_value = '') AS empty_count,
       count(*) FILTER (raw_value LIKE ' %' OR raw_value LIKE '% ') AS padded_count,
       count(DISTINCT raw_value) AS distinct_count, CAST(max(length(raw_value)) AS INT) AS max_length,
       first(raw_value ORDER BY copies DESC, raw_value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM (VALUES {", ".join(map(str, _FIELDS))}) fields (feed, field_name) LEFT JOIN counted USING (feed, field_name)
GROUP BY ALL
"""

GRADE_BANDS = f"""
WITH {GRADE_LINES}
SELECT line_id, raw_grade, CAST(grade_value AS DOUBLE) AS stored_grade, grade_letter, is_passing,
       coalesce(grade_value BETWEEN 0 AND 20, false) AS in_range
FROM grade_lines WHERE raw_grade IS NOT NULL
"""

GRADE_FILE_VERDICTS = f"""
WITH {resolved_lines()}
SELECT file_id, count(*) AS line_count, count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed AND NOT resolves) AS unresolved_lines,
       count(*) FILTER (resolves AND NOT legal) AS illegal_lines, malformed_lines + illegal_lines = 0 AS accepted
FROM resolved_lines GROUP BY file_id
"""

UNRESOLVED_GRADES = f"""
WITH {resolved_lines()}
SELECT line_id, file_id, grade_id, student_code NOT IN (SELECT student_code FROM dim_student) AS unknown_student,
       student_code IN (SELECT student_code FROM dim_student) AND student_sk IS NULL AS no_valid_version,
       course_sk IS NULL AS unknown_course, school_sk IS NULL AS unknown_school, NOT in_calendar AS outside_calendar
FROM resolved_lines WHERE well_formed AND NOT resolves
"""

STUDENT_FILE_VERDICTS = f"""
WITH RECURSIVE {loaded_students_cte()},
tried AS (
    SELECT t.file_id AS trial, o.* FROM formed_files t, observations o LEFT JOIN student_files f USING (file_id)
    WHERE o.file_id IS NULL OR o.file_id = t.file_id OR o.file_id < t.file_id AND f.ok
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY t.file_id, student_code ORDER BY position)
),
opened AS (
    SELECT file_id, line_id, lag(valid_from) OVER (PARTITION BY trial, student_code ORDER BY position) AS closes,
           CASE WHEN valid_from < closes THEN 'backdated_change'
                WHEN gender NOT IN ('F', 'M') THEN 'illegal_gender' END AS offence
    FROM tried QUALIFY file_id = trial
    UNION ALL SELECT file_id, line_id, NULL, 'malformed_line' FROM student_lines WHERE NOT well_formed
)
SELECT file_id, lines AS line_count, coalesce(arg_min(offence, line_id), 'accepted') AS verdict,
       min(line_id) FILTER (offence IS NOT NULL) AS bad_line_id,
       count(line_id) FILTER (ok) AS versions_inserted, count(closes) FILTER (ok) AS versions_closed
FROM student_files LEFT JOIN opened USING (file_id) GROUP BY file_id, lines
"""
