"""Fragments that the DuckDB statements share. They restate the rules and import nothing from the jobs."""

from __future__ import annotations


def parse_integer(column: str, kind: str = "SMALLINT") -> str:
    """Feed text as an integer, or null."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({column}) AS {kind}) END"


def number(column: str) -> str:
    """Feed text as a finite double, or null."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({value}) THEN {value} END"


def day(column: str) -> str:
    """Feed text as a date, or null."""
    shaped = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {shaped} THEN try_cast({column} AS DATE) END"


def ratio(numerator: str, denominator: str, places: int) -> str:
    """A quotient of integers, rounded with halves away from zero."""
    top = f"CAST({numerator} AS BIGINT)"
    bottom = f"nullif(CAST({denominator} AS BIGINT), 0)"
    return f"(sign({top}) * (({2 * 10**places} * abs({top}) + {bottom}) // (2 * {bottom})) / {10**places})"


def mean(grade: str = "grade_value") -> str:
    """The mean of one-decimal grades, to two decimals."""
    return ratio(f"sum({grade}) * 10", f"count({grade}) * 10", 2)


def academic_year_label(first_year: str) -> str:
    """An academic year such as 2024-2025."""
    return f"concat({first_year}, '-', {first_year} + 1)"


def academic_start_year(date: str) -> str:
    """The year in which a date's academic year began."""
    return f"(year({date}) - CAST(month({date}) < 9 AS INT))"


PASS_RATE = ratio("100 * count(*) FILTER (is_passing)", "count(*)", 1)

# The remaining fragments are entries of a WITH clause.

EXAMS = f"""
dated AS (SELECT *, CAST(strptime(lpad(CAST(exam_date_sk AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS exam_date
          FROM fact_grades),
exams AS (
    SELECT f.*, s.* EXCLUDE (student_sk, city), s.city AS student_city,
           c.* EXCLUDE (course_sk, updated_at), h.* EXCLUDE (school_sk, updated_at),
           CAST(grade_value AS DOUBLE) AS grade,
           {academic_start_year("exam_date")} AS first_year, {academic_year_label(academic_start_year("exam_date"))} AS academic_year
    FROM dated f JOIN dim_student s USING (student_sk) JOIN dim_course c USING (course_sk)
    JOIN dim_school h USING (school_sk)
)"""

GRADE_LINES = f"""
parsed_grades AS (
    SELECT * REPLACE ({parse_integer("grade_id", "BIGINT")} AS grade_id, {day("exam_date")} AS exam_date,
                      {parse_integer("attempt_number")} AS attempt_number),
           {number("grade_value")} AS raw_grade
    FROM grade_feed
),
grade_lines AS (
    SELECT * REPLACE (try_cast(round(try_cast(CAST(raw_grade AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DECIMAL(4, 1))
                      AS grade_value),
           CASE WHEN raw_grade < 10 THEN 'F' WHEN raw_grade < 12 THEN 'D' WHEN raw_grade < 14 THEN 'C'
                WHEN raw_grade < 16 THEN 'B' ELSE 'A' END AS grade_letter,
           raw_grade >= 10 AS is_passing,
           (student_code || course_code || school_code || exam_type || grade_id || exam_date || raw_grade
            || attempt_number) IS NOT NULL AS well_formed
    FROM parsed_grades
)"""

STUDENT_LINES = f"""
parsed_students AS (
    SELECT * REPLACE ({day("birth_date")} AS birth_date, {day("snapshot_date")} AS snapshot_date,
                      {parse_integer("study_hours_per_week")} AS study_hours_per_week)
    FROM student_feed
),
student_lines AS (
    SELECT *, (student_code || first_name || last_name || gender || birth_date || city || study_hours_per_week
               || parent_education || snapshot_date) IS NOT NULL AS well_formed
    FROM parsed_students
)"""

MAIN_SCHOOLS = """
main_schools AS (
    SELECT student_code, first_year, school_code FROM exams
    GROUP BY student_code, first_year, school_code
    QUALIFY row_number() OVER (PARTITION BY student_code, first_year ORDER BY count(*) DESC, school_code) = 1
)"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'

CSV_ROWS = f"""
csv_cells AS (
    SELECT *, row_number() OVER (PARTITION BY feed, file_id ORDER BY line_id) - 1 AS row_no,
           CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD}),)*')
                THEN [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                      FOR cell IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)] END AS cells
    FROM csv_lines WHERE line <> ''
),
csv_headers AS (SELECT feed, file_id, cells AS names FROM csv_cells WHERE row_no = 0),
csv_rows AS (
    SELECT *, coalesce(len(cells) <> len(names), true) AS is_broken
    FROM csv_cells JOIN csv_headers USING (feed, file_id) WHERE row_no > 0
)"""

GRADE_FIELDS = "grade_id student_code course_code school_code exam_date exam_type grade_value attempt_number".split()
STUDENT_FIELDS = (
    "student_code first_name last_name gender birth_date city study_hours_per_week parent_education snapshot_date"
).split()


def _csv_feed_cte(table: str, label: str, fields: list[str]) -> str:
    bound = ", ".join(
        f"CASE WHEN NOT is_broken THEN cells[-list_position(list_reverse(names), '{field}')] END AS {field}"
        for field in fields
    )
    return f"{table} AS (SELECT line_id, file_id, row_no, is_broken, {bound} FROM csv_rows WHERE feed = '{label}')"


# These stand in for the two feed tables, with the lines that were delivered as CSV text.
CSV_FEEDS = f"""{CSV_ROWS},
{_csv_feed_cte("grade_feed", "grades", GRADE_FIELDS)},
{_csv_feed_cte("student_feed", "students", STUDENT_FIELDS)}"""


def resolved_lines(
    schools: str = "dim_school",
    courses: str = "dim_course",
    students: str = "dim_student",
) -> str:
    """`resolved_lines`: every grade line with its keys in the given dimensions, and its flags."""
    return f"""{GRADE_LINES},
resolved_lines AS (
    SELECT g.*, s.student_sk, c.course_sk, h.school_sk, year(exam_date) BETWEEN 2024 AND 2026 AS in_calendar,
           well_formed AND in_calendar AND s.student_sk IS NOT NULL AND c.course_sk IS NOT NULL
               AND h.school_sk IS NOT NULL AS resolves,
           coalesce(exam_type IN ('quiz', 'midterm', 'final') AND attempt_number > 0
                    AND grade_value BETWEEN 0 AND 20, false) AS legal
    FROM grade_lines g
    LEFT JOIN {courses} c ON c.course_code = g.course_code
    LEFT JOIN {schools} h ON h.school_code = g.school_code
    LEFT JOIN {students} s ON s.student_code = g.student_code AND valid_from <= exam_date AND exam_date < valid_to
)"""


def new_facts(stored: str = "fact_grades") -> str:
    """`new_facts`: what loading `resolved_lines` adds to the given facts."""
    return f"""
new_facts AS (
    SELECT grade_id, line_id, student_sk, course_sk, school_sk,
           CAST(strftime(exam_date, '%Y%m%d') AS INT) AS exam_date_sk,
           exam_type, grade_value, grade_letter, is_passing, attempt_number
    FROM resolved_lines
    WHERE resolves AND grade_id NOT IN (SELECT grade_id FROM {stored})
      AND file_id NOT IN (SELECT file_id FROM resolved_lines WHERE NOT well_formed OR resolves AND NOT legal)
    QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY file_id, line_id) = 1
)"""
