"""Reference SQL for the analytics jobs. Uses naive windows and pairwise joins that only suit small datasets."""

from __future__ import annotations

from markbook.plans.common_sql import (
    EXAMS,
    MAIN_SCHOOLS,
    PASS_RATE,
    academic_start_year,
    mean,
    ratio,
    academic_year_label,
)

TOP_STUDENTS_PER_SCHOOL = f"""
WITH {EXAMS},
means AS (SELECT school_code, student_code, count(*) AS exam_count, {mean()} AS avg_grade FROM exams GROUP BY ALL)
SELECT school_code, student_code,
       CAST(row_number() OVER (PARTITION BY school_code ORDER BY avg_grade DESC, student_code) AS INT) AS place,
       exam_count, avg_grade
FROM means WHERE exam_count >= 3 QUALIFY place <= 20
"""

REGIONAL_ROLLUP = f"""
WITH {EXAMS}
SELECT CASE grouping(region, city, school_code) WHEN 0 THEN 'school' WHEN 1 THEN 'city' WHEN 3 THEN 'region'
            ELSE 'total' END AS level,
       region, city, school_code, count(*) AS exam_count, count(DISTINCT student_code) AS student_count,
       {mean()} AS avg_grade, {PASS_RATE} AS pass_rate_pct
FROM exams GROUP BY ROLLUP (region, city, school_code) HAVING exam_count > 0
"""

GENDER_GAP_BY_REGION = f"""
WITH {EXAMS},
split AS (SELECT *, if(gender = 'F', grade_value, NULL) AS f, if(gender = 'M', grade_value, NULL) AS m FROM exams)
SELECT region, subject_area, count(f) AS f_count, count(m) AS m_count, {mean("f")} AS f_avg, {mean("m")} AS m_avg,
       round(f_avg - m_avg, 2) AS gap, sqrt(var_samp(f) / f_count + var_samp(m) / m_count) AS std_error
FROM split GROUP BY region, subject_area
"""

SCHOOL_YEAR_OVER_YEAR = f"""
WITH {EXAMS},
means AS (
    SELECT school_code, academic_year, region, count(*) AS exam_count, {mean()} AS avg_grade, first_year
    FROM exams GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY region, first_year ORDER BY avg_grade DESC) AS INT) AS region_rank
    FROM means
)
SELECT y.* EXCLUDE (first_year), round(y.avg_grade - p.avg_grade, 2) AS grade_change,
       p.region_rank - y.region_rank AS places_gained
FROM ranked y LEFT JOIN ranked p ON p.school_code = y.school_code AND p.first_year = y.first_year - 1
"""

ROLLING_SCHOOL_RESULTS = f"""
WITH {EXAMS}
SELECT school_code, d.exam_date, count(*) FILTER (e.exam_date = d.exam_date) AS day_exams, count(*) AS window_exams,
       {mean()} AS avg_grade, {PASS_RATE} AS pass_rate_pct
FROM (SELECT DISTINCT school_code, exam_date FROM exams) d JOIN exams e USING (school_code)
WHERE d.exam_date - e.exam_date BETWEEN 0 AND 29 GROUP BY school_code, d.exam_date
"""

AUDIT_SAMPLE = f"""
WITH {EXAMS}
SELECT grade_id, school_code,
       CAST(row_number() OVER (PARTITION BY school_code ORDER BY sha256('audit:' || grade_id), grade_id) AS INT)
           AS draw_no,
       exam_date_sk, grade AS grade_value, greatest(count(*) OVER (PARTITION BY school_code) / 25, 1) AS weight
FROM exams QUALIFY draw_no <= 25
"""

SCHOOL_TRANSFERS = f"""
WITH {EXAMS}, {MAIN_SCHOOLS},
sized AS (SELECT *, count(*) OVER (PARTITION BY school_code, first_year) AS enrolled FROM main_schools)
SELECT a.school_code AS from_school, b.school_code AS to_school, {academic_year_label("b.first_year")} AS academic_year,
       count(*) AS student_count, {ratio("100 * count(*)", "max(a.enrolled)", 1)} AS share_pct
FROM sized a JOIN sized b ON a.student_code = b.student_code AND b.first_year = a.first_year + 1
WHERE a.school_code <> b.school_code GROUP BY ALL
"""

TERM_LETTER_DISTRIBUTION = f"""
WITH {EXAMS}
SELECT course_code, academic_year, [2, 2, 2, 3, 3, 3, 3, 3, 1, 1, 1, 1][month(exam_date)] AS term,
       count(*) AS exam_count,
       {", ".join(f"count(*) FILTER (grade_letter = '{letter}') AS count_{letter.lower()}" for letter in "ABCDF")}
FROM exams GROUP BY ALL
"""

COURSE_GRADE_PERCENTILES = f"""
WITH {EXAMS}
SELECT course_code, exam_type, count(*) AS exam_count, min(grade) AS min_grade,
       quantile_cont(grade, 0.25) AS lower_quartile,
       median(grade) AS median_grade, quantile_cont(grade, 0.75) AS upper_quartile, max(grade) AS max_grade
FROM exams GROUP BY ALL
"""

STANDARDISED_GRADES = f"""
WITH {EXAMS}
SELECT grade_id, course_sk, academic_year, grade AS grade_value, count(*) OVER peers AS peer_count,
       100 * (rank() OVER (peers ORDER BY grade) - 1 + count(*) OVER equals / 2) / count(*) OVER peers
           AS percentile_rank,
       CASE WHEN min(grade) OVER peers < max(grade) OVER peers
            THEN 50 + 10 * (grade - avg(grade) OVER peers) / stddev_samp(grade) OVER peers END AS t_score
FROM exams
WINDOW peers AS (PARTITION BY course_sk, academic_year), equals AS (PARTITION BY course_sk, academic_year, grade)
"""

UNUSUAL_SITTINGS = """
WITH firsts AS (
    SELECT *, (school_sk, exam_date_sk, exam_type) AS sitting, CAST(grade_value AS DOUBLE) AS grade
    FROM fact_grades WHERE attempt_number = 1
),
sittings AS (
    SELECT school_sk, course_sk, exam_date_sk, exam_type, count(*) AS exam_count, avg(grade) AS sitting_avg, sitting
    FROM firsts GROUP BY ALL HAVING exam_count >= 3
),
compared AS (
    SELECT s.*, avg(grade) AS others_avg, stddev_samp(grade) AS spread
    FROM sittings s JOIN firsts o ON o.course_sk = s.course_sk AND o.sitting <> s.sitting
    GROUP BY ALL HAVING min(grade) < max(grade)
)
SELECT * EXCLUDE (sitting, spread), (sitting_avg - others_avg) * sqrt(exam_count) / spread AS z_score
FROM compared WHERE abs(z_score) > 3 + 1e-12
"""

COURSE_PAIR_CORRELATION = f"""
WITH {EXAMS},
marks AS (
    SELECT student_code, course_code, CAST(sum(grade_value) * 10 AS BIGINT) / (10 * count(*)) AS mark
    FROM exams GROUP BY ALL
)
SELECT a.course_code AS course_a, b.course_code AS course_b, count(*) AS student_count, avg(a.mark) AS avg_a,
       avg(b.mark) AS avg_b,
       CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark) THEN corr(a.mark, b.mark) END AS correlation
FROM marks a JOIN marks b ON a.student_code = b.student_code AND a.course_code < b.course_code
GROUP BY ALL HAVING student_count >= 10
"""

STUDENT_TRANSCRIPTS = f"""
WITH {EXAMS},
marks AS (
    SELECT student_code, academic_year, course_sk, greatest(credit_hours, 0) AS hours,
           count(*) AS sat, avg(grade) AS mark,
           sum(grade_value) >= 10 * count(*) AS passed
    FROM exams GROUP BY ALL
)
SELECT student_code, academic_year, CAST(sum(sat) AS BIGINT) AS exam_count, count(*) AS course_count,
       CAST(sum(hours) AS BIGINT) AS credits_taken, CAST(sum(if(passed, hours, 0)) AS BIGINT) AS credits_earned,
       sum(mark * hours) / nullif(sum(hours), 0) AS weighted_grade
FROM marks GROUP BY ALL
"""

RETAKE_OUTCOMES = f"""
WITH {EXAMS}
SELECT r.grade_id, r.student_code, r.attempt_number, r.grade AS grade_value, p.grade_id AS previous_grade_id,
       p.grade AS previous_grade, CAST(r.exam_date - p.exam_date AS INT) AS days_between,
       CAST(r.grade_value - p.grade_value AS DOUBLE) AS gain, r.is_passing > p.is_passing AS recovered
FROM exams r LEFT JOIN exams p
  ON p.student_code = r.student_code AND p.course_sk = r.course_sk AND p.exam_type = r.exam_type
 AND p.attempt_number = r.attempt_number - 1 AND p.exam_date <= r.exam_date
WHERE r.attempt_number > 1
QUALIFY row_number() OVER (PARTITION BY r.grade_id ORDER BY p.exam_date DESC, p.grade_id DESC) = 1
"""

FAILING_STREAKS = f"""
WITH {EXAMS},
ordered AS (
    SELECT *, count(*) FILTER (is_passing) OVER career AS passes_so_far, lead(grade_id) OVER career IS NULL AS is_last
    FROM exams WINDOW career AS (PARTITION BY student_code ORDER BY exam_date, grade_id)
)
SELECT student_code, first(grade_id ORDER BY exam_date, grade_id) AS first_grade_id, min(exam_date) AS first_date,
       max(exam_date) AS last_date, count(*) AS exam_count, count(DISTINCT course_sk) AS course_count,
       bool_or(is_last) AS is_ongoing
FROM ordered WHERE NOT is_passing GROUP BY student_code, passes_so_far HAVING exam_count >= 3
"""

COHORT_PROGRESS = f"""
WITH {EXAMS},
entries AS (SELECT student_code, {academic_year_label(academic_start_year("min(valid_from)"))} AS cohort FROM dim_student GROUP BY 1),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM entries)
SELECT cohort, academic_year, cohort_size, count(DISTINCT student_code) AS active_students,
       {ratio("100 * active_students", "cohort_size", 1)} AS active_pct, count(*) AS exam_count, {mean()} AS avg_grade
FROM exams JOIN cohorts USING (student_code) GROUP BY 1, 2, 3
"""

PROFILE_CHANGE_EFFECT = f"""
WITH versions AS (
    SELECT s.*, count(grade_id) AS exams, {mean()} AS avg_grade
    FROM dim_student s LEFT JOIN fact_grades f ON f.student_sk = s.student_sk WHERE valid_from < valid_to GROUP BY ALL
)
SELECT b.student_code, b.valid_from AS change_date, a.city <> b.city AS moved,
       CAST(b.study_hours_per_week AS INT) - a.study_hours_per_week AS hours_change, a.exams AS exams_before,
       b.exams AS exams_after, a.avg_grade AS avg_before, b.avg_grade AS avg_after
FROM versions a JOIN versions b ON a.student_code = b.student_code AND a.valid_to = b.valid_from
WHERE moved OR hours_change <> 0
"""

EXAM_CALENDAR = f"""
WITH {EXAMS},
days AS (
    SELECT CAST(unnest(generate_series(make_date(coalesce(min(year(exam_date)), 2024), 1, 1),
                                       make_date(coalesce(max(year(exam_date)), 2026), 12, 31),
                                       INTERVAL 1 DAY)) AS DATE) AS d
    FROM exams
)
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_sk, d AS full_date, CAST(year(d) AS SMALLINT) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month, monthname(d) AS month_name,
       CAST(day(d) AS SMALLINT) AS day_of_month, CAST(isodow(d) AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
       CAST(strftime(d, '%W') AS SMALLINT) AS week_of_year, isodow(d) > 5 AS is_weekend,
       {academic_year_label(academic_start_year("d"))} AS academic_year, count(grade_id) AS exam_count, {mean()} AS avg_grade,
       if(exam_count > 0, {PASS_RATE}, NULL) AS pass_rate_pct
FROM days LEFT JOIN exams ON exam_date = d GROUP BY d
"""

SCHOOL_VALUE_ADDED = f"""
WITH {EXAMS}, {MAIN_SCHOOLS},
marks AS (
    SELECT student_code, first_year, CAST(sum(grade_value) * 10 AS BIGINT) / (count(*) * 10) AS mark
    FROM exams GROUP BY ALL
),
gains AS (
    SELECT m.student_code, m.first_year,
           m.mark - if(min(p.mark) OVER year = max(p.mark) OVER year, avg(m.mark) OVER year,
                       regr_intercept(m.mark, p.mark) OVER year + regr_slope(m.mark, p.mark) OVER year * p.mark) AS gain
    FROM marks m JOIN marks p ON p.student_code = m.student_code AND p.first_year = m.first_year - 1
    WINDOW year AS (PARTITION BY m.first_year)
)
SELECT school_code, {academic_year_label("first_year")} AS academic_year, count(*) AS student_count, avg(gain) AS value_added,
       stddev_samp(gain) / sqrt(count(*)) AS std_error
FROM gains JOIN main_schools USING (student_code, first_year) GROUP BY ALL
"""
