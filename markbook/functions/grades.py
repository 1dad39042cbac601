"""Column expressions for the 0 to 20 grading scale.

The letter grade and pass flag are derived from the raw grade, while the stored grade is rounded to
one decimal place. For example, 9.96 is stored as 10.0 but is still an F and does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.schemas import FACT_GRADES

# Scale bounds, pass mark and the minimum grade for each letter.
LOWEST_GRADE = 0
HIGHEST_GRADE = 20
PASS_MARK = 10
LETTER_THRESHOLDS = {"A": 16, "B": 14, "C": 12, "D": 10}
FAILING_LETTER = "F"

LETTERS = (*LETTER_THRESHOLDS, FAILING_LETTER)


def to_letter_grade(raw_grade: Column) -> Column:
    """Convert an unrounded grade to a letter grade."""
    return first_matching_label(
        {
            letter: raw_grade >= threshold
            for letter, threshold in LETTER_THRESHOLDS.items()
        },
        FAILING_LETTER,
    )


def passes(raw_grade: Column) -> Column:
    """Check whether an unrounded grade meets the pass mark."""
    return raw_grade >= PASS_MARK


def stored_grade(grade_text: Column, raw_grade: Column) -> Column:
    """Round the grade text to one decimal place, half away from zero; return null for magnitudes of 1000 or more.

    Rounding uses the text because values such as 12.35 have no exact double representation. The parsed
    `raw_grade` guards the decimal cast against extreme exponents such as 1e-999999999.
    """
    magnitude = F.abs(raw_grade)
    return (
        F.when(magnitude < 0.01, "0")
        .when(magnitude < 1000, grade_text)
        .try_cast(FACT_GRADES["grade_value"])
    )


def on_scale(grade: Column) -> Column:
    """Check whether a stored grade is within the scale bounds; return null for null input."""
    return grade.between(LOWEST_GRADE, HIGHEST_GRADE)
