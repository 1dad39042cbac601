"""Tests for column expressions: format validation, the grading scale, rounding and the calendar."""

from __future__ import annotations

import csv
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from markbook.functions.csv_text import split_fields
from markbook.functions.dates import key_to_date, term
from markbook.functions.measures import rounded_ratio, sample_variance
from markbook.functions.parsing import is_valid
from markbook.schemas import DIM_DATE
from markbook.sources.calendar import YearRange, calendar
from markbook.sources.feeds import cast_grade_fields
from tests.support.odd_tables import MALFORMED_VALUES
from tests.support.rows import create_df, values

VALID_TEXTS = {
    "smallint": {"007": 7, " +5 ": 5, "-32768": -32768, "0" * 40 + "1": 1},
    "bigint": {"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)},
    "double": {
        "12": 12.0,
        " 1e1 ": 10.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
        "1e-999": 0.0,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    },
    "string": {"": "", " a ": " a "},
}


@pytest.mark.parametrize("kind", VALID_TEXTS)
def test_is_valid_accepts_only_strict_formats(spark, kind):
    input_df = create_df(
        spark,
        [(text,) for text in [*VALID_TEXTS[kind], *MALFORMED_VALUES[kind]]],
        text="string",
    )
    validated_df = input_df.withColumns(
        {"value": F.col("text").try_cast(kind), "ok": is_valid(F.col("text"), kind)}
    )
    assert dict(values(validated_df.filter("ok"), "text", "value")) == VALID_TEXTS[kind]
    assert values(validated_df.filter("NOT ok"), "text") == MALFORMED_VALUES[kind]


def parse_grades(spark, *raw_grades):
    return cast_grade_fields(
        create_df(spark, [(text,) for text in raw_grades], grade_value="string"),
        "grade_value",
    )


def test_letter_grade_changes_at_lower_bound_of_each_band(spark):
    grades_df = parse_grades(
        spark, "20", "16", "15.99", "14", "13.99", "12", "11.99", "10", "9.99", "0"
    )
    assert "".join(values(grades_df, "grade_letter")) == "AABBCCDDFF"


def test_letter_grade_and_pass_flag_use_unrounded_value(spark):
    assert values(
        parse_grades(spark, "9.96"), "grade_value", "grade_letter", "is_passing"
    ) == [(Decimal(10), "F", False)]


def test_grade_value_is_rounded_from_exact_decimal_input(spark):
    expected = {
        "12.35": "12.4",
        "12.34999999999999999999": "12.3",
        "-0.05": "-0.1",
        " 125e-2 ": "1.3",
        "1e-999999999": "0",
        "0e999999999": "0",
        "999.94": "999.9",
        "999.95": None,
        "1e300": None,
    }
    assert values(parse_grades(spark, *expected), "grade_value") == [
        text and Decimal(text) for text in expected.values()
    ]


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    ratios_df = create_df(
        spark,
        [(1, 8), (-1, 8), (1249999, 10000000), (-1, 1000), (1, 0)],
        top="bigint",
        bottom="bigint",
    )
    assert values(
        ratios_df.select(rounded_ratio(F.col("top"), F.col("bottom"), 2))
    ) == [0.13, -0.13, 0.12, 0, None]


def test_variance_stays_exact_for_trillions_of_exams(spark):
    count = 10**13
    groups = [
        (count, 123 * count, 123**2 * count),
        (count, 100 * count, (90**2 + 110**2) * count // 2),
        (1, 5, 25),
    ]
    totals_df = create_df(
        spark, groups, exam_count="bigint", tenths="bigint", squares="bigint"
    )
    assert values(totals_df.select(sample_variance())) == [0, pytest.approx(1), None]


def test_split_fields_matches_strict_csv_reader(spark):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a",', repeat=length)
    ]
    lines.append('"' + 'long, "" text' * 9_000 + '",end')
    fields_df = create_df(spark, [(line,) for line in lines], line="string").select(
        split_fields(F.col("line"))
    )
    assert values(fields_df) == [parse_strict(line) for line in lines]


def test_calendar_matches_standard_library_over_two_centuries(spark):
    def build_expected_row(day):
        academic_start_year = day.year - (day.month < 9)
        key, month_name, day_name, week = f"{day:%Y%m%d %B %A %W}".split()
        date_parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            month_name,
            day.day,
            day.isoweekday(),
            day_name,
        )
        return (
            int(key),
            day,
            *date_parts,
            int(week),
            day_name.startswith("S"),
            f"{academic_start_year}-{academic_start_year + 1}",
        )

    calendar_df = calendar(spark, YearRange(1900, 2100))
    assert calendar_df.dtypes == list(DIM_DATE.items())
    assert values(calendar_df) == [
        build_expected_row(date(1900, 1, 1) + timedelta(offset))
        for offset in range(73_414)
    ]
    assert calendar_df.filter(key_to_date("date_sk") != F.col("full_date")).isEmpty()


def test_calendar_is_empty_for_reversed_range(spark):
    assert calendar(spark, YearRange(2026, 2024)).isEmpty()


def test_terms_start_in_september_january_and_april(spark):
    months_df = create_df(
        spark, [(20250001 + 100 * month,) for month in range(1, 13)], key="int"
    )
    assert values(months_df.select(term("key"))) == [2, 2, 2, 3, 3, 3, 3, 3, 1, 1, 1, 1]
