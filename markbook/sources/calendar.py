"""Generated date and term dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.dates import (
    FIRST_ACADEMIC_MONTH,
    LAST_WINTER_TERM_MONTH,
    academic_year,
    date_key,
    is_weekend,
    iso_weekday,
    monday_week,
    academic_start_year,
    term,
    term_key,
)
from markbook.schemas import DIM_DATE

# English names are hardcoded because `date_format` uses the session time zone, in which a date may not exist.
MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years."""

    first: int = 2024
    last: int = 2026

    @property
    def first_day(self) -> date:
        """January 1 of the first year."""
        return date(self.first, 1, 1)

    @property
    def day_count(self) -> int:
        """The number of days in the range, or 0 if the range is reversed."""
        return max((date(self.last, 12, 31) - self.first_day).days + 1, 0)


DEFAULT_YEARS = YearRange()


def calendar(spark: SparkSession, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Build `dim_date` with one row per day in `years`."""
    full_date = F.col("full_date")
    attributes = {
        "date_sk": date_key(full_date),
        "full_date": full_date,
        "year": F.year(full_date),
        "quarter": F.quarter(full_date),
        "month": F.month(full_date),
        "month_name": _nth_word(MONTH_NAMES, F.month(full_date)),
        "day_of_month": F.dayofmonth(full_date),
        "day_of_week": iso_weekday(full_date),
        "day_name": _nth_word(DAY_NAMES, iso_weekday(full_date)),
        "week_of_year": monday_week(full_date),
        "is_weekend": is_weekend(full_date),
        "academic_year": academic_year(academic_start_year(date_key(full_date))),
    }
    return (
        spark.range(0, years.day_count, numPartitions=1)
        .select(
            F.date_add(F.lit(years.first_day), F.col("id").cast("int")).alias(
                "full_date"
            )
        )
        .select(
            *(
                attributes[name].cast(dtype).alias(name)
                for name, dtype in DIM_DATE.items()
            )
        )
    )


def build_dim_term(dates_df: DataFrame) -> DataFrame:
    """Build `dim_term` with one row per term that contains a `date_sk` from `dates_df`."""
    # Months from the start of the academic year to the start of each term and to the end of the year.
    month_offsets = F.lit(
        [
            0,
            13 - FIRST_ACADEMIC_MONTH,
            13 - FIRST_ACADEMIC_MONTH + LAST_WINTER_TERM_MONTH,
            12,
        ]
    )
    year_start = F.make_date("first_year", F.lit(FIRST_ACADEMIC_MONTH), F.lit(1))
    terms_df = dates_df.select(
        term_key("date_sk"), academic_start_year("date_sk"), term("date_sk")
    ).distinct()
    return terms_df.toDF("term_sk", "first_year", "term").select(
        "term_sk",
        academic_year(F.col("first_year")).alias("academic_year"),
        "term",
        F.add_months(year_start, month_offsets[F.col("term") - 1]).alias("start_date"),
        F.date_sub(F.add_months(year_start, month_offsets[F.col("term")]), 1).alias(
            "end_date"
        ),
    )


def _nth_word(words: str, position: Column) -> Column:
    return F.element_at(F.split(F.lit(words), " "), position)
