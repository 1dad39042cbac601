"""CSV ingestion: read files as text, number the lines and parse fields using each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.functions.csv_text import split_fields, split_records
from markbook.operators.joins import splittable_join
from markbook.operators.numbering import number_rows, number_rows_per_key
from markbook.schemas import Feed
from markbook.scratch import materialize
from markbook.sources.feeds import Delivery

_SORT_KEY_PAD_WIDTH = 20


def read_csv_delivery(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> Delivery:
    """Read a feed from a CSV file, folder or glob. Each file must have a header."""
    return parse_csv_fields(read_lines(spark, path, multiline), feed)


def read_lines(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read text files and number their lines with `number_lines`.

    Large files are split across tasks. `multiline` allows line breaks inside quoted fields, but
    requires each file to fit in the memory of a single task.
    """
    return number_lines(
        add_file_metadata(spark.read.text(path, wholetext=multiline), multiline)
    )


def add_file_metadata(scan_df: DataFrame, multiline: bool) -> DataFrame:
    """Return each `line` of a batch or streaming text scan with its `file_name` and `split_start` offset."""
    text_df = scan_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    return (
        text_df.withColumn("line", F.explode(split_records(F.col("line"))))
        if multiline
        else text_df
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign file and line numbers, returning `file_id`, `file_name`, `line_id` and `line`.

    Expects the output of `add_file_metadata`, still in scan order. Files are numbered in natural sort
    order (`v2` before `v10`), and line numbers start at 1 in each file. The text is materialized once
    so that validation and loading see the same content.
    """
    # Scan ids are consecutive within a split, so one offset per split converts them to line numbers.
    staged_df = materialize(
        text_df.withColumn("scan_id", F.monotonically_increasing_id()), "csv-text"
    )
    return staged_df.join(
        materialize(_number_splits(staged_df), "csv-splits"),
        ["file_name", "split_start"],
    ).selectExpr("file_id", "file_name", "scan_id + shift AS line_id", "line")


def parse_csv_fields(
    text_df: DataFrame, feed: Feed, numbered: bool = False
) -> Delivery:
    """Parse data lines into the feed's fields, matching by name against each file's header.

    Empty lines are skipped, and the first non-empty line of a file is its header. A line is flagged
    `is_broken` and all its fields are null if it or its header has malformed quoting, or if their field
    counts differ. Fields missing from the header are also null. If `numbered` is set, a `row_no`
    column numbers the data lines within each file.
    """
    headers_df = materialize(_parse_headers(text_df, feed), "csv-headers")
    cells = F.col("cells")
    positions = F.col("positions")
    field_cols = [
        F.get(cells, positions[index]).alias(name)
        for index, name in enumerate(feed.fields)
    ]
    non_empty_df = text_df.filter("line != ''").select("line_id", "file_id", "line")
    if numbered:
        numbered_with_header_df = number_rows_per_key(
            non_empty_df, ["file_id"], ["line_id"], "row_no"
        )
        non_empty_df = numbered_with_header_df.withColumn("row_no", F.col("row_no") - 1)
    # Exploding a single-element array acts as an optimizer barrier. Without it, Spark would inline the
    # split into every pushed-down filter and evaluate it a dozen times per line.
    parsed_df = (
        splittable_join(non_empty_df, headers_df, ["file_id"])
        .filter("line_id > header_id")
        .withColumn("cells", split_fields(F.col("line")))
        .withColumn(
            "cells",
            F.explode(F.array(F.when(F.array_size(cells) == F.col("width"), cells))),
        )
        .select(
            *non_empty_df.drop("line").columns,
            cells.isNull().alias("is_broken"),
            *field_cols,
        )
    )
    return Delivery(parsed_df, headers_df.select("file_id", "file_name", "bad_header"))


def _number_splits(staged_df: DataFrame) -> DataFrame:
    """Return each input split's `file_id` and the offset (`shift`) from its scan ids to line numbers."""
    last_line_id = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits_df = materialize(
        staged_df.groupBy("file_name", "split_start")
        .agg(F.max("scan_id").alias("last_scan_id"), F.count("*").alias("lines"))
        .select(
            "file_name",
            "split_start",
            (last_line_id - F.col("last_scan_id")).alias("shift"),
        ),
        "csv-splits",
    )
    sort_keys = [_natural_sort_key(F.col("file_name")), "file_name"]
    return splits_df.join(
        number_rows(splits_df.select("file_name").distinct(), sort_keys, "file_id"),
        "file_name",
    )


def _natural_sort_key(name: Column) -> Column:
    """Build a natural sort key by zero-padding each digit sequence to the same width."""
    padded = F.regexp_replace(name, "([0-9]+)", "0" * _SORT_KEY_PAD_WIDTH + "$1")
    return F.regexp_replace(padded, f"0*([0-9]{{{_SORT_KEY_PAD_WIDTH},}})", "$1")


def _parse_headers(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's header line id, column count (`width`) and the `positions` of the feed's fields."""
    file_name = (
        F.first("file_name")
        if "file_name" in text_df.columns
        else F.lit(None).cast("string")
    )
    non_empty_line_id = F.when(F.col("line") != "", F.col("line_id"))
    column_count = F.array_size("names")

    def last_index_of(field: Column) -> Column:
        return (
            column_count - F.nullifzero(F.array_position(F.reverse("names"), field))
        ).cast("int")

    return (
        text_df.groupBy("file_id")
        .agg(
            file_name.alias("file_name"),
            F.min(non_empty_line_id).alias("header_id"),
            F.min_by("line", non_empty_line_id).alias("header"),
        )
        .withColumn("names", split_fields(F.col("header")))
        .withColumns(
            {
                "width": column_count,
                "positions": F.transform(F.lit(list(feed.fields)), last_index_of),
            }
        )
        .withColumn("bad_header", F.exists("positions", F.isnull))
        .drop("header", "names")
    )
