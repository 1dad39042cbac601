"""Shared helpers for corpus operators: null text handling, row keys and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.scratch import materialize_and_measure
from markbook.sources.tables import table_path

MAX_BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def readable(text: Column | str) -> Column:
    """Apply `or_empty` and replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(or_empty(text))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes texts sharing an id and avoids skew from duplicate texts."""
    return F.xxhash64(id_col, text_col)


def materialize_lookup(
    df: DataFrame, label: str, entries: Column | None = None
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    A row containing an array counts as `entries` rows. Larger tables use a shuffle join, where adaptive
    query execution handles skewed keys.
    """
    size = F.count("*") if entries is None else F.zeroifnull(F.sum(entries))
    materialized, metrics = materialize_and_measure(df, label, size=size)
    return (
        F.broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_ROWS
        else materialized
    )
