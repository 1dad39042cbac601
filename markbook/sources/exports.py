"""File exports for downstream systems.

The `current` subfolder contains only the latest complete export. Each new version is written to a
staging path and then renamed to `current`. The previous version moves to `_archive`, which readers of
the folder ignore, so a mistyped path or a bad export causes no data loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markbook.schemas import Feed, to_ddl
from markbook.session import create_isolated_session
from markbook.sources.files import Folder, escape_glob

CURRENT = "current"

# Spark sizes tasks by compressed input bytes and, by default, sorts each task's rows before a partitioned
# write. When joins widen the output rows, use smaller tasks and concurrent writers that skip the sort.
_WIDE_EXPORT_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Spark's defaults would trim spaces and escape with backslashes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def new_edition(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path and publish it as the current export if the block succeeds."""
    folder = Folder(spark, location)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    yield folder.path(f"_drafts/{version}")
    if folder.exists(CURRENT):
        folder.rename(CURRENT, f"_archive/before-{version}")
    folder.rename(f"_drafts/{version}", CURRENT)


def current_export_path(spark: SparkSession, location: str) -> str:
    """Return the stable path of the latest complete export."""
    folder = Folder(spark, location)
    if not folder.exists(CURRENT):
        raise FileNotFoundError(f"{location} holds no complete export")
    return folder.path(CURRENT)


def wide_export_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session tuned for exports whose output rows are much wider than their input rows."""
    return create_isolated_session(spark, _WIDE_EXPORT_SETTINGS)


def export_table(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Export `df` as Parquet partitioned by `partition_by`, then read back and return the result."""
    spark = df.sparkSession
    with new_edition(spark, location) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_exported_table(spark, location, df.schema)


def read_exported_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the current export written by `export_table`."""
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(current_export_path(spark, location)))
        .select(*schema.names)
    )


def export_feed(df: DataFrame, location: str, feed: Feed) -> None:
    """Export typed rows as CSV files with headers, using the feed's columns."""
    with new_edition(df.sparkSession, location) as staging_path:
        df.select(*feed.fields).write.options(**_CSV_DIALECT, quoteAll=True).csv(
            staging_path
        )


def read_exported_feed(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Read the current export written by `export_feed`. Fails if a header does not match the schema."""
    reader = spark.read.schema(to_ddl(feed.fields)).options(
        **_CSV_DIALECT,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )
    # Feeds contain no nulls, so any null here is an empty string that the CSV reader converted.
    return reader.csv(escape_glob(current_export_path(spark, location))).fillna("")
