"""Read job inputs from a data directory: one `<table>.parquet` per table, or a warehouse with those tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.loading.lookups import Dimensions
from markbook.schemas import Feed
from markbook.sources.calendar import calendar
from markbook.sources.csv_files import parse_csv_fields
from markbook.sources.feeds import Delivery
from markbook.sources.tables import read_table
from markbook.warehouse.store import Warehouse


def read_input_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read tables with their declared schemas, in the given order. Warehouse tables come from a single commit."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return [
        snapshot.table(name) if name in snapshot else read_table(spark, data_dir, name)
        for name in table_names
    ]


def read_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_input_tables(spark, data_dir, table_name)[0]


def read_input_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the four dimensions, using the default calendar unless the directory is a warehouse with `dim_date`."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    dim_date = snapshot.table("dim_date") if "dim_date" in snapshot else calendar(spark)
    return Dimensions(
        dim_date,
        *read_input_tables(spark, data_dir, "dim_school", "dim_course", "dim_student"),
    )


def read_feed_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> Delivery:
    """Read a feed's delivery from its input table, where lines are already split into fields."""
    return Delivery(read_table(spark, data_dir, feed.table))


def read_csv_delivery(
    spark: SparkSession, data_dir: str, feed: Feed, numbered: bool = False
) -> Delivery:
    """Parse a feed's delivery from the raw CSV text in the `csv_lines` table."""
    return parse_csv_fields(
        read_table(spark, data_dir, "csv_lines").filter(F.col("feed") == feed.label),
        feed,
        numbered,
    )
