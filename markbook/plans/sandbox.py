"""Sandbox warehouses for jobs that write, so the input data directory stays read-only."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from markbook.loading.loaders import load_calendar
from markbook.schemas import STAR_SCHEMA
from markbook.scratch import new_scratch_path
from markbook.sources.tables import TABLE_SCHEMAS, table_path
from markbook.warehouse.catalog import Catalog
from markbook.warehouse.manifest import StoredTable
from markbook.warehouse.store import Warehouse

# All star schema tables except dim_date, which is optional in a data directory.
STORED_TABLES = ("dim_school", "dim_course", "dim_student", "fact_grades")


def clone_tables(
    spark: SparkSession, data_dir: str, *tables: str, location: str | None = None
) -> Warehouse:
    """Clone the given tables into a new warehouse, by default under the shared checkpoint directory."""
    source_tables = Warehouse(spark, data_dir).snapshot().manifest.tables
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
    with warehouse.update() as update:
        if update.manifest.version:
            raise FileExistsError(f"{location} already holds a warehouse")
        for name in tables:
            source = source_tables.get(name) or StoredTable(
                TABLE_SCHEMAS[name], [table_path(data_dir, name)]
            )
            update.create(name, source.columns)
            update.clone(name, source.folders)
    return warehouse


def clone_star_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> Warehouse:
    """Clone the star schema into a new warehouse, generating the default date dimension if it is missing."""
    source_snapshot = Warehouse(spark, data_dir).snapshot()
    if "dim_date" in source_snapshot:
        migration_tables = [
            name for name in ("dim_term", "schema_history") if name in source_snapshot
        ]
        return clone_tables(
            spark, data_dir, *STAR_SCHEMA, *migration_tables, location=location
        )
    warehouse = clone_tables(spark, data_dir, *STORED_TABLES, location=location)
    with warehouse.update() as update:
        load_calendar(update)
    return warehouse


@contextmanager
def registered(warehouse: Warehouse) -> Iterator[Catalog]:
    """Temporarily register the warehouse under a unique SQL namespace. DataFrames remain valid after exit."""
    catalog = warehouse.register(f"warehouse_{uuid.uuid4().hex}")
    try:
        yield catalog
    finally:
        warehouse.unregister()
