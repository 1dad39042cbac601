"""The standard reports as named SQL views over a warehouse's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from markbook.analytics.standard_reports import VIEWS
from markbook.schemas import STAR_SCHEMA
from markbook.warehouse.catalog import Catalog


def publish_views(catalog: Catalog, *views: str) -> None:
    """Create or replace the given views, or all seven. They reference tables by name, so they reflect new loads."""
    tables = {table: catalog.name_of(table) for table in STAR_SCHEMA}
    for view in views or VIEWS:
        catalog.spark.sql(
            f"CREATE OR REPLACE VIEW {_view_name(catalog, view)} AS {VIEWS[view].format(**tables)}"
        )


def query_view(catalog: Catalog, view: str, limit: int | None = None) -> DataFrame:
    """Query a published view in its own sort order, optionally returning only the first `limit` rows."""
    row_limit = "ALL" if limit is None else int(limit)
    return catalog.spark.sql(
        f"SELECT * FROM {_view_name(catalog, view)} LIMIT {row_limit}"
    )


def _view_name(catalog: Catalog, view: str) -> str:
    if view not in VIEWS:
        raise LookupError(f"There is no report {view}; choose from {list(VIEWS)}")
    return catalog.name_of(view)
