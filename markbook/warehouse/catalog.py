"""Register warehouse tables in the SQL catalog.

The tables are external, so dropping them or their namespace deletes no data. With a metastore,
they persist across sessions and dashboards can query them.

A table's location is a glob of its folders. Metastores limit its length, so a table with many folders
is registered as a view over several part tables in the staging namespace until it is compacted.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.schemas import to_ddl
from markbook.sources.files import Folder, escape_glob
from markbook.warehouse.manifest import StoredTable

# Half of the 4,000 characters that a metastore usually allows, which leaves room for URI escapes.
MAX_LOCATION_CHARS = 2_000


class Catalog:
    """Manages a warehouse's namespaces: `namespace` for output tables, `<namespace>_staging` for the rest."""

    def __init__(self, spark: SparkSession, root: Folder, namespace: str) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", namespace):
            raise ValueError(
                f"A namespace takes lower-case letters, digits and underscores, not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.staging_namespace = f"{namespace}_staging"
        self._root = root

    def name_of(self, table: str, staging: bool = False) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.staging_namespace if staging else self.namespace}.{table}"

    def check_available(self) -> list[str]:
        """Return which of the two namespaces exist, raising if one is not owned by this warehouse."""
        existing = [
            namespace
            for namespace in (self.namespace, self.staging_namespace)
            if self.spark.catalog.databaseExists(namespace)
        ]
        for namespace in existing:
            if self.spark.catalog.getDatabase(namespace).description != self._owner:
                raise ValueError(
                    f"The namespace {namespace} does not belong to {self._root.location}"
                )
        return existing

    def point_at(self, tables: Mapping[str, StoredTable]) -> None:
        """Create any missing namespaces and tables, and set each table's location to its folders."""
        for namespace in {self.namespace, self.staging_namespace}.difference(
            self.check_available()
        ):
            quoted_path = _quote_literal(self._root.path(f"namespaces/{namespace}"))
            self.spark.sql(
                f"CREATE NAMESPACE {namespace} COMMENT {_quote_literal(self._owner)} LOCATION {quoted_path}"
            )
        for table, metadata in tables.items():
            name = self.name_of(table, metadata.staging)
            locations = _chunked_globs(
                metadata.folders or [self._root.make(f"tables/{table}/empty")]
            )
            parts = {
                self._part_name(table, metadata, location): location
                for location in locations
                if locations[1:]
            }
            existing_parts = self._known_parts(table)
            for part in parts.keys() - existing_parts:
                self._direct_table(part, metadata, parts[part])
            if parts:
                if self._kind_of(name) == "TABLE":
                    self.spark.sql(f"DROP TABLE {name}")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {name} AS TABLE {' UNION ALL TABLE '.join(parts)}"
                )
            else:
                self._direct_table(name, metadata, locations[0])
            for part in existing_parts - parts.keys():
                self.spark.sql(f"DROP TABLE {part}")

    def drop(self) -> None:
        """Drop both namespaces. Raises if either contains a managed table, whose data would be deleted too."""
        namespaces = self.check_available()
        for namespace in namespaces:
            if managed_path := self._root.last_match(f"namespaces/{namespace}/*"):
                raise ValueError(
                    f"The namespace {namespace} holds other data: {self._root.path(managed_path)}"
                )
        for namespace in namespaces:
            self.spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    def describe(self, *tables: str) -> DataFrame:
        """Return `table_name`, `row_count` and `column_names` per catalog table, with nulls if it is missing."""

        def describe_table(table: str) -> DataFrame:
            if not self.spark.catalog.tableExists(self.name_of(table)):
                return self.spark.sql("SELECT ?, bigint(NULL), string(NULL)", [table])
            df = self.spark.table(self.name_of(table))
            return df.select(F.lit(table), F.count("*"), F.lit(",".join(df.columns)))

        return reduce(DataFrame.union, map(describe_table, tables)).toDF(
            "table_name", "row_count", "column_names"
        )

    @property
    def _owner(self) -> str:
        return f"markbook warehouse at {self._root.location}"

    def _direct_table(self, name: str, metadata: StoredTable, location: str) -> None:
        table_type = self._kind_of(name)
        columns = (
            self.spark.sql(f"SHOW COLUMNS IN {name}").collect()
            if table_type == "TABLE"
            else []
        )
        if [column.col_name for column in columns] == list(metadata.columns):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}"
            )
            return
        if table_type:
            self.spark.sql(f"DROP {table_type} {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(metadata.columns)}) USING parquet LOCATION {_quote_literal(location)}"
        )

    def _kind_of(self, name: str) -> str | None:
        """Return TABLE, VIEW or None. Raises for a managed table: it is not ours, and dropping it would delete data."""
        if not self.spark.catalog.tableExists(name):
            return None
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{name} holds other data than {self._root.location}")
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _part_name(self, table: str, metadata: StoredTable, location: str) -> str:
        """Name a part by hashing its schema and location. Parts are immutable, so replacing the view is atomic."""
        digest = hashlib.sha256(
            f"{to_ddl(metadata.columns)} {location}".encode()
        ).hexdigest()[:16]
        return self.name_of(f"{table}_part_{digest}", staging=True)

    def _known_parts(self, table: str) -> set[str]:
        parts = self.spark.sql(
            f"SHOW TABLES IN {self.staging_namespace} LIKE '{table}_part_*'"
        ).collect()
        return {self.name_of(part.tableName, staging=True) for part in parts}


def _chunked_globs(folders: list[str]) -> list[str]:
    """Group consecutive folders into length-limited globs. An append affects only the last glob."""
    chunks = [folders[:1]]
    for folder in folders[1:]:
        if len(_build_glob([*chunks[-1], folder])) > MAX_LOCATION_CHARS:
            chunks.append([])
        chunks[-1].append(folder)
    return [_build_glob(chunk) for chunk in chunks]


def _build_glob(folders: list[str]) -> str:
    """Build a single glob matching the given folders, which must be on the same file system."""
    if len(folders) == 1:
        return folders[0]
    parent = os.path.commonprefix(folders).rpartition("/")[0] + "/"
    return (
        escape_glob(parent)
        + "{"
        + ",".join(escape_glob(folder.removeprefix(parent)) for folder in folders)
        + "}"
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
