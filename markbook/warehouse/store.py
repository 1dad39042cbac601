"""Warehouse tables stored as plain Parquet, with atomic commits.

Spark writes every change to a new folder. A small manifest then records each table's folders,
together with the progress of the job that wrote them. As a result, partial writes are never visible,
a table can be rebuilt from itself, and data and progress stay consistent after a crash.

Files are immutable. Row-level changes are copy-on-write and rewrite only the affected files.
"""

from __future__ import annotations

import copy
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators.keys import apply_changes
from markbook.operators.sorting import split_into_sorted_ranges
from markbook.schemas import STAR_SCHEMA, Columns, to_ddl
from markbook.scratch import temporary_scratch, write_with_metrics
from markbook.session import run_concurrently
from markbook.sources.files import (
    Folder,
    strip_scheme_and_host,
    escape_glob,
    file_sizes,
)
from markbook.sources.tables import empty_table
from markbook.warehouse.catalog import Catalog
from markbook.warehouse.manifest import Manifest, StoredTable

COMPACTED_FILE_BYTES = 128 << 20

Transform = Callable[[DataFrame], DataFrame]


class Snapshot:
    """The tables and progress markers of one warehouse version, isolated from later commits."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest.tables

    @property
    def marks(self) -> dict[str, Any]:
        """Progress markers of loads and streams, as JSON values."""
        return self.manifest.marks

    def folders(self, name: str) -> list[str]:
        """Return the locations of a table's Parquet data."""
        return list(self._stored(name).folders)

    def files(self, name: str) -> dict[str, int]:
        """Return the size of each of a table's data files, keyed by path without scheme or host."""
        return file_sizes(
            self.spark, [escape_glob(folder) for folder in self.folders(name)]
        )

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.read_folders(name, self.folders(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, in the order given."""
        return [self.table(name) for name in names]

    def appended_since(self, previous: Snapshot, name: str) -> DataFrame:
        """Read the rows appended to a table since a previous snapshot, without scanning older data."""
        previous_folders = previous.folders(name) if name in previous else []
        folders = self.folders(name)
        if folders[: len(previous_folders)] != previous_folders:
            raise ValueError(
                f"{name} was rewritten after version {previous.manifest.version}"
            )
        return self.read_folders(name, folders[len(previous_folders) :])

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders or files using the table's schema."""
        columns = self._stored(name).columns
        if not folders:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *map(escape_glob, folders)
        )

    def _stored(self, name: str) -> StoredTable:
        if name not in self:
            raise LookupError(
                f"The warehouse has no table {name}; it has {sorted(self.manifest.tables)}"
            )
        return self.manifest.tables[name]


class Update(Snapshot):
    """A transaction whose changes commit atomically. Reads through it see its uncommitted writes.

    `now` is the timestamp shared by all rows of the update. Multiple threads may append concurrently
    or modify different tables.
    """

    def __init__(
        self, spark: SparkSession, manifest: Manifest, root: Folder, now: datetime
    ) -> None:
        super().__init__(spark, manifest)
        self._root = root
        self.now = now

    def create(self, name: str, columns: Columns, staging: bool = False) -> None:
        """Create a table if it does not exist. Staging tables gain any missing columns, null in existing rows."""
        metadata = self.manifest.tables.setdefault(
            name, StoredTable(dict(columns), staging=staging)
        )
        if staging:
            metadata.columns = {**columns, **metadata.columns}

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a table and return the number written."""
        return self.append_and_measure(name, rows)["row_count"]

    def append_and_measure(
        self, name: str, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Append rows to a table and return `row_count` and the aggregate `metrics` of the written rows."""
        metadata = self._stored(name)
        folder = self._root.path(self._root.claim(f"tables/{name}/"))
        write_metrics = write_with_metrics(
            rows, folder, metadata.columns, row_count=F.count("*"), **metrics
        )
        if write_metrics["row_count"]:
            metadata.folders.append(folder)
        return write_metrics

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite a table with `rows`, which may read from it. Returns metrics like `append_and_measure`."""
        self.truncate(name)
        return self.append_and_measure(name, rows, **metrics)

    def patch(self, name: str, changes_df: DataFrame, key: str) -> None:
        """Update rows matching on `key` with the columns of `changes_df`. Writes nothing if no rows match."""
        affected_paths = self._take_out(
            name,
            self._files_holding(name, lambda df: df.join(changes_df, key, "left_semi")),
        )
        if affected_paths:
            self.append(
                name,
                apply_changes(self.read_folders(name, affected_paths), changes_df, key),
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        partitioner: Transform = lambda df: df,
    ) -> None:
        """Insert `rows`, replacing existing rows with the same key. `rows` is evaluated more than once.

        `partitioner` partitions the output, which determines which rows are later rewritten together.
        """
        keys_df = rows.select(key)
        affected_paths = self._take_out(
            name,
            self._files_holding(name, lambda df: df.join(keys_df, key, "left_semi")),
        )
        unchanged_df = self.read_folders(name, affected_paths).join(
            keys_df, key, "left_anti"
        )
        self.append(
            name, partitioner(unchanged_df.union(rows.select(*unchanged_df.columns)))
        )

    def drop_rows(self, name: str, condition: Column) -> None:
        """Delete the rows matching `condition`, which must not evaluate to null."""
        if affected_paths := self._take_out(
            name, self._files_holding(name, lambda df: df.filter(condition))
        ):
            self.append(
                name, self.read_folders(name, affected_paths).filter(~condition)
            )

    def drop_keys(self, name: str, keys_df: DataFrame, key: str) -> None:
        """Delete the rows whose `key` appears in `keys_df`. Null keys never match."""
        if affected_paths := self._take_out(
            name,
            self._files_holding(name, lambda df: df.join(keys_df, key, "left_semi")),
        ):
            self.append(
                name,
                self.read_folders(name, affected_paths).join(keys_df, key, "left_anti"),
            )

    def add_column(self, name: str, column: str, data_type: str, value: Column) -> None:
        """Append a column to the schema and backfill it from existing columns. Rewrites the whole table."""
        df = self.table(name).withColumn(column, value)
        self._stored(name).columns[column] = data_type
        self.replace(name, df)

    def compact(self, name: str, target_bytes: int = COMPACTED_FILE_BYTES) -> int:
        """Merge files under half of `target_bytes` if that reduces the file count. Returns the rewritten row count.

        Each new file holds a sorted range of the first column, so a load can skip facts outside its id
        range and a correction touches only one file. No task has to hold a whole file's rows.
        """
        small_files = {
            file: size
            for file, size in self.files(name).items()
            if 2 * size < target_bytes
        }
        file_count = math.ceil(sum(small_files.values()) / target_bytes)
        if file_count >= len(small_files):
            return 0
        df = self.read_folders(name, self._take_out(name, set(small_files)))
        with temporary_scratch(self.spark):
            writes = [
                partial(self.append, name, range_df)
                for range_df in split_into_sorted_ranges(df, file_count)
            ]
            return sum(run_concurrently(self.spark, writes))

    def truncate(self, name: str) -> None:
        """Remove all rows from a table. Its surrogate keys restart at 1."""
        self._stored(name).folders = []

    def clone(self, name: str, paths: Sequence[str]) -> None:
        """Clone the Parquet files or folders at `paths` into a table, without ever modifying them.

        On the warehouse's own file system this is a shallow clone, so the source files must stay in place.
        """
        sources = [Folder(self.spark, path) for path in paths]
        if missing := [source.location for source in sources if not source.exists()]:
            raise FileNotFoundError(f"Cannot copy {name}: {missing[0]} does not exist")
        self._stored(name).folders = [source.location for source in sources]
        if any(
            urlsplit(source.location)[:2] != urlsplit(self._root.location)[:2]
            for source in sources
        ):
            self.replace(name, self.table(name))

    def _files_holding(self, name: str, row_filter: Transform) -> set[str]:
        """Return the files with matching rows. Collects no more paths than Spark lists to plan the scan."""
        if not self.folders(name):
            return set()
        matched_df = row_filter(
            self.table(name).withColumn("_file", F.col("_metadata.file_path"))
        )
        return {
            strip_scheme_and_host(unquote(uri))
            for (uri,) in matched_df.select("_file").distinct().collect()
        }

    def _take_out(self, name: str, files: set[str]) -> list[str]:
        """Remove `files` (paths without scheme or host) from the manifest and return their full locations.

        A cloned folder with subfolders is removed as a whole, because their names may encode partition values.
        """
        if not files:
            return []
        files_by_folder = defaultdict(list)
        for uri in sorted(self.table(name).inputFiles()):
            parent, _, file_name = strip_scheme_and_host(unquote(uri)).rpartition("/")
            files_by_folder[parent].append(file_name)
        to_remove = files | {
            str(ancestor)
            for file in files
            for ancestor in PurePosixPath(file).parent.parents
        }
        retained_paths, removed_paths = [], []
        for folder in self.folders(name):
            paths = [
                f"{folder}/{file_name}"
                for file_name in files_by_folder[strip_scheme_and_host(folder)]
            ] or [folder]
            remaining = [
                path for path in paths if strip_scheme_and_host(path) not in to_remove
            ]
            retained_paths += [folder] if remaining == paths else remaining
            removed_paths += [
                path for path in paths if strip_scheme_and_host(path) in to_remove
            ]
        self._stored(name).folders = retained_paths
        return removed_paths


class Warehouse:
    """A warehouse at a storage location. Every call reloads table state from storage.

    Any number of jobs may read, but only one should write at a time.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, Manifest.latest(self.root))

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().table(name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables from a single snapshot of the latest commit."""
        return self.snapshot().tables(*names)

    @property
    def namespace(self) -> str | None:
        """The warehouse's SQL catalog namespace, or None if it is not registered."""
        return Manifest.latest(self.root).namespace

    @contextmanager
    def update(self, now: datetime | None = None) -> Iterator[Update]:
        """Open a transaction that commits when the block exits, or is discarded if it raises."""
        before = Manifest.latest(self.root)
        after = copy.deepcopy(before)
        yield Update(self.spark, after, self.root, now or datetime.now(UTC))
        if after == before:
            return
        after.publish(self.root)
        if after.namespace:
            changed = {
                name: table
                for name, table in after.tables.items()
                if table != before.tables.get(name)
            }
            Catalog(self.spark, self.root, after.namespace).point_at(changed)

    def superseded_files(self, name: str = "*") -> list[str]:
        """List unreferenced data files in the warehouse's own folder for one table, or for all by default.

        Paths are relative to the warehouse root. Files from an in-progress update are also listed.
        """
        pattern = f"tables/{name}"
        if not self.root.last_match(pattern):
            return []
        snapshot = self.snapshot()
        all_files = file_sizes(
            self.spark, [f"{escape_glob(self.root.location)}/{pattern}"]
        )
        live_files = (
            snapshot.files(table)
            for table in snapshot.manifest.tables
            if name in ("*", table)
        )
        return sorted(
            file.removeprefix(f"{strip_scheme_and_host(self.root.location)}/")
            for file in set(all_files).difference(*live_files)
        )

    def retire(self, name: str = "*") -> list[str]:
        """Delete the superseded files written through this instance and return their paths.

        Files from earlier runs and clone sources are never deleted. Must not run during an update.
        Snapshots taken before the files were superseded become unreadable.
        """
        return [file for file in self.superseded_files(name) if self.root.remove(file)]

    def attach(self, namespace: str) -> Catalog:
        """Expose the current snapshot's tables as `<namespace>.<table>` in SQL, without committing."""
        tables = Manifest.latest(self.root).tables
        if not tables:
            raise LookupError(f"{self.root.location} holds no warehouse tables")
        catalog = Catalog(self.spark, self.root, namespace)
        catalog.point_at(tables)
        return catalog

    def register(self, namespace: str) -> Catalog:
        """Like `attach`, but also sync the catalog tables on every later commit."""
        catalog = self.attach(namespace)
        with self.update() as update:
            update.manifest.namespace = namespace
        return catalog

    def unregister(self) -> None:
        """Drop the warehouse's namespaces, catalog tables and views. Data files are preserved."""
        with self.update() as update:
            if update.manifest.namespace:
                Catalog(self.spark, self.root, update.manifest.namespace).drop()
                update.manifest.namespace = None

    def reset(self, namespace: str | None = None) -> None:
        """Drop all tables, views and progress markers, then create the five empty star schema tables.

        The warehouse is then registered as `namespace`, which defaults to its previous namespace, if any.
        """
        namespace = namespace or self.namespace
        if namespace:
            Catalog(self.spark, self.root, namespace).check_available()
        self.unregister()
        with self.update() as update:
            update.manifest.tables.clear()
            update.manifest.resets += 1
            update.marks.clear()
            for name, columns in STAR_SCHEMA.items():
                update.create(name, columns)
        if namespace:
            self.register(namespace)
