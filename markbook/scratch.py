"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also has
accurate size statistics, so Spark broadcasts it only if it is actually small, and can otherwise
split skewed partitions when joining against it.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from markbook.schemas import Columns
from markbook.sources.files import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_temporary_root.get() or _shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate results to a temporary directory that is deleted on exit.

    DataFrames created inside the context must not be used after exit, unless they read only permanent tables.
    """
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as temp_dir:
        token = _temporary_root.set(temp_dir)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once."""
    return materialize_and_measure(rows, label)[0]


def materialize_and_measure(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the aggregate `metrics` observed during the write."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    metric_values = write_with_metrics(rows, path, None, **metrics)
    return spark.read.schema(rows.schema).parquet(escape_glob(path)), metric_values


def write_with_metrics(
    rows: DataFrame, path: str, schema: Columns | None, **metrics: Column
) -> dict[str, Any]:
    """Write Parquet to a new directory and compute the aggregate `metrics` in the same pass.

    If `schema` is given, only its columns are written, cast to its types. Metrics can use any input column.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    if schema:
        rows = rows.select(
            *(F.col(name).cast(data_type) for name, data_type in schema.items())
        )
    # Skip the _SUCCESS marker, since nothing reads the directory until this call returns.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return observation.get if metrics else {}


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = Path(_local_root().name).as_uri()
    return f"{root.rstrip('/')}/markbook"


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory, kept for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="markbook-", ignore_cleanup_errors=True)
