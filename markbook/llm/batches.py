"""Run a Python kernel over a column in Arrow chunks bounded by byte size rather than row count."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def split_batches(
    batches: Iterable[Batch], limit: int = CHUNK_BYTES
) -> Iterator[Batch]:
    """Yield non-empty chunks of at most `limit` bytes, preserving row order. An oversized row gets its own chunk."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            midpoint = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], limit
            )
        elif len(batch):
            yield batch


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to `CHUNK_BYTES`, unless it is already configured.

    Spark's default suits narrow rows. A batch of texts is tens of megabytes, and a task holds three copies:
    as queued rows, as off-heap Arrow buffers, and in its Python worker. Batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers across tasks. The Arrow memory pool and the C allocator would each retain
    their peak allocation, so a worker's memory usage would grow as it runs different kinds of tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_kernel(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel as an Arrow UDF, creating it once per task and calling it on each chunk."""

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_kernel(), split_batches(batches, limit))
        release_memory()

    # Kernels are deterministic; asNondeterministic() stops the optimizer from re-evaluating the UDF for each reference.
    return F.arrow_udf(run_kernel, return_type).asNondeterministic()(column)
