"""Helpers for streaming Parquet files and replaying a stored table as a file stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from markbook.operators.slices import compute_slice_boundaries, in_slice
from markbook.schemas import to_ddl
from markbook.scratch import new_scratch_path
from markbook.session import run_concurrently
from markbook.sources.files import Folder
from markbook.sources.tables import TABLE_SCHEMAS
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Warehouse

REPLAY_BATCHES = 3


def read_parquet_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream Parquet files under `input_dir` using the declared schema of `table`.

    Loaders accept or reject whole files, so all lines of a source file must arrive together.
    """
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


class Backlog:
    """All rows of a stored table, unmodified, split into replay batches ordered by the integer `order_col`.

    Rows with the same `order_col` value belong to the same batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: str,
        order_col: Column,
        num_batches: int = REPLAY_BATCHES,
    ) -> None:
        spark = rows.sparkSession
        boundaries = compute_slice_boundaries(rows, order_col, num_batches)
        self._inbox = Folder(spark, new_scratch_path(spark, "inbox"))
        self._batches = [
            rows.filter(in_slice(order_col, boundaries, index))
            for index in range(len(boundaries) + 1)
        ]
        self.stream = read_parquet_stream(spark, self._inbox.make(), table)

    def __len__(self) -> int:
        return len(self._batches)

    def release(self, batch_index: int) -> None:
        """Write a batch to the stream's input folder. Does nothing if `batch_index` is past the last batch."""
        if batch_index < len(self):
            self._batches[batch_index].write.parquet(
                self._inbox.path(f"batch-{batch_index}")
            )


def replay(
    start_query: Callable[..., StreamingQuery], warehouse: Warehouse, *backlogs: Backlog
) -> None:
    """Replay backlogs through a streaming job. `start_query` takes a sink and one stream per backlog.

    The job stops after each batch and restarts from its checkpoint for the next.
    """
    for batch_index in range(max(map(len, backlogs))):
        run_concurrently(
            warehouse.spark,
            [partial(backlog.release, batch_index) for backlog in backlogs],
        )
        start_query(
            WarehouseSink(warehouse), *(backlog.stream for backlog in backlogs)
        ).awaitTermination()
