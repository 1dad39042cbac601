"""An idempotent `foreachBatch` sink that writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from markbook.scratch import temporary_scratch
from markbook.warehouse.store import Update, Warehouse


@dataclass(frozen=True)
class WarehouseSink:
    """The target warehouse and trigger interval for streaming queries.

    With an `interval` such as "5 minutes", a query runs until it is stopped. Without one, it processes
    all available data and then terminates, which suits a scheduled job.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[Update, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` for each micro-batch, resuming from the checkpoint for `name`.

        Spark replays a batch if the query stopped after writing it but before checkpointing. The batch id
        is committed atomically with the batch's rows, so a replay is detected and writes nothing.
        """
        last_batch_key = f"stream {name}"

        def write_batch_once(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(
                self.warehouse.spark
            ), self.warehouse.update() as update:
                if batch_id > update.marks.get(last_batch_key, -1):
                    write_batch(update, batch)
                    update.marks[last_batch_key] = batch_id
                else:
                    # A replayed batch must still be evaluated so that Spark updates its state store.
                    batch.write.format("noop").mode("append").save()

        # A warehouse reset truncates the tables, so their streams must restart from a new checkpoint.
        checkpoint_path = self.warehouse.root.path(
            f"streams/{name}-{self.warehouse.snapshot().manifest.resets}"
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint_path
        )
        return writer.trigger(**trigger).foreachBatch(write_batch_once).start()
