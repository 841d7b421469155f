"""Base classes for streaming jobs, covering inputs, sinks and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storytide.operators.relational import union_all
from storytide.schemas import TableSpec
from storytide.sources import files
from storytide.sources.inbox import Inbox
from storytide.sources.warehouse import Warehouse

POLL_INTERVAL = timedelta(minutes=30)

# Sub-batch IDs for Spark micro-batch n start at n * BATCH_ID_STRIDE.
BATCH_ID_STRIDE = 10**6


class StreamJob(ABC):
    """A streaming job that reads an inbox and writes its tables and checkpoint to a warehouse."""

    name: ClassVar[str]

    # Maps each input table to the column that defines the order in which its rows are produced.
    # A replay copies every column in these specs, so include only those the job needs.
    inputs: ClassVar[dict[TableSpec, str]]

    # Optional grouping column: rows with the same value must arrive in the same delivery.
    delivered_whole: ClassVar[str | None] = None

    def __init__(self, inbox: Inbox, warehouse: Warehouse) -> None:
        self.inbox = inbox
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure `writer` to write to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, every: timedelta | None = POLL_INTERVAL) -> StreamingQuery:
        """Start from the checkpoint. If `every` is None, process the available input and stop."""
        checkpoint_dir = f"{self.warehouse.root}/progress/{self.name}"
        writer = self.sink(self.stream().writeStream).option(
            "checkpointLocation", checkpoint_dir
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{every.total_seconds():f} seconds"
        ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(every=None).awaitTermination()

    def close(self) -> None:
        """Flush buffered rows still waiting for more input. Call after the final `catch_up`."""


class AppendingJob(StreamJob):
    """A job with append-only output, written exactly once by Spark's file sink."""

    output: ClassVar[TableSpec]

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option(
            "path", self.warehouse.table(self.output).path
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.output).read()


class MergingJob(StreamJob):
    """A job that merges incoming rows into existing tables in batches of bounded size.

    Spark's micro-batch limits are file-based and would split a delivery. Instead, each micro-batch
    takes all new input and is applied in sub-batches defined by the inbox. Spark retries a
    micro-batch if the job stopped before committing it, so `apply` must be idempotent, even after
    a partial write.
    """

    def stream(self) -> DataFrame:
        return union_all(self.inbox.announcements(spec) for spec in self.inputs)

    def _tagged(self, spec: TableSpec, paths: dict[str, list[str]]) -> DataFrame:
        rows = self.inbox.read_files(spec, paths.get(spec.name, []))
        return rows.withColumn("_input", F.lit(spec.name))

    @staticmethod
    def rows_of(spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Select one input table's rows from a micro-batch."""
        return batch.filter(F.col("_input") == spec.name).select(*spec.columns)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._apply_in_portions)

    def _apply_in_portions(self, notifications: DataFrame, micro_batch_id: int) -> None:
        sub_batches = list(self.inbox.portions(notifications))
        for batch_id, paths in enumerate(sub_batches, micro_batch_id * BATCH_ID_STRIDE):
            commit_marker = (
                f"{self.warehouse.root}/progress/{self.name}-portions/{batch_id}"
            )
            if files.exists(self.spark, commit_marker):
                continue
            self.apply(
                union_all(self._tagged(spec, paths) for spec in self.inputs), batch_id
            )
            # The last sub-batch needs no marker because Spark's own commit covers it.
            if paths is not sub_batches[-1]:
                files.make_folder(self.spark, commit_marker)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch into the job's tables. Use `rows_of` to select each input's rows."""
