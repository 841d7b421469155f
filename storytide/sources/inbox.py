"""Landing directories where producers write input for the streaming jobs."""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from storytide.operators.skew import get_rows_per_task
from storytide.schemas import TableSpec
from storytide.session import create_local_dataframe
from storytide.sources import files
from storytide.sources.tables import conform_to_schema


@dataclass(frozen=True)
class Inbox:
    """A source of Parquet files that land at any depth under `<folder>/<table name>`.

    The files in one directory form a delivery, and deliveries are ordered by directory name.
    A backlog is processed in chunks of whole deliveries, each at most `portion_bytes` unless a
    single delivery is larger. Do not change that limit while a batch is partially processed.
    """

    spark: SparkSession
    folder: str
    portion_bytes: int = 2**34

    def _arrivals(self, spec: TableSpec) -> str:
        path = f"{self.folder}/{spec.name}"
        files.make_folder(self.spark, path)
        return path

    def _new_staging_folder(self) -> str:
        return f"{self.folder}/staging/{uuid.uuid4().hex}"

    def _writer(self, spec: TableSpec, df: DataFrame) -> DataFrameWriter:
        """Return a writer that keeps files small, as a row group cannot be split across tasks."""
        return conform_to_schema(df, spec).write.option(
            "maxRecordsPerFile", get_rows_per_task(self.spark)
        )

    def deliver(self, spec: TableSpec, df: DataFrame) -> None:
        """Publish `df` as one delivery, atomically if directory renames are atomic."""
        staging_dir = self._new_staging_folder()
        self._writer(spec, df).parquet(staging_dir)
        self._release(spec, staging_dir)

    def prepare(self, spec: TableSpec, df: DataFrame) -> Callable[[int], None]:
        """Stage multiple deliveries in one pass, partitioned by the integer `delivery` column.

        Staged data is not visible to readers. The returned function publishes one delivery by id.
        """
        staging_dir = self._new_staging_folder()
        self._writer(spec.extended("delivery int"), df).partitionBy("delivery").parquet(
            staging_dir
        )
        return lambda delivery_id: self._release(
            spec, f"{staging_dir}/delivery={delivery_id}"
        )

    def _release(self, spec: TableSpec, staging_dir: str) -> None:
        if files.exists(self.spark, staging_dir):
            target_dir = f"{self._arrivals(spec)}/delivery-{time.time_ns():020d}-{uuid.uuid4().hex}"
            files.rename(self.spark, staging_dir, target_dir)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream the table. Each micro-batch reads all new files, so deliveries are not split."""
        reader = self.spark.readStream.schema(spec.ddl).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._arrivals(spec))

    def announcements(self, spec: TableSpec) -> DataFrame:
        """Stream each row's table name and file metadata without reading any data columns."""
        table_col = F.lit(spec.name).alias("table")
        return self.stream(spec).select(
            table_col, "_metadata.file_path", "_metadata.file_size"
        )

    def portions(self, file_metadata_df: DataFrame) -> Iterator[dict[str, list[str]]]:
        """Split an `announcements` batch into one or more chunks of file paths by table name."""
        deliveries = defaultdict(list)
        for file in file_metadata_df.distinct().collect():
            delivery_dir = file.file_path.rpartition("/")[0]
            deliveries[delivery_dir.rpartition("/")[2], delivery_dir].append(file)
        chunk, chunk_bytes = defaultdict(list), 0
        for _, delivery_files in sorted(deliveries.items()):
            delivery_bytes = sum(file.file_size for file in delivery_files)
            if chunk and chunk_bytes + delivery_bytes > self.portion_bytes:
                yield chunk
                chunk, chunk_bytes = defaultdict(list), 0
            chunk_bytes += delivery_bytes
            for file in delivery_files:
                chunk[file.table].append(unquote(file.file_path))
        yield chunk

    def read_files(self, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
        """Read the given files of a table, or return an empty DataFrame if there are none."""
        if not paths:
            return create_local_dataframe(self.spark, [], spec.ddl)
        return self.spark.read.schema(spec.ddl).parquet(*paths)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows delivered to the table so far."""
        reader = self.spark.read.schema(spec.ddl).option("recursiveFileLookup", "true")
        return reader.parquet(self._arrivals(spec))
