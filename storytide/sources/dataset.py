"""A read-only directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storytide import schemas
from storytide.schemas import TableSpec
from storytide.session import limit_task_input
from storytide.sources import files
from storytide.sources.landing import read_json_lines


@dataclass(frozen=True)
class Dataset:
    """Tables stored as `<folder>/<name>.parquet` or `<name>.jsonl`, each a file or a directory.

    Tables are read-only and are loaded with their declared schemas.
    """

    spark: SparkSession
    folder: str

    def _has(self, spec: TableSpec, extension: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{spec.name}.{extension}")

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in this dataset."""
        return self._has(spec, "parquet") or self._has(spec, "jsonl")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in input splits that are small enough for a task to sort."""
        limit_task_input(self.spark)
        if self._has(spec, "jsonl"):
            return read_json_lines(self.spark, self.folder, spec)
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )

    @property
    def polls(self) -> DataFrame:
        """Every poll that was started."""
        return self.read(schemas.POLLS)

    @property
    def stopwords(self) -> DataFrame:
        """Site-specific stopwords."""
        return self.read(schemas.STOPWORDS)

    @property
    def listing_responses(self) -> DataFrame:
        """Captured responses to listing requests."""
        return self.read(schemas.LISTING_RESPONSES)

    @property
    def item_responses(self) -> DataFrame:
        """Captured responses to item requests."""
        return self.read(schemas.ITEM_RESPONSES)

    @property
    def bronze(self) -> DataFrame:
        """The raw log of fetched items."""
        return self.read(schemas.BRONZE)

    @property
    def snapshots(self) -> DataFrame:
        """Story snapshots, one row per story and poll."""
        return self.read(schemas.SNAPSHOTS)

    @property
    def comments(self) -> DataFrame:
        """One row per comment, as first seen."""
        return self.read(schemas.COMMENTS)
