"""Parquet tables whose files are never overwritten, so reruns and failed jobs cannot lose data.

Each table expects one writer at a time.
"""

from __future__ import annotations

import io
import logging
import uuid
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import to_utc_date, utc_date
from storytide.operators.relational import (
    first_per_key,
    latest_per_key,
    find_new_rows,
    filter_by_time_range,
    union_all,
)
from storytide.schemas import DATE_COLUMNS, TableSpec
from storytide.session import to_arrow_table, create_local_dataframe
from storytide.sources import files

logger = logging.getLogger(__name__)

CHANGES_PER_COMPACTION = 24

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in schema order and cast them to their declared types."""
    casts = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in spec.types.items()
    )
    return rows.selectExpr(*casts)


@dataclass(frozen=True)
class Table:
    """An append-only table in `<root>/<name>`.

    `seed` holds the table's initial rows, which are read in place and never copied.
    `archive` holds rows removed from the table, whose keys must not be inserted again.
    """

    spark: SparkSession
    root: str
    layout: TableSpec
    seed: DataFrame | None = None
    archive: Table | None = None

    @property
    def path(self) -> str:
        """The table's data directory."""
        return f"{self.root}/{self.layout.name}"

    def days(self) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        prefix = f"{DATE_COLUMNS[self.layout.dated_by]}="
        names = files.list_names(self.spark, self.path, f"{prefix}[0-9]")
        return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in names)

    def added_on(self, days: Container[date] | None) -> DataFrame:
        """Read the given UTC date partitions (all if None) without listing files in the others."""
        spec = self.layout
        dates = None if days is None else [day for day in self.days() if day in days]
        if not (files.exists(self.spark, self.path) if dates is None else dates):
            return create_local_dataframe(self.spark, [], spec.ddl)
        if spec.dated_by is None:
            return self.spark.read.schema(spec.ddl).parquet(self.path)
        date_col = DATE_COLUMNS[spec.dated_by]
        reader = self.spark.read.schema(f"{spec.ddl}, {date_col} date")
        if dates is None:
            return reader.parquet(self.path).drop(date_col)
        partition_paths = (f"{self.path}/{date_col}={day}" for day in dates)
        rows = reader.option("basePath", self.path).parquet(*partition_paths)
        return rows.filter(f"{date_col} BETWEEN '{dates[0]}' AND '{dates[-1]}'").drop(
            date_col
        )

    def added(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the rows written to this table, excluding its seed. See `read` for the bounds."""
        if since is None and until is None:
            return self.added_on(None)
        start = to_utc_date(since) if since else date.min
        end = to_utc_date(until) if until else date.max
        rows = self.added_on({day for day in self.days() if start <= day <= end})
        return filter_by_time_range(rows, self.layout.dated_by, since, until)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table and its seed. Optional bounds are inclusive and prune date partitions."""
        added = self.added(since, until)
        if self.seed is None:
            return added
        return union_all(
            [added, filter_by_time_range(self.seed, self.layout.dated_by, since, until)]
        )

    def append(self, rows: DataFrame) -> int:
        """Append all rows and return the number written."""
        rows = conform_to_schema(rows, self.layout)
        dated_by = self.layout.dated_by
        partition_cols = []
        if dated_by is not None:
            partition_cols = [DATE_COLUMNS[dated_by]]
            rows = rows.withColumn(DATE_COLUMNS[dated_by], utc_date(dated_by))
        if dated_by == "submitted_at":
            # A poll spans many submission dates. Rebalance to avoid a small file per task and date.
            rows = rows.hint("rebalance", *partition_cols)
        observation = Observation()
        observed = rows.observe(observation, F.count("*").alias("rows"))
        observed.write.partitionBy(partition_cols).mode("append").parquet(self.path)
        row_count = observation.get["rows"]
        logger.info("%s: %d rows added", self.layout.name, row_count)
        return row_count

    def append_few(self, rows: Iterable[Sequence]) -> None:
        """Append a few tuples to an unpartitioned table as one file, avoiding a Spark job."""
        buffer = io.BytesIO()
        name = f"part-{uuid.uuid4().hex}.parquet"
        pq.write_table(to_arrow_table(rows, self.layout.ddl), buffer)
        files.write_bytes(self.spark, f"{self.path}/_{name}", buffer.getvalue())
        files.rename(self.spark, f"{self.path}/_{name}", f"{self.path}/{name}")

    def insert_new(
        self,
        rows: DataFrame,
        among: Column | None = None,
        days: Container[date] | None = None,
    ) -> int:
        """Insert the rows whose key does not exist yet and return the number written.

        Existing rows are never updated, so a rerun inserts only what a failed run missed. `rows`
        must have unique keys. The `among` predicate and `days` partitions restrict the key lookup,
        and must cover every existing row that could conflict.
        """
        tables = (
            table
            for table in (self, self.archive)
            if table and files.exists(table.spark, table.path)
        )
        sources = [table.added_on(days) for table in tables] + (
            [] if self.seed is None else [self.seed]
        )
        if not sources:
            return self.append(rows)
        existing = union_all(sources)
        candidates = existing if among is None else existing.filter(among)
        return self.append(
            find_new_rows(rows, candidates, self.layout.key, self.layout.nullable_key)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table whose contents can be replaced, stored as one directory per version.

    A version is a full snapshot or, in subclasses, a delta. It becomes visible once its job commits.
    Writing an existing version is a no-op, which makes micro-batch retries idempotent. Directories
    older than the last two full snapshots are no longer read and may be expired.
    """

    spark: SparkSession
    root: str
    layout: TableSpec

    @property
    def path(self) -> str:
        """The parent directory of the table's versions."""
        return f"{self.root}/{self.layout.name}"

    def _versions(self) -> dict[int, str]:
        names = files.list_committed_folders(self.spark, self.path)
        return dict(sorted((int(name.split("-")[0]), name) for name in names))

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the paths of the latest full snapshot and the deltas that follow it."""
        paths: list[str] = []
        for version, name in self._versions().items():
            if before is None or version < before:
                paths = [*([] if "-whole-" in name else paths), f"{self.path}/{name}"]
        return paths

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        return max(self._versions(), default=-1) + 1

    def read(
        self, before: int | None = None, key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the given version.

        `key_filter` selects rows by key and is applied before the versions are merged.
        """
        paths = self._live_folders(before)
        if not paths:
            return create_local_dataframe(self.spark, [], self.layout.ddl)
        ddl = f"{self.layout.ddl}, _version bigint, _deleted boolean"
        rows = key_filter(self.spark.read.schema(ddl).parquet(*paths))
        return (rows if len(paths) == 1 else self._merge(rows)).select(
            *self.layout.columns
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        raise TypeError(
            f"{self.layout.name} has changes; open it as the kind that wrote them"
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents by writing `rows` as a full snapshot."""
        self._write(conform_to_schema(rows, self.layout), version, "whole")

    def _takes_changes(self, version: int) -> bool:
        return 0 < len(self._live_folders(version)) <= CHANGES_PER_COMPACTION

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        if version in self._versions():
            return
        versioned = rows.withColumn("_version", F.lit(version).cast("long"))
        writer = versioned.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{version:012d}-{kind}-{uuid.uuid4().hex}")


class UpsertTable(VersionedTable):
    """A versioned table that supports upserts and deletes by key."""

    def upsert(
        self, rows: DataFrame, version: int, retracted: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the keys in `retracted` that are not in `rows`.

        Writes only a delta, except when the table is due for periodic compaction.
        """
        key = list(self.layout.key)
        changes = conform_to_schema(rows, self.layout).withColumn(
            "_deleted", F.lit(None).cast("boolean")
        )
        if retracted is not None:
            tombstones = retracted.select(*key, F.lit(True).alias("_deleted"))
            changes = first_per_key(union_all([changes, tombstones]), key, ["_deleted"])
        if self._takes_changes(version):
            self._write(changes, version, "changes")
        else:
            unchanged = find_new_rows(self.read(version), changes, key)
            self.replace(
                union_all([changes.filter("_deleted IS NULL"), unchanged]), version
            )

    def _merge(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.layout.key, ["_version"]).filter(
            "_deleted IS NULL"
        )


class CounterTable(VersionedTable):
    """A versioned table whose non-key columns are counters.

    Versions store increments that are summed on read, so adding to a counter needs no key lookup.
    """

    def add(self, increments: DataFrame, version: int) -> None:
        """Add `increments`, which may contain multiple rows per key, to the counters."""
        if self._takes_changes(version):
            self._write(self._totals(increments), version, "changes")
        else:
            self.replace(
                self._totals(union_all([increments, self.read(version)])), version
            )

    def _merge(self, changes: DataFrame) -> DataFrame:
        return self._totals(changes)

    def _totals(self, rows: DataFrame) -> DataFrame:
        key = self.layout.key
        sums = (
            F.sum(name).alias(name) for name in self.layout.columns if name not in key
        )
        return conform_to_schema(rows.groupBy(*key).agg(*sums), self.layout)
