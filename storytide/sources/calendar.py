"""An index from polls to the date partitions that contain their rows.

Poll ids are random, so filtering by id prunes no partitions, and looking up one poll's keys would
need a full table scan. The calendar is a small table that is written before the rows it indexes.
It may therefore list extra dates but never misses one, however a poll's timestamps are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.instants import utc_date
from storytide.operators.timeline import POLLS_PER_PAGE
from storytide.schemas import TableSpec
from storytide.sources.tables import Table

POLL_DAYS = TableSpec(
    "poll_days",
    "poll_id string, dated_by string, day date",
    key=("poll_id", "dated_by", "day"),
)


@dataclass(frozen=True)
class PollPage:
    """Up to one page of poll ids and their `POLL_DAYS` entries."""

    ids: tuple[str, ...]
    entries: frozenset[tuple[str, str, date]]

    def holds(self) -> Column:
        """Return a predicate that matches rows whose `poll_id` is in this page."""
        return F.col("poll_id").isin(list(self.ids))

    def days(self, dated_by: str) -> set[date]:
        """Return this page's UTC partition dates for the timestamp column `dated_by`."""
        return {day for _, col_name, day in self.entries if col_name == dated_by}

    def added(self, table: Table) -> DataFrame:
        """Read the rows that these polls inserted into a date-partitioned table."""
        return table.added_on(self.days(table.layout.dated_by)).filter(self.holds())

    def insert_new(self, table: Table, df: DataFrame) -> int:
        """Insert these polls' new rows into a date-partitioned table with `poll_id` in its key."""
        poll_filter = self.holds()
        return table.insert_new(
            df.filter(poll_filter), poll_filter, self.days(table.layout.dated_by)
        )


@dataclass(frozen=True)
class PollCalendar:
    """A warehouse's poll-to-partition index, stored in its `POLL_DAYS` table."""

    table: Table

    def page(self, ids: Sequence[str]) -> PollPage:
        """Load the index entries for up to one page of poll ids."""
        stored_rows = (
            self.table.read().filter(F.col("poll_id").isin(list(ids))).collect()
        )
        return PollPage(tuple(ids), frozenset(map(tuple, stored_rows)))

    def enter(self, df: DataFrame, *timestamp_cols: str) -> Iterator[PollPage]:
        """Index each poll's dates in `timestamp_cols`, yielding each page after it is written."""
        date_aggs = (F.collect_set(utc_date(col)).alias(col) for col in timestamp_cols)
        poll_rows = df.groupBy("poll_id").agg(*date_aggs).toLocalIterator()
        while batch := list(islice(poll_rows, POLLS_PER_PAGE)):
            entries = {
                (row.poll_id, col, day)
                for row in batch
                for col in timestamp_cols
                for day in row[col]
            }
            stored_page = self.page([row.poll_id for row in batch])
            if new_entries := sorted(entries - stored_page.entries):
                self.table.append_few(new_entries)
            yield PollPage(stored_page.ids, stored_page.entries | entries)

    def record(self, df: DataFrame, *timestamp_cols: str) -> int:
        """Index all polls in `df` using `enter` and return the poll count."""
        return sum(len(page.ids) for page in self.enter(df, *timestamp_cols))

    def insert_new(self, table: Table, df: DataFrame) -> int:
        """Index `df` and insert new rows into a date-partitioned table. Scans `df` repeatedly."""
        return sum(
            page.insert_new(table, df) for page in self.enter(df, table.layout.dated_by)
        )

    def days_of_others(self, polls: DataFrame) -> set[date]:
        """Return the `polled_at` dates of all indexed polls that are not in `polls`."""
        poll_dates_df = self.table.read().filter(F.col("dated_by") == "polled_at")
        other_dates_df = (
            poll_dates_df.join(polls, "poll_id", "left_anti").select("day").distinct()
        )
        return {row.day for row in other_dates_df.collect()}
