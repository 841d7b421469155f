"""Chronological ordering and pagination of polls."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Container, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import chain

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import (
    EPOCH,
    from_micros,
    timestamp_literal,
    to_micros,
)
from storytide.functions.json_values import array_literal
from storytide.operators.relational import get_max_timestamps
from storytide.schemas import POLL_ORDER
from storytide.session import create_local_dataframe, materialize_all

# Six weeks of half-hourly polls.
POLLS_PER_PAGE = 2016

SLOTS_DDL = "slot int, poll_id string, computed_at timestamp"


@dataclass(frozen=True)
class Poll:
    """A single crawl of all feeds, with its id and the as-of timestamp for its results."""

    poll_id: str
    at: datetime

    def __post_init__(self) -> None:
        if self.at.utcoffset() is None:
            raise ValueError("a poll's time needs a time zone")
        object.__setattr__(self, "at", self.at.astimezone(timezone.utc))

    def label(self, df: DataFrame) -> DataFrame:
        """Add this poll's `poll_id` and `computed_at` columns."""
        return df.withColumns(
            {"poll_id": F.lit(self.poll_id), "computed_at": F.lit(self.at)}
        )


# Sentinel for the latest poll of an empty table. Its far-future time windows match no data.
NO_POLL = Poll("", datetime(9999, 12, 31, tzinfo=timezone.utc))


def _take_sorted_polls(df: DataFrame, limit: int, ascending: bool = True) -> list[Poll]:
    sorted_polls = (
        df.select(*POLL_ORDER).orderBy(*POLL_ORDER, ascending=ascending).limit(limit)
    )
    rows = sorted_polls.select("poll_id", F.unix_micros("polled_at")).collect()
    return [Poll(poll_id, from_micros(epoch_micros)) for poll_id, epoch_micros in rows]


def earliest_poll(df: DataFrame) -> Poll | None:
    """Return the earliest poll in `df`, or None if it is empty."""
    return next(iter(_take_sorted_polls(df, 1)), None)


def latest_poll_time(df: DataFrame) -> datetime:
    """Return the timestamp of `latest_poll`, reading only the `polled_at` column."""
    return get_max_timestamps(df, "polled_at")[0] or NO_POLL.at


def latest_poll(df: DataFrame) -> Poll:
    """Return the latest poll in `df`, or `NO_POLL` if it is empty.

    The timestamp is computed first so that ids are read only from the matching row groups.
    """
    latest_df = df.filter(F.col("polled_at") == timestamp_literal(latest_poll_time(df)))
    return next(iter(_take_sorted_polls(latest_df, 1, ascending=False)), NO_POLL)


def extract_polls(df: DataFrame) -> DataFrame:
    """Return one row per poll in `df`, with its earliest `polled_at`."""
    return df.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))


def get_stored_polls(polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the polls that have snapshots in the silver layer."""
    return polls.join(snapshots.select("poll_id").distinct(), "poll_id")


@dataclass(frozen=True)
class Timeline:
    """A page of consecutive polls. A poll's `slot` is its global index across all pages."""

    polls: tuple[Poll, ...]
    first_slot: int = 0

    def __post_init__(self) -> None:
        if not 0 < len(self.polls) <= POLLS_PER_PAGE:
            raise ValueError(f"a timeline holds 1 to {POLLS_PER_PAGE} polls")

    @property
    def start(self) -> datetime:
        """The timestamp of the first poll."""
        return self.polls[0].at

    @property
    def end(self) -> datetime:
        """The timestamp of the last poll."""
        return self.polls[-1].at

    @property
    def end_slot(self) -> int:
        """The exclusive upper bound of this page's slots."""
        return self.first_slot + len(self.polls)

    @property
    def ids(self) -> list[str]:
        """The poll ids, in order."""
        return [poll.poll_id for poll in self.polls]

    @property
    def days(self) -> set[date]:
        """The UTC dates on which the polls began."""
        return {poll.at.date() for poll in self.polls}

    def spans(self, duration: timedelta) -> bool:
        """Return whether the first and last polls are at least `duration` apart."""
        return self.end - self.start >= duration

    def holds(self) -> Column:
        """Return whether a row's `poll_id` belongs to this timeline."""
        return F.col("poll_id").isin(self.ids)

    def slot(self) -> Column:
        """Return the slot for a row's `poll_id`, which must belong to this timeline."""
        ids = array_literal(self.ids, "string")
        return F.array_position(ids, F.col("poll_id")) + (self.first_slot - 1)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return each poll's `slot`, `poll_id` and `computed_at`. One page is safe to broadcast."""
        indexed_polls = enumerate(self.polls, self.first_slot)
        rows = [(slot, poll.poll_id, poll.at) for slot, poll in indexed_polls]
        return create_local_dataframe(spark, rows, SLOTS_DDL)

    def locate(self, df: DataFrame, **timestamps: Column) -> DataFrame:
        """Add a column per named timestamp with the slot of the first poll at or after it.

        Timestamps are in epoch microseconds, and those after the last poll map to `end_slot`.
        Uses a binary search rather than a join.
        """
        poll_micros = [to_micros(poll.at - EPOCH) for poll in self.polls]
        distinct_micros = sorted(set(poll_micros))
        splits = [
            -math.inf,
            *(float(micros + 1) for micros in distinct_micros),
            math.inf,
        ]
        cumulative_counts = [
            0,
            *(bisect_right(poll_micros, micros) for micros in distinct_micros),
        ]
        slot_offsets = array_literal(cumulative_counts, "int")
        input_cols = {
            f"_{name}_value": timestamp.cast("double")
            for name, timestamp in timestamps.items()
        }
        bucket_cols = {name: f"_{name}_bucket" for name in timestamps}
        bucketed = Bucketizer(
            splitsArray=[splits] * len(timestamps),
            inputCols=list(input_cols),
            outputCols=list(bucket_cols.values()),
        ).transform(df.withColumns(input_cols))
        slot_cols = {
            name: F.get(slot_offsets, F.col(bucket_col).cast("int")) + self.first_slot
            for name, bucket_col in bucket_cols.items()
        }
        return bucketed.withColumns(slot_cols).drop(*input_cols, *bucket_cols.values())

    def without(self, df: DataFrame) -> Timeline | None:
        """Return a reindexed timeline without the polls in `df`, or None if no polls remain."""
        existing_ids = (
            df.filter(self.holds()).select("poll_id").distinct().limit(len(self.polls))
        )
        return self.excluding({row.poll_id for row in existing_ids.collect()})

    def excluding(self, poll_ids: Container[str]) -> Timeline | None:
        """Return a reindexed timeline without `poll_ids`, or None if no polls remain."""
        remaining = tuple(poll for poll in self.polls if poll.poll_id not in poll_ids)
        return Timeline(remaining) if remaining else None

    def halves(self) -> tuple[Timeline, Timeline]:
        """Split the timeline into its first and second halves. Requires at least two polls."""
        midpoint = len(self.polls) // 2
        second_half = Timeline(self.polls[midpoint:], self.first_slot + midpoint)
        return Timeline(self.polls[:midpoint], self.first_slot), second_half

    def split_at_ties(self) -> Iterator[Timeline]:
        """Yield consecutive segments, each without duplicate poll timestamps."""
        start_index = 0
        for index in range(1, len(self.polls) + 1):
            if (
                index == len(self.polls)
                or self.polls[index].at == self.polls[index - 1].at
            ):
                yield Timeline(
                    self.polls[start_index:index], self.first_slot + start_index
                )
                start_index = index


def paginate_polls(
    polls: DataFrame, page_size: int = POLLS_PER_PAGE
) -> Iterator[Timeline]:
    """Fetch polls one page at a time using keyset pagination. Expects one row per poll."""
    remaining, slot = polls, 0
    while page := _take_sorted_polls(remaining, page_size):
        yield Timeline(tuple(page), slot)
        if len(page) < page_size:
            return
        slot += page_size
        polled_at = F.col("polled_at")
        last_poll = page[-1]
        is_tied_but_later = (polled_at == last_poll.at) & (
            F.col("poll_id") > last_poll.poll_id
        )
        remaining = polls.filter((polled_at > last_poll.at) | is_tied_but_later)


def assign_poll_slots(polls: DataFrame, page_size: int = POLLS_PER_PAGE) -> DataFrame:
    """Return `slot`, `poll_id` and `computed_at` for all polls, materialized one page at a time."""
    pages = (
        page.frame(polls.sparkSession).coalesce(1)
        for page in paginate_polls(polls, page_size)
    )
    first_page = next(pages, None)
    if first_page is None:
        return create_local_dataframe(polls.sparkSession, [], SLOTS_DDL)
    return materialize_all(chain([first_page], pages))
