"""Streaming jobs that load bronze, silver and gold, from a single stage to the full poll cycle.

Their keys never expire, so the tables serve as the state and the executors are stateless.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.capture import (
    STORIES_PER_LISTING,
    item_requests,
    get_listing_requests,
    find_missing_listings,
    to_bronze,
)
from storytide.operators.relational import union_all
from storytide.operators.responses import (
    ITEM_REQUEST_KEY,
    LISTING_REQUEST_KEY,
    decode_listings,
    deduplicate_responses,
    get_first_listing_responses,
    explode_listings,
)
from storytide.operators.skew import lookup_join
from storytide.operators.timeline import extract_polls, paginate_polls
from storytide.plans.promotion import promote
from storytide.plans.rankings import read_rankings
from storytide.plans.refresh import capture_and_refresh, refresh_all
from storytide.schemas import (
    ARRIVAL_ORDER,
    BRONZE,
    COMMENTS,
    FAILED_REQUESTS,
    ITEM_RESPONSES,
    LISTING_RESPONSES,
    POLL_COMPLETIONS,
    STREAMED_BRONZE,
    TableSpec,
)
from storytide.session import cached, run_concurrently, materialize
from storytide.sources.calendar import PollPage
from storytide.streaming.job import MergingJob
from storytide.streaming.replay import replay_dataset

LANDED_LISTINGS = replace(LISTING_RESPONSES, dated_by="polled_at")
LANDED_ITEMS = replace(ITEM_RESPONSES, dated_by="fetched_at")
PENDING_REQUESTS = replace(
    FAILED_REQUESTS.extended("rank int, story_id bigint"),
    name="open_requests",
    dated_by=None,
)


class CaptureStream(MergingJob):
    """Joins listing and item responses, in any arrival order, and appends the items to bronze.

    Only the first response to a request is used, so a crawl's output is append-only. Pending
    requests carry over to later batches. Each batch resolves only the stories in its own listings
    and those for which it contains a response to a pending request.
    """

    name = "capture"
    inputs = {LISTING_RESPONSES: "response_id", ITEM_RESPONSES: "response_id"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pages = self.warehouse.calendar.enter(batch, "polled_at", "fetched_at")
        if page_results := [self._advance(page, batch, batch_id) for page in pages]:
            resolved, requests = map(union_all, zip(*page_results, strict=True))
            pending = requests.filter(F.col("reason") == "missing")
            self.warehouse.upsert_table(PENDING_REQUESTS).upsert(
                pending, batch_id, resolved
            )

    def _land(self, page: PollPage, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Insert the batch's new responses for `spec` and return all stored ones for the page."""
        table = self.warehouse.table(spec)
        page.insert_new(table, deduplicate_responses(self.rows_of(spec, batch)))
        return page.added(table)

    def _advance(
        self, page: PollPage, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Update a page's crawls and return (resolved pending requests, all requests made)."""
        specs = (LANDED_LISTINGS, LANDED_ITEMS)
        ingest_tasks = {
            spec.name: partial(self._land, page, spec, batch) for spec in specs
        }
        listings, items = run_concurrently(self.spark, ingest_tasks).values()
        new_listings, new_items = (self.rows_of(spec, batch) for spec in specs)

        pending_table = self.warehouse.upsert_table(PENDING_REQUESTS)
        pending = pending_table.read(batch_id, lambda rows: rows.filter(page.holds()))
        new_item_keys = new_items.select(*ITEM_REQUEST_KEY).distinct()
        resolved = lookup_join(pending, new_item_keys, ITEM_REQUEST_KEY, "left_semi")
        first_responses = get_first_listing_responses(listings).join(
            new_listings, "response_id", "left_semi"
        )
        with cached(decode_listings(first_responses)) as decoded:
            new_entries = explode_listings(decoded, STORIES_PER_LISTING)
            entries = materialize(
                new_entries.union(resolved.select(*new_entries.columns)).distinct()
            )
            request_dfs = [get_listing_requests(decoded), item_requests(entries, items)]
            requests = materialize(union_all(request_dfs))

        failed = requests.filter(F.col("reason") != "missing")
        bronze = self.warehouse.table(STREAMED_BRONZE)
        writes = {
            "bronze": partial(
                page.insert_new, bronze, to_bronze(requests, consecutive=False)
            ),
            "failures": partial(
                page.insert_new, self.warehouse.failed_requests, failed
            ),
        }
        run_concurrently(self.spark, writes)
        return resolved, requests

    def close(self) -> None:
        """Record requests that never received a response as failed."""
        items = self.warehouse.upsert_table(PENDING_REQUESTS).read()
        listings = find_missing_listings(self.warehouse.table(LANDED_LISTINGS).read())
        with cached(union_all([items, listings])) as missing:
            self.warehouse.calendar.insert_new(self.warehouse.failed_requests, missing)

    def result(self) -> DataFrame:
        position_cols = (*LISTING_REQUEST_KEY, "rank", "kid_position")
        rows = self.warehouse.table(STREAMED_BRONZE).read()
        return rows.select(
            *position_cols, "entity_type", "entity_id", "polled_at", "raw_json"
        )


class SnapshotStream(MergingJob):
    """Deduplicates raw stories to one snapshot per story and poll, however late duplicates arrive."""

    name = "snapshots"
    inputs = {BRONZE: "bronze_id"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        promote(self.warehouse, self.rows_of(BRONZE, batch), only="story")

    def result(self) -> DataFrame:
        return self.warehouse.snapshots.read()


class CommentStream(MergingJob):
    """Deduplicates comments, keeping the first valid version to arrive."""

    name = "comments"
    inputs = {BRONZE: "bronze_id"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows_of(BRONZE, batch)
        promote(self.warehouse, rows, only="comment", comment_order=ARRIVAL_ORDER)

    def result(self) -> DataFrame:
        return self.warehouse.comments.read().select(*COMMENTS.columns)


class RefreshStream(MergingJob):
    """Refreshes silver and gold as complete polls arrive in bronze."""

    name = "refresh"
    inputs = {BRONZE: "polled_at"}
    delivered_whole = "poll_id"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        refresh_all(self.warehouse, self.rows_of(BRONZE, batch))

    def result(self) -> DataFrame:
        return self.warehouse.refresh_log.read()


class CycleStream(MergingJob):
    """Processes each poll's responses through all layers as soon as the fetcher completes it.

    Responses land in the warehouse's seed dataset. They do not indicate when a poll is complete,
    so the fetcher signals completion by delivering a `poll_completions` row to the inbox.
    A poll uses the responses available when its first completion event is read. Duplicate events
    have no effect, and a poll without one stays pending.
    """

    name = "cycle"
    inputs = {POLL_COMPLETIONS: "finished_at"}

    def stream(self) -> DataFrame:
        if self.warehouse.seed is None:
            raise ValueError(
                "the cycle needs a seed dataset in which the responses land"
            )
        return super().stream()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dataset = self.warehouse.seed
        completions = batch.withColumnRenamed("finished_at", "polled_at")
        for completed_polls in paginate_polls(extract_polls(completions)):
            for timeline in paginate_polls(
                extract_polls(dataset.listing_responses.filter(completed_polls.holds()))
            ):
                capture_and_refresh(self.warehouse, dataset, timeline)

    def result(self) -> DataFrame:
        return read_rankings(self.warehouse, among=F.lit(True)).drop("trend_direction")


def run_stream_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured responses into bronze.

    Returns one row per story and direct comment for each listing's top three positions. An item is
    written once all the responses it depends on arrive, without waiting for the rest of its poll.
    """
    return replay_dataset(CaptureStream, spark, data_dir, seeded=False)


def run_stream_story_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the story snapshots from the raw stream.

    Starts with an empty silver layer and returns one row per story and poll, taken from the first
    valid raw row to arrive. Invalid rows are quarantined.
    """
    return replay_dataset(SnapshotStream, spark, data_dir, seeded=False)


def run_stream_comment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each comment in the raw stream exactly once.

    Returns the first valid version of each comment to arrive. IDs never expire, because the
    comment table itself is the deduplication state.
    """
    return replay_dataset(CommentStream, spark, data_dir, seeded=False)


def run_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw polls through silver and gold, and report each poll's row counts.

    Returns one row per poll, counting its invalid raw rows and the rows it added to the five
    tables. The counts are unaffected by restarts or by how many polls arrive together.
    """
    return replay_dataset(RefreshStream, spark, data_dir)


def run_stream_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cycle for each poll as it completes, and return all rankings.

    This is the event-driven version of `poll_cycle`, triggered by `poll_completions` rows.
    """
    return replay_dataset(CycleStream, spark, data_dir)
