"""Reconstruct a poll's crawls by joining captured responses.

A crawl requests each listing of a feed, the top stories of each listing, and every direct comment
on those stories. Each request is one row, with its response and a `reason` if it failed. A pinned
story is requested by most feeds, so each story's thread is resolved once per poll and then joined
to its listings with a salted join. Responses that match no request are never parsed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storytide.operators.relational import union_all
from storytide.operators.responses import (
    ITEM_REQUEST_KEY,
    LISTING_REQUEST_KEY,
    decode_items,
    decode_listings,
    get_first_item_responses,
    get_first_listing_responses,
    validate_responses,
    explode_listings,
)
from storytide.operators.skew import salted_join, broadcast_or_salted_join
from storytide.schemas import LISTINGS
from storytide.session import cached, materialize_with_metric

STORIES_PER_LISTING = 3
CRAWL_KEY = ("poll_id", "feed_id")

# Path templates for the listing and item endpoints of a feed's API.
LISTING_PATH = "/%sstories.json"
ITEM_PATH = "/item/%s.json"

# Retryable HTTP client errors: Request Timeout, Too Early and Too Many Requests.
RETRYABLE_CLIENT_STATUSES = (408, 425, 429)


def _join_responses(requests: DataFrame, items: DataFrame) -> DataFrame:
    # Selecting the first responses has already partitioned and sorted them by request key.
    responses = items.select(*ITEM_REQUEST_KEY, "response_id", "status", "body").hint(
        "merge"
    )
    validated = validate_responses(
        requests.join(responses, list(ITEM_REQUEST_KEY), "left")
    )
    reason = F.when(F.col("response_id").isNull(), "missing").otherwise(F.col("reason"))
    return validated.withColumn("reason", reason).drop("response_id")


def resolve_stories(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per poll and listed story, with a `decodes` flag and its `kids` if decoded."""
    story_requests = entries.selectExpr("poll_id", "story_id AS item_id").distinct()
    stories = decode_items(_join_responses(story_requests, items))
    is_decodable = F.col("fault").isNull().alias("decodes")
    return stories.select(
        "poll_id", F.col("item_id").alias("story_id"), "item.kids", is_decodable
    )


def build_item_requests(stories: DataFrame) -> DataFrame:
    """Build one request per story, at `kid_position` 0, and one per direct comment."""
    item_ids = F.array_prepend(F.coalesce("kids", F.array()), F.col("story_id"))
    return stories.select(
        "*", F.posexplode(item_ids).alias("kid_position", "item_id")
    ).drop("kids")


def resolve_comments(stories: DataFrame, items: DataFrame) -> DataFrame:
    """Join item requests to responses. Comments are not decoded, so replies are not followed."""
    decode_error = F.when((F.col("kid_position") == 0) & ~F.col("decodes"), "decode")
    threads = _join_responses(build_item_requests(stories), items)
    return threads.withColumn("reason", F.coalesce("reason", decode_error)).drop(
        "decodes"
    )


def item_requests(entries: DataFrame, item_responses: DataFrame) -> DataFrame:
    """Return the story and comment requests for listing entries. Reads `entries` three times."""
    items = get_first_item_responses(item_responses)
    threads = resolve_comments(resolve_stories(entries, items), items)
    return salted_join(entries, threads, ["poll_id", "story_id"]).withColumn(
        "step", _request_step()
    )


def get_listing_requests(listings: DataFrame) -> DataFrame:
    """Return one request row per decoded listing response."""
    step = _listing_step().alias("step")
    return listings.select(
        *LISTING_REQUEST_KEY, "polled_at", "status", "body", "reason", step
    )


def find_missing_listings(listings: DataFrame) -> DataFrame:
    """Return a request row for each of a crawl's four listings that has no response."""
    missing_listings = F.array_except(
        F.lit(list(LISTINGS)), F.collect_set(F.lower("listing"))
    )
    return (
        listings.groupBy(*CRAWL_KEY)
        .agg(missing_listings.alias("listings"), F.min("polled_at").alias("polled_at"))
        .select(*CRAWL_KEY, F.explode("listings").alias("listing"), "polled_at")
        .withColumns({"reason": F.lit("missing"), "step": _listing_step()})
    )


def _listing_step() -> Column:
    return F.shiftleft(F.array_position(F.lit(list(LISTINGS)), F.col("listing")), 60)


def _request_step() -> Column:
    """Build a sort key that orders a crawl's requests by listing, story rank, then comment."""
    story_position = (F.col("rank") + 1).cast("long")
    return _listing_step() + F.shiftleft(story_position, 31) + F.col("kid_position")


@contextmanager
def crawl_requests(
    listing_responses: DataFrame,
    item_responses: DataFrame,
    head: int = STORIES_PER_LISTING,
) -> Iterator[DataFrame]:
    """Yield all crawl requests with `step` as their sort key, cached until the context exits.

    `item_id`, `rank` and `kid_position` are null for listing requests.
    """
    with cached(
        decode_listings(get_first_listing_responses(listing_responses))
    ) as listings:
        items = item_requests(explode_listings(listings, head), item_responses)
        request_dfs = [
            get_listing_requests(listings),
            find_missing_listings(listings),
            items,
        ]
        with cached(union_all(request_dfs), eager=True) as requests:
            yield requests


def _is_written_to_bronze() -> Column:
    """Match fetched items, including undecodable stories, as items are logged before decoding."""
    return F.col("item_id").isNotNull() & (
        F.col("reason").isNull() | (F.col("reason") == "decode")
    )


def truncate_at_first_failure(requests: DataFrame) -> DataFrame:
    """Keep each crawl's requests up to and including its first failure."""
    failed_step = F.when(F.col("reason").isNotNull(), F.col("step"))
    with_cutoff = requests.withColumn(
        "_stop", F.min(failed_step).over(Window.partitionBy(*CRAWL_KEY))
    )
    return with_cutoff.filter(F.col("step") <= F.coalesce("_stop", "step")).drop(
        "_stop"
    )


def to_bronze(requests: DataFrame, consecutive: bool = True) -> DataFrame:
    """Convert fetched items to bronze rows.

    `seq` orders a crawl's rows. If `consecutive`, it runs from 1 without gaps, which requires the
    complete crawl. A crawl's size is bounded by the items its few stories list, regardless of the
    number of feeds.
    """
    is_story = F.col("kid_position") == 0
    row_number = (
        F.row_number().over(Window.partitionBy(*CRAWL_KEY).orderBy("step")).cast("long")
    )
    return requests.filter(_is_written_to_bronze()).withColumns(
        {
            "bronze_id": F.lit(None).cast("long"),
            "seq": row_number if consecutive else F.col("step"),
            "entity_type": F.when(is_story, "story").otherwise("comment"),
            "entity_id": F.col("item_id"),
            "source_listing": F.when(is_story, F.col("listing")),
            "raw_json": F.col("body"),
        }
    )


def crawl_outcomes(truncated_requests: DataFrame) -> DataFrame:
    """Summarize each crawl's outcome from the output of `truncate_at_first_failure`."""
    reason = F.col("reason")
    failure = (
        F.when(reason == "timeout", "status")
        .when(reason == "empty", "json")
        .otherwise(reason)
    )
    return truncated_requests.groupBy(*CRAWL_KEY).agg(
        F.count_if(_is_written_to_bronze()).alias("rows_written"),
        F.max(failure).alias("failure"),
        F.max(F.when(reason.isNotNull(), F.col("listing"))).alias("failed_listing"),
        F.max(F.when(reason.isNotNull(), F.col("item_id"))).alias("failed_item_id"),
    )


def build_refetch_plan(
    failed_requests: DataFrame, listing_responses: DataFrame, item_responses: DataFrame
) -> DataFrame:
    """Deduplicate each poll's failed requests and flag those that can be retried.

    A listing belongs to one feed. An item is shared by all feeds, so it has no `feed_id` and appears
    once, with the number of affected crawls in `crawls_waiting`. `retryable` is false for permanent
    failures, such as a 404 or a schema mismatch. `already_recovered` is true if a later response to
    the same request no longer has the error.
    """
    is_listing = F.col("item_id").isNull()
    reason = F.col("reason")
    listing_path = F.format_string(LISTING_PATH, F.lower("listing"))
    item_path = F.format_string(ITEM_PATH, "item_id")
    request_key = ["poll_id", "target_id", "path"]
    request_columns = {
        "target_id": F.coalesce("item_id", "feed_id"),
        "path": F.when(is_listing, listing_path).otherwise(item_path),
        "feed_id": F.when(is_listing, F.col("feed_id")),
        "crawl": F.col("feed_id"),
    }
    grouped = failed_requests.withColumns(request_columns).groupBy(
        *request_key, "feed_id", "reason", "status"
    )
    crawls_waiting = F.count_distinct("crawl").alias("crawls_waiting")
    failures, failure_count = materialize_with_metric(
        grouped.agg(crawls_waiting), F.count("*")
    )

    def filter_to_failed_requests(
        responses: DataFrame, id_column: str, path: Column
    ) -> DataFrame:
        keyed = responses.withColumns({"target_id": F.col(id_column), "path": path})
        return broadcast_or_salted_join(
            keyed,
            failures.select(*request_key),
            failure_count,
            request_key,
            "left_semi",
        )

    listings = decode_listings(
        filter_to_failed_requests(listing_responses, "feed_id", listing_path)
    )
    items = decode_items(
        validate_responses(
            filter_to_failed_requests(item_responses, "item_id", item_path)
        )
    )
    valid_by_request = (
        union_all([listings, items]).filter(reason.isNull()).groupBy(*request_key)
    )
    recovered = valid_by_request.agg(
        F.bool_or(F.col("fault").isNull()).alias("decodes")
    )

    is_transient = F.col("status").isin(*RETRYABLE_CLIENT_STATUSES) | (
        F.col("status") >= 500
    )
    retryable = F.when(reason == "status", is_transient).otherwise(reason != "decode")
    is_recovered = F.col("decodes").isNotNull() & (
        F.col("decodes") | (reason != "decode")
    )
    return failures.join(recovered, request_key, "left").select(
        "poll_id",
        "feed_id",
        "path",
        "reason",
        "status",
        "crawls_waiting",
        retryable.alias("retryable"),
        is_recovered.alias("already_recovered"),
    )
