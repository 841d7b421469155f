"""Ingestion jobs that load captured responses into bronze."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.capture import (
    CRAWL_KEY,
    STORIES_PER_LISTING,
    crawl_outcomes,
    crawl_requests,
    build_refetch_plan,
    to_bronze,
    truncate_at_first_failure,
)
from storytide.operators.responses import (
    decode_items,
    decode_listings,
    deduplicate_responses,
    get_first_listing_responses,
    validate_responses,
    is_success,
    explode_listings,
)
from storytide.schemas import ITEM_RESPONSES, LISTING_RESPONSES, TableSpec
from storytide.session import cached, run_concurrently, materialize, new_work_dir
from storytide.sources.dataset import Dataset
from storytide.sources.landing import read_json_lines, write_json_lines
from storytide.sources.warehouse import Warehouse

CRAWL_OUTCOMES = TableSpec(
    "crawl_outcomes",
    "poll_id string, feed_id bigint, rows_written bigint, failure string, failed_listing string, "
    "failed_item_id bigint",
    key=CRAWL_KEY,
)
PASSED_RESPONSES = TableSpec(
    "passed_responses",
    "source string, response_id bigint, poll_id string, target_id bigint, status int, body string",
    key=("source", "response_id"),
)
REJECTED_RESPONSES = replace(
    PASSED_RESPONSES.extended("reason string"), name="rejected_responses"
)
UNUSABLE_LISTINGS = replace(
    LISTING_RESPONSES.extended("reason string"), name="unusable_listings"
)
UNDECODABLE_ITEMS = replace(
    ITEM_RESPONSES.extended("fault string"), name="undecodable_items"
)


def capture(
    warehouse: Warehouse,
    listing_responses: DataFrame,
    item_responses: DataFrame,
    max_stories: int = STORIES_PER_LISTING,
    strict: bool = False,
) -> int:
    """Append the first `max_stories` stories of every listing and their direct comments to bronze.

    Failed requests are recorded with their reason and status, then skipped. If `strict` is set, the
    first failure aborts that feed's crawl. Returns the number of bronze rows written; a rerun after
    an interruption writes only the missing rows.
    """
    rows_written = 0
    for page in warehouse.calendar.enter(listing_responses, "polled_at"):
        responses = (
            df.filter(page.holds()) for df in (listing_responses, item_responses)
        )
        with crawl_requests(*responses, max_stories) as requests:
            attempted = truncate_at_first_failure(requests) if strict else requests
            failed = attempted.filter(F.col("reason").isNotNull())
            writes = {
                "bronze": partial(
                    page.insert_new, warehouse.bronze, to_bronze(attempted)
                ),
                "failures": partial(page.insert_new, warehouse.failed_requests, failed),
            }
            if strict:
                table = warehouse.table(CRAWL_OUTCOMES)
                writes["outcomes"] = partial(
                    table.insert_new, crawl_outcomes(attempted), page.holds()
                )
            rows_written += run_concurrently(warehouse.spark, writes)["bronze"]
    return rows_written


def filter_complete_crawls(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Filter out bronze rows from crawls that were aborted by a strict capture."""
    failed_crawls = (
        warehouse.table(CRAWL_OUTCOMES).read().filter(F.col("failure").isNotNull())
    )
    return bronze.join(failed_crawls, list(CRAWL_KEY), "left_anti")


def split_responses(
    warehouse: Warehouse, listing_responses: DataFrame, item_responses: DataFrame
) -> dict[str, int]:
    """Write every response, including retries, to either the passed or the rejected table."""

    def normalize_responses(
        responses: DataFrame, source: str, target_col: str
    ) -> DataFrame:
        tagged = responses.withColumns(
            {"source": F.lit(source), "target_id": F.col(target_col)}
        )
        return deduplicate_responses(tagged).select(*PASSED_RESPONSES.columns)

    listings = normalize_responses(listing_responses, "listing", "feed_id")
    items = normalize_responses(item_responses, "item", "item_id")
    passed = warehouse.table(PASSED_RESPONSES)
    rejected = warehouse.table(REJECTED_RESPONSES)
    with cached(
        validate_responses(listings.unionByName(items)), eager=True
    ) as validated:
        writes = {
            "passed": lambda: passed.insert_new(
                validated.filter(F.col("reason").isNull())
            ),
            "rejected": lambda: rejected.insert_new(
                validated.filter(F.col("reason").isNotNull())
            ),
        }
        return run_concurrently(warehouse.spark, writes)


def load_listing_entries(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Explode listing responses from a JSON Lines landing directory, quarantining invalid ones."""
    responses = read_json_lines(warehouse.spark, landing_dir, LISTING_RESPONSES)
    listings = decode_listings(get_first_listing_responses(responses))
    warehouse.table(UNUSABLE_LISTINGS).insert_new(
        listings.filter(F.col("reason").isNotNull())
    )
    return explode_listings(listings)


def load_items(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Decode 2xx item responses from a JSON Lines landing directory, quarantining invalid ones."""
    responses = read_json_lines(warehouse.spark, landing_dir, ITEM_RESPONSES).filter(
        is_success()
    )
    is_invalid = F.col("fault").isNotNull()
    decoded = decode_items(validate_responses(deduplicate_responses(responses)))
    items = materialize(decoded.withColumn("body", F.when(is_invalid, F.col("body"))))
    warehouse.table(UNDECODABLE_ITEMS).insert_new(items.filter(is_invalid))
    return items.select(
        "response_id", "item_id", (~is_invalid).alias("decoded"), "item.*"
    )


def _land(dataset: Dataset, spec: TableSpec) -> str:
    landing_dir = new_work_dir(dataset.spark, "landing")
    write_json_lines(dataset.read(spec), landing_dir, spec)
    return landing_dir


def run_capture_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured responses into a new bronze table and return its rows.

    One row per fetched item, numbered by `seq` within its poll and feed: the first three stories of
    each listing, each followed by its direct comments. Bodies are stored verbatim and duplicates
    are kept so that downstream layers can be rebuilt. Failed requests go to `failed_requests`.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    capture(warehouse, dataset.listing_responses, dataset.item_responses)
    return warehouse.bronze.read().select(
        *CRAWL_KEY,
        "seq",
        "entity_type",
        "entity_id",
        "source_listing",
        "polled_at",
        "raw_json",
    )


def run_capture_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each crawl up to its first failure and return the crawl outcomes.

    One row per poll and feed, with the number of items written and the request that aborted the
    crawl; the failure columns are null for a complete crawl. Use this when a truncated crawl is
    preferable to one with gaps.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    capture(warehouse, dataset.listing_responses, dataset.item_responses, strict=True)
    return warehouse.table(CRAWL_OUTCOMES).read()


def run_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed crawl requests and flag those that the fetcher should retry.

    One row per poll and failed request path. Retry those that are `retryable` and not
    `already_recovered`, in descending order of `crawls_waiting`.
    """
    dataset = Dataset(spark, data_dir)
    responses = (dataset.listing_responses, dataset.item_responses)
    with crawl_requests(*responses) as requests:
        return build_refetch_plan(
            requests.filter(F.col("reason").isNotNull()), *responses
        )


def run_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses that timed out, failed or do not contain valid JSON.

    One row per rejected response, including retries, with its status and first matching reason,
    for monitoring the fetcher. Passed and rejected responses are written to separate tables.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    split_responses(warehouse, dataset.listing_responses, dataset.item_responses)
    return warehouse.table(REJECTED_RESPONSES).read().drop("body")


def run_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listing responses as JSON Lines and explode them into ranked story ids.

    One row per zero-based position in each request's first response. If a body is not an array of
    only integers, the whole response is quarantined because its ranks would be unreliable.
    """
    landing_dir = _land(Dataset(spark, data_dir), LISTING_RESPONSES)
    return load_listing_entries(Warehouse.scratch(spark), landing_dir)


def run_decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the item responses as JSON Lines and decode them into typed fields.

    One row per 2xx response. If any field has the wrong type, `decoded` is false, all thirteen
    fields are null, and the body is quarantined with the names of the invalid fields.
    """
    return load_items(
        Warehouse.scratch(spark), _land(Dataset(spark, data_dir), ITEM_RESPONSES)
    )
