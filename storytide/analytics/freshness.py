"""Reports on polling health and the freshness of trend input data."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.analytics.poll_history import PollHistory
from storytide.functions.instants import SECOND, elapsed
from storytide.operators.history import explode_to_slots
from storytide.operators.responses import (
    ITEM_REQUEST_KEY,
    validate_responses,
    is_success,
)
from storytide.sources.dataset import Dataset


def fetch_health(item_responses: DataFrame) -> DataFrame:
    """Count item requests, first-attempt failures by type and retry recoveries for each poll."""
    valid_response_id = F.when(F.col("reason").isNull(), F.col("response_id"))
    requests = (
        validate_responses(item_responses)
        .groupBy(*ITEM_REQUEST_KEY)
        .agg(
            F.min_by("status", "response_id").alias("status"),
            F.min(valid_response_id).eqNullSafe(F.min("response_id")).alias("is_good"),
            (F.min(valid_response_id) > F.min("response_id")).alias("is_recovered"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    is_throttled = F.col("status") == HTTPStatus.TOO_MANY_REQUESTS.value
    return requests.groupBy("poll_id").agg(
        F.min("first_at").alias("started_at"),
        elapsed(F.min("first_at"), F.max("last_at"), SECOND).alias("duration_seconds"),
        F.count("*").alias("requests"),
        F.count_if(F.col("status").isNull()).alias("timed_out"),
        F.count_if(is_throttled).alias("throttled"),
        F.count_if(~is_success() & ~is_throttled).alias("other_errors"),
        F.count_if(is_success() & ~F.col("is_good")).alias("bad_bodies"),
        F.count_if("is_recovered").alias("recovered"),
    )


def trend_completeness(history: PollHistory, comments: DataFrame) -> DataFrame:
    """Count the on-time and late-arriving comments posted in each poll's recent window."""
    aliases = {"seen": "comments_seen", "unseen": "comments_late"}
    agg_exprs = (F.sum(column).alias(name) for column, name in aliases.items())
    per_poll = (
        explode_to_slots(history.comment_coverage(comments))
        .groupBy("slot")
        .agg(*agg_exprs)
    )
    seen_count, late_count = (F.col(name) for name in aliases.values())
    return (
        history.slots.join(per_poll, "slot", "left")
        .fillna(0, list(aliases.values()))
        .withColumn("completeness", F.try_divide(seen_count, seen_count + late_count))
        .drop("slot")
    )


def run_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize item request outcomes for each poll.

    One row per poll, with its duration and counts of timeouts, throttled requests, other errors and
    responses without valid JSON. A high `throttled` count calls for slower polling; a high
    `recovered` count (a retry returned valid JSON) shows that retries are effective.
    """
    return fetch_health(Dataset(spark, data_dir).item_responses)


def run_trend_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrospectively measure the share of the prior 24 hours' comments ingested as of each poll.

    One row per poll in the silver layer. Published trends are never revised, so low `completeness`,
    such as after an outage, flags polls whose keywords are undercounted.
    """
    data = Dataset(spark, data_dir)
    return trend_completeness(PollHistory(data.polls, data.snapshots), data.comments)
