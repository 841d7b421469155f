"""Reports on how stories move within and between listings."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import MINUTE, elapsed, utc_date
from storytide.operators.responses import (
    LISTING_REQUEST_KEY,
    decode_listings,
    get_first_listing_responses,
)
from storytide.operators.sequences import (
    collapse_runs,
    exact_medians,
    with_previous_non_null,
)
from storytide.schemas import LISTINGS, POLL_ORDER
from storytide.session import materialize
from storytide.sources.dataset import Dataset

LISTING_SESSION_GAP = timedelta(minutes=60)


def listing_rank_moves(listing_responses: DataFrame) -> DataFrame:
    """Return the stories whose rank changed since the listing's previous valid response."""
    listings = decode_listings(get_first_listing_responses(listing_responses))
    valid_listings = listings.filter(F.col("story_ids").isNotNull())
    with_previous = with_previous_non_null(
        valid_listings.select(*LISTING_REQUEST_KEY, "polled_at", "story_ids"),
        ["feed_id", "listing"],
        POLL_ORDER,
        "story_ids",
        "previous_ids",
        sized_by=listing_responses.withColumn("listing", F.lower("listing")),
    )
    # Explode the concatenated arrays to get a story's previous and current rank without a join.
    entries = with_previous.filter(F.col("previous_ids").isNotNull()).select(
        *LISTING_REQUEST_KEY,
        F.size("previous_ids").alias("border"),
        F.posexplode(F.concat("previous_ids", "story_ids")).alias(
            "position", "story_id"
        ),
    )
    position = F.col("position")
    previous_size = F.col("border")
    ranks = entries.groupBy(*LISTING_REQUEST_KEY, "story_id").agg(
        F.min(F.when(position < previous_size, position)).alias("previous_rank"),
        F.min(F.when(position >= previous_size, position - previous_size)).alias(
            "rank"
        ),
    )
    previous_rank = F.col("previous_rank")
    current_rank = F.col("rank")
    move_type = (
        F.when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .otherwise("down")
    )
    return ranks.filter(~previous_rank.eqNullSafe(current_rank)).withColumn(
        "move", move_type
    )


def listing_overlap(listing_responses: DataFrame) -> DataFrame:
    """Compute the story overlap of each pair of listings per poll, across all feeds."""
    entries = decode_listings(get_first_listing_responses(listing_responses)).select(
        "poll_id", "listing", F.explode_outer("story_ids").alias("story_id")
    )
    listing = F.when(F.col("story_id").isNotNull(), F.col("listing"))
    memberships = entries.groupBy("poll_id", "story_id").agg(
        *(F.bool_or(listing.eqNullSafe(name)).alias(name) for name in LISTINGS)
    )
    pairs = [
        F.struct(
            F.lit(a).alias("listing_a"),
            F.lit(b).alias("listing_b"),
            F.count_if(F.col(a) & F.col(b)).alias("in_both"),
            F.count_if(F.col(a) & ~F.col(b)).alias("only_a"),
            F.count_if(~F.col(a) & F.col(b)).alias("only_b"),
        )
        for a, b in combinations(sorted(LISTINGS), 2)
    ]
    counts = memberships.groupBy("poll_id").agg(F.array(*pairs).alias("pairs"))
    union_size = F.col("in_both") + F.col("only_a") + F.col("only_b")
    return counts.select("poll_id", F.inline("pairs")).withColumn(
        "jaccard", F.try_divide(F.col("in_both"), union_size)
    )


def sessionize_listings(
    snapshots: DataFrame, max_gap: timedelta = LISTING_SESSION_GAP
) -> DataFrame:
    """Group each story's snapshots into continuous listing sessions, with the points gained."""

    def is_new_session(previous: Column, current: Column) -> Column:
        exceeds_gap = elapsed(previous["polled_at"], current["polled_at"], max_gap) > 1
        return exceeds_gap | (previous["story_type"] != current["story_type"])

    value_cols = ["polled_at", "story_type", "score"]
    return collapse_runs(
        snapshots, ["story_id"], POLL_ORDER, value_cols, is_new_session
    ).select(
        "story_id",
        F.col("run").cast("int").alias("stint"),
        "first.story_type",
        F.col("first.polled_at").alias("started_at"),
        F.col("last.polled_at").alias("ended_at"),
        F.col("length").alias("snapshots"),
        (F.col("last.score").cast("long") - F.col("first.score")).alias(
            "points_gained"
        ),
    )


def top_listing_funnel(snapshots: DataFrame) -> DataFrame:
    """Compute the conversion rate and median time to `top` by first-seen date and listing."""
    stories = snapshots.groupBy("story_id").agg(
        F.min(F.struct(*POLL_ORDER, "story_type")).alias("first"),
        F.min(F.when(F.col("story_type") == "top", F.col("polled_at"))).alias("top_at"),
    )
    histogram = materialize(
        stories.filter(F.col("first.story_type") != "top")
        .groupBy(
            utc_date("first.polled_at").alias("first_date"),
            F.col("first.story_type").alias("first_listing"),
            elapsed("first.polled_at", "top_at", MINUTE).alias("minutes"),
        )
        .count()
    )
    cohort_keys = ["first_date", "first_listing"]
    reached_top = F.sum(
        F.when(F.col("minutes").isNotNull(), F.col("count")).otherwise(0)
    )
    shares = histogram.groupBy(*cohort_keys).agg(
        F.sum("count").alias("stories"),
        reached_top.alias("reached_top"),
        (reached_top / F.sum("count")).alias("top_share"),
    )
    medians = exact_medians(histogram, cohort_keys, "minutes", "count")
    return shares.join(
        medians.withColumnRenamed("median", "median_minutes"), cohort_keys, "left"
    )


def run_listing_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stories that entered, left, or moved up or down in each listing between polls.

    One row per poll, feed, listing and story whose rank changed. Invalid responses are skipped, so
    a failed request is not reported as all stories leaving the listing.
    """
    return listing_rank_moves(Dataset(spark, data_dir).listing_responses)


def run_listing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many stories each pair of listings shares in each poll.

    Six rows per poll, across all feeds and positions. A high `jaccard` means that crawling both
    listings mostly fetches the same stories twice.
    """
    return listing_overlap(Dataset(spark, data_dir).listing_responses)


def run_listing_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each story's snapshots into continuous periods in one listing.

    One row per session, which ends when the listing changes or the gap between snapshots exceeds an
    hour. The points gained indicate the value of appearing in each listing.
    """
    return sessionize_listings(Dataset(spark, data_dir).snapshots)


def run_top_listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stories reach the top listing and how long they take.

    One row per cohort (first-seen UTC date and listing), with the share of stories that reached
    `top` and their exact median time to reach it. Stories first seen in `top` are excluded.
    """
    return top_listing_funnel(Dataset(spark, data_dir).snapshots)
