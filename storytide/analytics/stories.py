"""Reports on the time series of each story."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import HOUR, elapsed, utc_hour, utc_weekday
from storytide.operators.relational import max_with_key
from storytide.operators.sequences import (
    collapse_runs,
    exact_medians,
    with_first_in_window,
    with_previous_non_null,
)
from storytide.schemas import POLL_ORDER
from storytide.session import materialize
from storytide.sources.dataset import Dataset

VELOCITY_WINDOW = timedelta(hours=3)

# Marks the subtotal rows that aggregate over all weekdays or all hours.
TOTAL_SENTINEL = -1


def story_lifecycle(snapshots: DataFrame) -> DataFrame:
    """Return each story's first and last snapshot, peak score and the listings it appeared in."""
    snapshot = F.struct(*POLL_ORDER, "score", "comment_count")
    first = F.min(snapshot)
    last = F.max(snapshot)
    peak = max_with_key("score", "polled_at")
    return snapshots.groupBy("story_id").agg(
        F.count("*").alias("snapshots"),
        F.min("submitted_at").alias("submitted_at"),
        first["polled_at"].alias("first_polled_at"),
        last["polled_at"].alias("last_polled_at"),
        first["score"].alias("first_score"),
        last["score"].alias("last_score"),
        first["comment_count"].alias("first_comments"),
        last["comment_count"].alias("last_comments"),
        peak["score"].alias("peak_score"),
        peak["polled_at"].alias("peak_at"),
        F.concat_ws(",", F.sort_array(F.collect_set("story_type"))).alias("listings"),
    )


def story_revisions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of story titles and URLs; current rows have a null `valid_to`."""

    def is_edited(previous: Column, current: Column) -> Column:
        return (previous["title"] != current["title"]) | ~previous["url"].eqNullSafe(
            current["url"]
        )

    runs = collapse_runs(
        snapshots, ["story_id"], POLL_ORDER, ["polled_at", "title", "url"], is_edited
    )
    revisions = materialize(
        runs.select(
            "story_id",
            F.col("run").cast("int").alias("revision"),
            "first.title",
            "first.url",
            F.col("first.polled_at").alias("valid_from"),
            F.col("length").alias("snapshots"),
        )
    )
    end_times = revisions.select(
        "story_id",
        (F.col("revision") - 1).alias("revision"),
        F.col("valid_from").alias("valid_to"),
    )
    return revisions.join(end_times, ["story_id", "revision"], "left").select(
        "story_id", "revision", "title", "url", "valid_from", "valid_to", "snapshots"
    )


def interval_velocity(snapshots: DataFrame) -> DataFrame:
    """Compute deltas between consecutive snapshots and points gained in the trailing three hours."""
    metric_cols = (
        F.col(name).cast("long").alias(name) for name in ("score", "comment_count")
    )
    current = F.struct(*POLL_ORDER, *metric_cols).alias("now")
    metrics = snapshots.select("story_id", *POLL_ORDER, current)
    with_previous = with_previous_non_null(
        metrics, ["story_id"], POLL_ORDER, "now", "before"
    )
    windowed = with_first_in_window(
        with_previous,
        ["story_id"],
        "polled_at",
        VELOCITY_WINDOW,
        "now",
        "earlier",
        sized_by=snapshots,
    )
    points_gained = F.col("now.score") - F.col("before.score")
    elapsed_hours = elapsed("before.polled_at", "polled_at", HOUR)
    return windowed.select(
        "story_id",
        "poll_id",
        "polled_at",
        points_gained.alias("points_gained"),
        (F.col("now.comment_count") - F.col("before.comment_count")).alias(
            "comments_gained"
        ),
        F.try_divide(points_gained, elapsed_hours).alias("points_per_hour"),
        (F.col("now.score") - F.col("earlier.score")).alias("points_3h"),
    )


def posting_hours(snapshots: DataFrame) -> DataFrame:
    """Aggregate story performance by UTC weekday and hour of submission, marking totals with -1."""
    stories = snapshots.groupBy("story_id").agg(
        F.max(F.struct(*POLL_ORDER, "score", "submitted_at")).alias("latest"),
        F.bool_or(F.col("story_type") == "top").alias("was_top"),
    )
    group_cols = ["weekday", "hour_of_day"]
    submissions = stories.select(
        utc_weekday("latest.submitted_at").alias("weekday"),
        utc_hour("latest.submitted_at").alias("hour_of_day"),
        "latest.score",
        "was_top",
    )
    grouping_sets = [
        [*group_cols, "score"],
        ["weekday", "score"],
        ["hour_of_day", "score"],
        ["score"],
    ]
    histogram = materialize(
        submissions.groupingSets(grouping_sets, *group_cols, "score")
        .agg(F.count("*").alias("stories"), F.count_if("was_top").alias("top_stories"))
        .fillna(TOTAL_SENTINEL, group_cols)
    )
    story_count = F.sum("stories")
    summary = histogram.groupBy(*group_cols).agg(
        story_count.alias("stories"),
        (F.sum(F.col("stories") * F.col("score")) / story_count).alias("avg_score"),
        (F.sum("top_stories") / story_count).alias("top_share"),
    )
    return summary.join(
        exact_medians(histogram, group_cols, "score", "stories"), group_cols
    ).select(
        *group_cols,
        "stories",
        "avg_score",
        F.col("median").alias("median_score"),
        "top_share",
    )


def run_story_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each story's full time series.

    Returns one row per story, with its first and last metrics, peak score and listings, so that
    downstream reports do not need to scan the snapshots.
    """
    return story_lifecycle(Dataset(spark, data_dir).snapshots)


def run_story_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each story's title and link.

    Returns one row per story and version, valid from the poll that first observed it until the next
    version. This captures edits omitted by the trend reports, which use only the latest title.
    """
    return story_revisions(Dataset(spark, data_dir).snapshots)


def run_interval_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each story's growth between consecutive snapshots and over three hours.

    Returns one row per snapshot. `story_velocity` averages over a story's lifetime, whereas these
    rates show when its growth accelerates.
    """
    return interval_velocity(Dataset(spark, data_dir).snapshots)


def run_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show story performance by weekday and hour of submission.

    Returns one row per UTC weekday and hour, with the mean score, exact median score and share of
    stories seen in `top`. Totals are marked with -1. Use it to find the best time to post.
    """
    return posting_hours(Dataset(spark, data_dir).snapshots)
