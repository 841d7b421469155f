"""Reports that relate comments to their stories."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storytide.functions.instants import SECOND, elapsed, period_index
from storytide.functions.json_values import once, parse_text_fields, to_integer
from storytide.operators.graphs import resolve_roots
from storytide.operators.relational import union_all
from storytide.operators.responses import validate_responses, is_success
from storytide.operators.sequences import with_previous_non_null
from storytide.operators.silver import latest_stories
from storytide.operators.skew import lookup_join
from storytide.sources.dataset import Dataset

BURST_GAP = timedelta(minutes=30)


def story_state_at_comment(comments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each comment to its story's latest snapshot at or before the time it was posted.

    This as-of join unions both tables into one ordered sequence per story, so a comment never
    matches more than one snapshot.
    """
    state = F.struct(
        F.col("polled_at").alias("snapshot_at"), "title", "score", "story_type"
    )
    snapshot_events = snapshots.select(
        "story_id", F.col("polled_at").alias("at"), "poll_id", state.alias("state")
    )
    comment_events = comments.select(
        "story_id", F.col("submitted_at").alias("at"), "comment_id"
    )
    # Nulls sort first, so a snapshot precedes comments with the same timestamp.
    order_by = ["at", "comment_id", "poll_id"]
    events = union_all([snapshot_events, comment_events])
    forward_filled = with_previous_non_null(
        events, ["story_id"], order_by, "state", "seen"
    )
    return forward_filled.filter(F.col("comment_id").isNotNull()).select(
        "comment_id", "story_id", F.col("at").alias("submitted_at"), "seen.*"
    )


def discussion_stats(snapshots: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute direct comments, commenters, time to first reply and thread coverage per story.

    Stories and comments are unioned and grouped by story and author to avoid a skewed join on
    heavily commented stories.
    """
    stories = latest_stories(snapshots).select(
        "story_id",
        "author",
        F.col("submitted_at").alias("posted_at"),
        F.col("comment_count").alias("reported"),
    )
    replies = comments.select(
        "story_id", "author", F.col("submitted_at").alias("replied_at")
    )
    per_author = (
        union_all([stories, replies])
        .groupBy("story_id", "author")
        .agg(
            F.count("replied_at").alias("comments"),
            F.min("replied_at").alias("replied_at"),
            F.max("posted_at").alias("posted_at"),
            F.max("reported").alias("reported"),
        )
    )
    has_author = F.col("author").isNotNull()
    own_count = F.when(
        has_author & F.col("posted_at").isNotNull(), F.col("comments")
    ).otherwise(0)
    direct_count = F.sum("comments")
    reported_count = F.max("reported")
    story_stats = per_author.groupBy("story_id").agg(
        direct_count.alias("direct_comments"),
        F.count_if(has_author & (F.col("comments") > 0)).alias("commenters"),
        F.sum(own_count).alias("own_comments"),
        elapsed(F.max("posted_at"), F.min("replied_at"), SECOND).alias(
            "first_reply_seconds"
        ),
        reported_count.alias("reported_comments"),
        F.when(reported_count > 0, direct_count / reported_count).alias(
            "captured_share"
        ),
    )
    return story_stats.filter(F.col("reported_comments").isNotNull())


def discussion_bursts(comments: DataFrame, max_gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each story's comments into bursts, split by inactivity longer than `max_gap`.

    Comments in the same time bucket of that length always share a burst, so only the buckets are
    sorted: at most 48 per day with the default gap, regardless of the story's comment volume.
    """
    bucketed = comments.withColumn("period", period_index("submitted_at", max_gap))
    periods = bucketed.groupBy("story_id", "period").agg(
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at")
    )
    window = Window.partitionBy("story_id").orderBy("period")
    is_same_burst = elapsed(F.lag("last_at").over(window), "first_at", max_gap) <= 1
    starts = periods.withColumn(
        "opening", F.when(is_same_burst, None).otherwise(F.col("first_at"))
    )
    bursts = starts.select(
        "story_id", "period", F.max("opening").over(window).alias("started_at")
    )
    return (
        lookup_join(bucketed, bursts, ["story_id", "period"])
        .groupBy("story_id", "started_at")
        .agg(
            F.max("submitted_at").alias("ended_at"),
            F.count("*").alias("comment_count"),
            F.count_distinct("author").alias("commenters"),
        )
    )


def thread_roots(item_responses: DataFrame) -> DataFrame:
    """Return the thread root, depth and descendant count of each captured reply.

    An item's parent comes from the first valid response that specifies one. A parent chain that
    leads to a cycle has no root.
    """
    parent_id = to_integer(F.col("fields.parent"))
    validated = validate_responses(item_responses.filter(is_success()))
    edges = (
        validated.filter(F.col("reason").isNull())
        .withColumn("fields", once(parse_text_fields(F.col("body"), ["parent"])))
        .filter(parent_id.isNotNull())
        .groupBy(F.col("item_id").alias("node"))
        .agg(F.min_by(parent_id, "response_id").alias("parent"))
    )
    return resolve_roots(edges).select(
        F.col("node").alias("item_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("descendants").alias("replies"),
    )


def run_story_state_at_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each comment with its story's last known state at the time it was posted.

    One row per comment, with the title, score and listing that its author may have seen; null if
    the story had no snapshot yet. Later snapshots are never used.
    """
    data = Dataset(spark, data_dir)
    return story_state_at_comment(data.comments, data.snapshots)


def run_discussion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discussion statistics for each story.

    One row per story, with its direct comments, participants and time to first reply.
    `captured_share` is the fraction of the reported thread available to the keyword trends.
    """
    data = Dataset(spark, data_dir)
    return discussion_stats(data.snapshots, data.comments)


def run_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve captured replies of any depth to the story at the root of their thread.

    One row per reply, with its depth and descendant count, so that nested replies, which polls
    ignore, can be attributed to their story.
    """
    return thread_roots(Dataset(spark, data_dir).item_responses)
