"""Reports on story and comment authors. Author names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import utc_date
from storytide.operators.graphs import page_rank
from storytide.operators.relational import union_all
from storytide.operators.sequences import with_global_rank
from storytide.operators.silver import latest_stories
from storytide.operators.skew import salted_join
from storytide.sources.dataset import Dataset


def author_activity(snapshots: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate stories, comments, points and active days per author, and rank by points."""
    stories = latest_stories(snapshots).select("author", "submitted_at", "score")
    posts = union_all([stories, comments.select("author", "submitted_at")])
    author_stats = (
        posts.filter(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count("score").alias("story_count"),
            F.count_if(F.col("score").isNull()).alias("comment_count"),
            F.coalesce(F.sum("score"), F.lit(0)).alias("points"),
            F.count_distinct(utc_date("submitted_at")).alias("active_days"),
            F.max("submitted_at").alias("last_active_at"),
        )
    )
    return with_global_rank(author_stats, "points", "points_rank")


def author_influence(snapshots: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute PageRank on the commenter-to-story-author graph, weighted by comment count."""
    commenters = comments.select(
        "story_id", F.col("author").alias("source"), "comment_id"
    )
    story_authors = latest_stories(snapshots).select(
        "story_id", F.col("author").alias("target")
    )
    edges = (
        salted_join(commenters, story_authors, ["story_id"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    ranks = page_rank(edges).select("node", "rank", "weight_in")
    return ranks.toDF("author", "influence", "comments_received")


def run_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by total story points.

    One row per story or comment author, with story, comment and active day counts, to identify the
    site's top contributors. Authors with equal points share a rank.
    """
    data = Dataset(spark, data_dir)
    return author_activity(data.snapshots, data.comments)


def run_author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank in the graph of who comments on whose stories.

    One row per author who commented on another author's story or received such a comment. Unlike
    `comments_received`, `influence` weights each comment by the commenter's own influence.
    """
    data = Dataset(spark, data_dir)
    return author_influence(data.snapshots, data.comments)
