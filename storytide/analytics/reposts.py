"""Duplicate and near-duplicate story detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.links import canonicalise_url
from storytide.functions.text import normalise_title
from storytide.operators.corpus import collect_keyword_sets, title_keywords
from storytide.operators.graphs import connected_components
from storytide.operators.relational import max_with_key
from storytide.operators.silver import latest_stories
from storytide.operators.similarity import find_similar_sets
from storytide.operators.skew import lookup_join, salted_join, tiled_join
from storytide.session import materialize
from storytide.sources.dataset import Dataset

MIN_SIMILARITY = Fraction(4, 5)
MIN_TITLE_KEYWORDS = 3


def reposted_links(snapshots: DataFrame) -> DataFrame:
    """Return links shared by multiple stories, each with its earliest and highest-scoring story."""
    stories = latest_stories(snapshots).withColumn("link", canonicalise_url("url"))
    first_story = F.min(F.struct("submitted_at", "story_id", "score"))
    best_story = max_with_key("score", "story_id")
    links = (
        stories.filter(F.col("link") != "")
        .groupBy("link")
        .agg(
            F.count("*").alias("stories"),
            F.count_distinct("author").alias("authors"),
            first_story["story_id"].alias("first_story_id"),
            first_story["score"].alias("first_score"),
            best_story["story_id"].alias("best_story_id"),
            best_story["score"].alias("best_score"),
        )
    )
    return links.filter(F.col("stories") >= 2)


def _with_min_story_id(
    stories: DataFrame, shared: list[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum story id, grouping by the `shared` columns."""
    min_ids = stories.groupBy(*shared).agg(F.min("story_id").alias(output_col))
    return lookup_join(stories, min_ids, shared)


def similar_titles(
    snapshots: DataFrame, stopwords: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all story pairs whose title keyword sets meet a Jaccard similarity threshold.

    There are no false negatives. Identical sets are deduplicated before the search and expanded
    into story pairs only at the end, using tiled joins.
    """
    keyword_sets = collect_keyword_sets(
        title_keywords(latest_stories(snapshots), stopwords)
    )
    eligible_sets = materialize(
        keyword_sets.filter(F.size("keywords") >= MIN_TITLE_KEYWORDS)
    )
    stories = materialize(_with_min_story_id(eligible_sets, ["keywords"], "set_id"))
    is_duplicate = F.col("story_id") != F.col("set_id")
    distinct_sets = stories.filter(~is_duplicate).select(
        "set_id", F.col("keywords").alias("elements")
    )
    duplicate_set_ids = stories.filter(is_duplicate).select("set_id").distinct()
    set_pairs = materialize(
        find_similar_sets(distinct_sets, threshold, MIN_TITLE_KEYWORDS).union(
            duplicate_set_ids.select("set_id", "set_id", F.lit(1.0))
        )
    )
    members = stories.select("set_id", "story_id")
    story_set_pairs = tiled_join(set_pairs, members.toDF("set_a", "one"), ["set_a"])
    story_pairs = tiled_join(story_set_pairs, members.toDF("set_b", "other"), ["set_b"])
    return story_pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("story_a"),
        F.greatest("one", "other").alias("story_b"),
        "similarity",
    )


def repost_clusters(snapshots: DataFrame) -> DataFrame:
    """Cluster stories into connected components by matching URL or normalised title.

    Each story links only to the minimum story id with its URL or title, so each duplicate adds
    one edge per match key.
    """
    match_keys = F.array("url", normalise_title("title")).alias("traits")
    stories = materialize(
        latest_stories(snapshots).select("story_id", "score", match_keys)
    )
    story_keys = stories.select(
        "story_id", F.posexplode("traits").alias("kind", "trait")
    )
    edges = _with_min_story_id(
        story_keys.filter(F.col("trait") != ""), ["kind", "trait"], "target"
    )
    components = connected_components(
        edges.select(F.col("story_id").alias("source"), "target")
    )
    labelled = materialize(
        stories.join(
            components.withColumnRenamed("node", "story_id"), "story_id", "left"
        ).select("story_id", "score", F.coalesce("label", "story_id").alias("label"))
    )
    clusters = labelled.groupBy("label").agg(
        F.min("story_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("score").alias("cluster_points"),
    )
    return salted_join(labelled, clusters, ["label"]).drop("label", "score")


def run_reposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that were submitted more than once, and whether a repost scored higher.

    Returns one row per link shared by at least two stories, with the earliest and highest-scoring
    story. Matching ignores the scheme, `www.`, fragment and trailing slashes.
    """
    return reposted_links(Dataset(spark, data_dir).snapshots)


def run_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories that were resubmitted under nearly the same title.

    Returns one row per story pair whose title keywords have a Jaccard similarity of at least 0.8.
    These would otherwise count as separate news. Titles with fewer than three keywords are excluded.
    """
    data = Dataset(spark, data_dir)
    return similar_titles(data.snapshots, data.stopwords)


def run_repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stories connected by a shared link or title, with their combined points.

    Returns one row per story. Each cluster is identified by its minimum story id, and its points
    measure the total engagement across all submissions of the same news item.
    """
    return repost_clusters(Dataset(spark, data_dir).snapshots)
