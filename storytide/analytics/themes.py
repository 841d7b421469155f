"""Keyword co-occurrence in titles, and community detection to group keywords into themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.corpus import collect_keyword_sets, title_keywords
from storytide.operators.graphs import detect_communities
from storytide.operators.silver import latest_stories
from storytide.operators.skew import lookup_join, get_shuffle_partitions
from storytide.session import materialize
from storytide.sources.dataset import Dataset

MIN_SHARED_TITLES = 3

# Left-side keywords per slice. Slicing spreads pair generation for long titles across tasks.
SLICE_LENGTH = 32


def _title_counts(occurrences: DataFrame, min_titles: int) -> DataFrame:
    counts = occurrences.groupBy("keyword").agg(F.count("*").alias("titles"))
    return counts.filter(F.col("titles") >= min_titles)


def count_keyword_pairs(
    occurrences: DataFrame, min_titles: int = MIN_SHARED_TITLES
) -> DataFrame:
    """Count pairs from `title_keywords` that co-occur in at least `min_titles` titles, as `together`.

    Pairs are generated within each title, never across stories. Keywords below the threshold are
    pruned first, and identical keyword sets are expanded once and weighted by their frequency.
    """
    frequent = lookup_join(
        occurrences, _title_counts(occurrences, min_titles), ["keyword"], "left_semi"
    )
    keyword_sets = (
        collect_keyword_sets(frequent)
        .groupBy("keywords")
        .agg(F.count("*").alias("copies"))
    )
    length = F.size("keywords")
    slices = (
        keyword_sets.withColumn(
            "start", F.explode(F.sequence(F.lit(1), length, F.lit(SLICE_LENGTH)))
        )
        .select("copies", F.slice("keywords", F.col("start"), length).alias("keywords"))
        .repartition(get_shuffle_partitions(occurrences.sparkSession), "keywords")
    )
    left_keywords = F.posexplode(F.slice("keywords", 1, SLICE_LENGTH)).alias(
        "position", "keyword_a"
    )
    right_keywords = F.explode(
        F.slice("keywords", F.col("position") + 2, length)
    ).alias("keyword_b")
    return (
        slices.select("*", left_keywords)
        .select("copies", "keyword_a", right_keywords)
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= min_titles)
    )


def keyword_pairs(
    snapshots: DataFrame, stopwords: DataFrame, min_titles: int = MIN_SHARED_TITLES
) -> DataFrame:
    """Return co-occurring title keywords with their `lift`: observed over expected co-occurrence."""
    story_count = snapshots.select("story_id").distinct().count()
    occurrences = materialize(title_keywords(latest_stories(snapshots), stopwords))
    pairs = count_keyword_pairs(occurrences, min_titles)
    for side in "ab":
        counts = _title_counts(occurrences, min_titles).toDF(
            f"keyword_{side}", f"titles_{side}"
        )
        pairs = lookup_join(pairs, counts, [f"keyword_{side}"])
    count_product = F.col("titles_a").cast("double") * F.col("titles_b")
    lift = (F.col("together") * float(story_count) / count_product).alias("lift")
    return pairs.select(
        "keyword_a", "keyword_b", "together", "titles_a", "titles_b", lift
    )


def keyword_communities(snapshots: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Group co-occurring title keywords into communities, each named after its minimum keyword."""
    occurrences = materialize(title_keywords(latest_stories(snapshots), stopwords))
    members = detect_communities(
        count_keyword_pairs(occurrences).toDF("source", "target", "weight")
    )
    community_names = members.groupBy("label").agg(F.min("node").alias("community"))
    labelled = lookup_join(members, community_names, ["label"])
    return labelled.select(F.col("node").alias("keyword"), "community", "degree")


def run_keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keywords that co-occur in titles.

    Returns one row per pair that appears in at least three titles. A `lift` well above 1 indicates
    that the keywords share a topic and are not just individually frequent.
    """
    data = Dataset(spark, data_dir)
    return keyword_pairs(data.snapshots, data.stopwords)


def run_keyword_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group title keywords into themes.

    Returns one row per keyword in `keyword_pairs`, with its community, so that trends can be
    analysed by topic instead of by individual keyword.
    """
    data = Dataset(spark, data_dir)
    return keyword_communities(data.snapshots, data.stopwords)
