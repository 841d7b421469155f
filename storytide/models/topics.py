"""Cluster story titles into topics using spherical k-means on their keyword sets.

The model is a table with one row per keyword, so unlike MLlib's models it needs no vocabulary cap
or feature hashing. Sums use integer arithmetic, so the topics do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.json_values import array_literal
from storytide.operators.corpus import collect_keyword_sets, title_keywords
from storytide.operators.relational import top_per_key
from storytide.operators.silver import latest_stories
from storytide.operators.skew import lookup_join
from storytide.schemas import TableSpec
from storytide.session import materialize, materialize_with_metric
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

NUM_TOPICS = 20
NUM_ITERATIONS = 4
KEYWORDS_PER_TOPIC = 10

# The length of a unit vector in fixed-point arithmetic.
WEIGHT_SCALE = 1_000_000

TOPIC_MODEL = TableSpec(
    "topic_model", "keyword string, weights array<bigint>", key=("keyword",)
)
TOPIC_KEYWORDS = TableSpec(
    "topic_keywords",
    "topic int, rank int, keyword string, weight double",
    key=("topic", "rank"),
)


def _aggregate_per_topic(sql_template: str, topics: int) -> Column:
    """Build an array with one SQL aggregate per topic, substituting the topic index for `{0}`."""
    return F.expr(
        f"array({', '.join(sql_template.format(topic) for topic in range(topics))})"
    )


def _compute_centroids(assignments: DataFrame, topics: int) -> DataFrame:
    """Compute each keyword's weight in the L2-normalised centroid of each topic."""
    term_weight = F.ceil(WEIGHT_SCALE / F.sqrt(F.size("keywords"))).alias("share")
    exploded = assignments.select(
        "topic", term_weight, F.explode("keywords").alias("keyword")
    )
    sums = _aggregate_per_topic("sum(if(topic = {0}, share, 0))", topics).alias("sums")
    totals, squared_norms = materialize_with_metric(
        exploded.groupBy("keyword").agg(sums),
        _aggregate_per_topic(
            "sum(cast(sums[{0}] AS decimal(19, 0)) * sums[{0}])", topics
        ),
    )
    scales = array_literal(
        [WEIGHT_SCALE / math.sqrt(squared_norm or 1) for squared_norm in squared_norms],
        "double",
    )
    weights = F.zip_with("sums", scales, lambda total, scale: F.ceil(total * scale))
    return totals.select("keyword", weights.alias("weights"))


def assign_topics(
    story_keywords: DataFrame, model: DataFrame, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return each story's `keywords` and nearest `topic`, given the output of `title_keywords`."""
    similarities = _aggregate_per_topic("coalesce(sum(weights[{0}]), 0)", topics)
    scored = (
        lookup_join(story_keywords, model, ["keyword"], "left")
        .groupBy("story_id")
        .agg(
            F.collect_list("keyword").alias("keywords"), similarities.alias("closeness")
        )
    )
    nearest_topic = F.array_position("closeness", F.array_max("closeness")) - 1
    return scored.select(
        "story_id", "keywords", nearest_topic.cast("int").alias("topic")
    )


def fit_topics(
    story_keywords: DataFrame,
    topics: int = NUM_TOPICS,
    iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Fit the model table on the output of `title_keywords`, initialising assignments by hash."""
    initial_assignments = collect_keyword_sets(story_keywords).withColumn(
        "topic", F.pmod(F.hash("keywords"), F.lit(topics))
    )
    model = _compute_centroids(initial_assignments, topics)
    for _ in range(iterations):
        model = _compute_centroids(assign_topics(story_keywords, model, topics), topics)
    return model


def get_top_topic_keywords(model: DataFrame, n: int = KEYWORDS_PER_TOPIC) -> DataFrame:
    """Return the top `n` keywords by weight for each topic."""
    entries = model.select("keyword", F.posexplode("weights").alias("topic", "weight"))
    weighted = entries.filter(F.col("weight") > 0).withColumn(
        "weight", F.col("weight") / WEIGHT_SCALE
    )
    return top_per_key(weighted, ["topic"], [F.desc("weight"), "keyword"], n)


def build_story_topics(warehouse: Warehouse) -> DataFrame:
    """Fit a topic model on all titles, save it and its top keywords, and return story topics."""
    stories = latest_stories(warehouse.snapshots.read())
    story_keywords = materialize(title_keywords(stories, warehouse.stopwords.read()))
    model = warehouse.rebuild(TOPIC_MODEL, fit_topics(story_keywords))
    warehouse.rebuild(TOPIC_KEYWORDS, get_top_topic_keywords(model))
    keyword_count = F.size("keywords").alias("keyword_count")
    return assign_topics(story_keywords, model).select(
        "story_id", keyword_count, "topic"
    )


def run_story_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster story titles into twenty topics and assign each story to one.

    Returns one row per story with a keyword in its title. The model and each topic's top keywords
    are saved, so that new stories can be assigned and topics labelled.
    """
    return build_story_topics(Warehouse.scratch(spark, Dataset(spark, data_dir)))
