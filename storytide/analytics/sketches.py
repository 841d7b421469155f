"""Approximate analytics using compact, mergeable sketches."""

from __future__ import annotations

import math
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.analytics.keywords import trailing_week_window
from storytide.functions.instants import utc_date
from storytide.operators.corpus import drop_stopwords, tokenize, build_trend_corpus
from storytide.operators.silver import is_comment, latest_linked_stories
from storytide.operators.skew import get_shuffle_partitions
from storytide.operators.timeline import latest_poll_time
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import TableSpec
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

FREQUENT_SHARE = 0.001

# 2^13 registers give a standard error of about 1.1%. Small sets take far less space.
AUTHOR_SKETCH_BITS = 13

# The quantile rank error is at most a domain's story count divided by this value.
QUANTILE_ACCURACY = 2000

# Each Bloom filter block takes 48 bytes for 14 ids, with a false positive rate of about 0.1%.
BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
IDS_PER_BLOCK = 14

KEYWORD_AUTHORS = TableSpec(
    "keyword_authors",
    "keyword string, submitted_date date, sketch binary",
    key=("keyword", "submitted_date"),
)
COMMENT_BLOOM_FILTER = TableSpec(
    "comment_filter",
    "block bigint, blocks bigint, "
    + ", ".join(f"{word} bigint" for word in BLOOM_WORD_COLUMNS),
    key=("block",),
)


def approx_trending_keywords(
    corpus: DataFrame,
    stopwords: DataFrame,
    share: float = FREQUENT_SHARE,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Find keywords with more than `share` of recent occurrences, using fixed memory.

    A single pass over the output of `build_trend_corpus` builds a frequent-items sketch per period.
    The count error is below a quarter of `share`, so a threshold at three quarters of `share` gives
    no false negatives and excludes all keywords below half of `share`.
    """
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(4 / share)
    tokens = drop_stopwords(
        tokenize(corpus.select("is_recent", "text"), rules=rules), stopwords
    )
    # Merge sketches in two stages so that no task receives one from every input partition.
    merge_bucket = F.spark_partition_id() % math.isqrt(
        get_shuffle_partitions(corpus.sparkSession)
    )
    sketch = F.expr(f"approx_top_k_accumulate(keyword, {max_tracked})")
    partial_sketches = (
        tokens.withColumn("merger", merge_bucket)
        .groupBy("is_recent", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("uses"))
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    merged = partial_sketches.groupBy("is_recent").agg(
        F.expr(top_k_expr).alias("items"), F.sum("uses").alias("uses")
    )
    is_recent = F.col("is_recent")
    count = F.col("count")
    estimates = (
        merged.select("is_recent", "uses", F.inline("items"))
        .filter(~is_recent | (count > F.col("uses") * (0.75 * share)))
        .groupBy(F.col("item").alias("keyword"))
        .agg(
            F.sum(F.when(is_recent, count).otherwise(0)).alias("recent_estimate"),
            F.sum(F.when(~is_recent, count).otherwise(0)).alias("baseline_estimate"),
        )
    )
    spike_score = rules.spike_score(
        F.col("recent_estimate"), F.col("baseline_estimate")
    )
    return estimates.filter(F.col("recent_estimate") > 0).withColumn(
        "spike_estimate", spike_score
    )


def daily_author_sketches(comments: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct authors per keyword and UTC date."""
    authored_comments = comments.filter(F.col("author").isNotNull()).select(
        utc_date("submitted_at").alias("submitted_date"),
        F.xxhash64("author").alias("author"),
        "text",
    )
    tokens = drop_stopwords(tokenize(authored_comments, distinct=True), stopwords)
    sketch = F.hll_sketch_agg("author", AUTHOR_SKETCH_BITS)
    return tokens.groupBy("keyword", "submitted_date").agg(sketch.alias("sketch"))


def keyword_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct author counts per keyword and date."""
    weekly_sketch = F.hll_union_agg("sketch").over(trailing_week_window())
    return sketches.select(
        "keyword",
        "submitted_date",
        F.hll_sketch_estimate("sketch").alias("authors_day"),
        F.hll_sketch_estimate(weekly_sketch).alias("authors_7d"),
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `authors` per keyword over an inclusive date range from daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("submitted_date").between(start_date, end_date)
    )
    author_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_in_range.groupBy("keyword").agg(author_count.alias("authors"))


def approx_score_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each domain's latest story scores."""
    quantiles = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    )
    stories = latest_linked_stories(snapshots)
    return stories.groupBy("domain").agg(F.count("*").alias("stories"), *quantile_cols)


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("comment_id"), F.lit(num_blocks))


def _bloom_bit_mask(word: str) -> Column:
    """Return the mask of the two bits that a comment id sets in one word of its block."""
    digest = F.hash("comment_id", F.lit(word))
    one = F.lit(1).cast("long")
    low, high = (F.shiftright(digest, shift).bitwiseAND(63) for shift in (0, 6))
    return F.call_function("shiftleft", one, low).bitwiseOR(
        F.call_function("shiftleft", one, high)
    )


def comment_filter(comments: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the comment ids, with one row per block.

    The filter is a table, built by an aggregation and probed by a join, so unlike Spark's built-in
    Bloom filter it never has to fit in a single process's memory.
    """
    num_blocks = comments.count() // IDS_PER_BLOCK + 1
    word_aggs = (
        F.bit_or(_bloom_bit_mask(word)).alias(word) for word in BLOOM_WORD_COLUMNS
    )
    blocks = comments.groupBy(_bloom_block_index(num_blocks).alias("block")).agg(
        *word_aggs
    )
    return blocks.withColumn("blocks", F.lit(num_blocks))


def probe_comment_filter(candidates: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_stored`, which is false only if a row's `comment_id` is definitely new."""
    num_blocks = bloom_filter.agg(F.max("blocks")).first()[0] or 1
    masks = {word: _bloom_bit_mask(word) for word in BLOOM_WORD_COLUMNS}
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) == mask for word, mask in masks.items())
    )
    probed = candidates.withColumn("block", _bloom_block_index(num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return probed.select(
        *candidates.columns, all_bits_set.eqNullSafe(True).alias("maybe_stored")
    )


def run_approx_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent recent keywords and their spike scores in fixed memory.

    Returns one row per keyword with roughly 0.1% or more of recent occurrences. Individual tokens
    are never shuffled, which makes this a cheap preview of `trending_keywords`.
    """
    data = Dataset(spark, data_dir)
    corpus = build_trend_corpus(
        data.snapshots, data.comments, latest_poll_time(data.snapshots)
    )
    return approx_trending_keywords(corpus, data.stopwords)


def run_approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily author sketches and estimate how many people used each keyword.

    Returns one row per keyword and UTC date, with daily and trailing seven-day distinct commenter
    counts, to distinguish a broad trend from a single prolific author. Use `estimate_reach_between`
    for other date ranges.
    """
    data = Dataset(spark, data_dir)
    sketches = daily_author_sketches(data.comments, data.stopwords)
    return keyword_reach(Warehouse.scratch(spark).rebuild(KEYWORD_AUTHORS, sketches))


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and high percentiles of story scores per domain.

    Returns one row per domain, using each story's latest score. A few outliers dominate a domain's
    mean score, so quantiles better describe how its links typically perform.
    """
    return approx_score_quantiles(Dataset(spark, data_dir).snapshots)


def run_seen_comment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored comment ids and check the raw comments against it.

    Returns one row per raw comment id. If `maybe_stored` is false the comment is definitely new, so
    only the remaining ids need a lookup in the comment table.
    """
    data = Dataset(spark, data_dir)
    fetches_by_id = data.bronze.filter(is_comment()).groupBy(
        F.col("entity_id").alias("comment_id")
    )
    bloom_filter = Warehouse.scratch(spark).rebuild(
        COMMENT_BLOOM_FILTER, comment_filter(data.comments)
    )
    return probe_comment_filter(
        fetches_by_id.agg(F.count("*").alias("fetches")), bloom_filter
    )
