"""Maintenance of the stopword table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.text import DEFAULT_STOPWORDS
from storytide.operators.corpus import (
    count_daily_keyword_uses,
    default_stopwords,
    tokenize,
    build_trend_corpus,
)
from storytide.operators.timeline import latest_poll_time
from storytide.schemas import STOPWORDS
from storytide.session import materialize_with_metric
from storytide.sources.dataset import Dataset
from storytide.sources.tables import Table
from storytide.sources.warehouse import Warehouse

# A stopword candidate must reach the minimum share of all keyword occurrences on every day of the
# lookback, and the ratio of its highest to lowest daily share must not exceed the maximum variation.
STOPWORD_MIN_SHARE = 0.001
STOPWORD_LOOKBACK_DAYS = 7
STOPWORD_MAX_VARIATION = 1.5


def seed_stopwords(table: Table, extra_df: DataFrame | None = None) -> int:
    """Insert the default stopwords and those in `extra_df`; return the number of new rows."""
    return table.insert_new(default_stopwords(table.spark, extra_df))


def count_stopword_matches(stopwords: DataFrame, comments: DataFrame) -> DataFrame:
    """Count the keyword occurrences that each stopword filters out of the comments."""
    word_counts_df = tokenize(comments).groupBy(F.col("keyword").alias("word")).count()
    matched_df = word_counts_df.join(stopwords, "word", "left_semi")
    return stopwords.join(matched_df, "word", "left").select(
        "word",
        F.col("word").isin(*DEFAULT_STOPWORDS).alias("is_default"),
        F.coalesce("count", F.lit(0)).alias("removed"),
    )


def find_stopword_candidates(
    corpus_df: DataFrame, stopwords: DataFrame, as_of: datetime
) -> DataFrame:
    """Return keywords with a high, stable share of occurrences on each lookback day to `as_of`."""
    daily_counts = [F.col("uses")[day] for day in range(STOPWORD_LOOKBACK_DAYS)]
    counts_df, daily_totals = materialize_with_metric(
        count_daily_keyword_uses(corpus_df, stopwords, as_of, STOPWORD_LOOKBACK_DAYS),
        F.array(*map(F.sum, daily_counts)),
    )
    shares = [
        count / (total or 1)
        for count, total in zip(daily_counts, daily_totals, strict=True)
    ]
    min_share = F.least(*shares)
    max_share = F.greatest(*shares)
    return counts_df.filter(
        (min_share >= STOPWORD_MIN_SHARE)
        & (max_share <= STOPWORD_MAX_VARIATION * min_share)
    ).select(
        F.col("keyword").alias("word"),
        sum(daily_counts).alias("uses"),
        min_share.alias("lowest_share"),
        max_share.alias("highest_share"),
    )


def run_seed_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the default and site-specific stopwords and count the occurrences each one removes.

    Returns one row per word. A stopword with no matches is usually too short, capitalised or padded
    with whitespace, since stopwords are matched exactly against normalized tokens.
    """
    dataset = Dataset(spark, data_dir)
    table = Warehouse.scratch(spark).table(STOPWORDS)
    seed_stopwords(table, dataset.stopwords)
    return count_stopword_matches(table.read(), dataset.comments)


def run_stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new stopwords: keywords with a consistently high daily frequency over the last week.

    Returns one row per word, for manual review before it is passed to `seed_stopwords`. Constant
    usage has a positive spike score, so these words displace real trends from the top five.
    """
    dataset = Dataset(spark, data_dir)
    as_of = latest_poll_time(dataset.snapshots)
    corpus_df = build_trend_corpus(dataset.snapshots, dataset.comments, as_of)
    return find_stopword_candidates(corpus_df, dataset.stopwords, as_of)
