"""Reports on keywords in titles and comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storytide.functions.instants import utc_date
from storytide.functions.text import is_keyword, to_bigrams, split_adjacent_words
from storytide.operators.corpus import (
    drop_stopwords,
    count_keyword_occurrences,
    build_text_corpus,
    tokenize,
    build_trend_corpus,
)
from storytide.operators.relational import global_top_n, top_per_key
from storytide.operators.timeline import latest_poll_time
from storytide.operators.trends import (
    TOP_N,
    keyword_counts,
    period_counts,
    with_spike_score,
)
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import TableSpec
from storytide.session import materialize, materialize_with_metric
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

TOP_SURPRISE_KEYWORDS = 50

KEYWORD_INDEX = TableSpec(
    "keyword_index",
    "keyword string, source string, item_id bigint, story_id bigint, submitted_at timestamp, "
    "occurrences bigint",
    key=("keyword", "source", "item_id"),
)


def build_keyword_index(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the inverted index from keywords to titles and comments.

    Rows are clustered and sorted by keyword, so a search skips nearly all of the data. Only a
    skewed keyword too large for one task is split across multiple files.
    """
    texts = build_text_corpus(warehouse.snapshots.read(), warehouse.comments.read())
    postings = count_keyword_occurrences(texts, warehouse.rules)
    clustered = drop_stopwords(postings, warehouse.stopwords.read()).hint(
        "rebalance", "keyword"
    )
    return warehouse.rebuild(KEYWORD_INDEX, clustered.sortWithinPartitions("keyword"))


def search(warehouse: Warehouse, keyword: str) -> DataFrame:
    """Return the index entries for titles and comments that contain `keyword`."""
    return (
        warehouse.versioned_table(KEYWORD_INDEX)
        .read()
        .filter(F.col("keyword") == keyword)
    )


def trailing_week_window() -> WindowSpec:
    """Return a per-keyword window over `submitted_date` and the six preceding calendar days."""
    return (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("submitted_date"))
        .rangeBetween(-6, 0)
    )


def keyword_daily_series(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute occurrences, daily share and rolling seven-day total per keyword and UTC day."""
    dated_texts = texts.select(utc_date("submitted_at").alias("submitted_date"), "text")
    counts = (
        count_keyword_occurrences(dated_texts)
        .groupBy("keyword", "submitted_date")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("text_count")
        )
    )
    daily = materialize(drop_stopwords(counts, stopwords))
    # Safe to broadcast: one small row per date, so under four million rows at any corpus size.
    totals = F.broadcast(
        daily.groupBy("submitted_date").agg(F.sum("occurrences").alias("total"))
    )
    return daily.join(totals, "submitted_date").select(
        *daily.columns,
        (F.col("occurrences") / F.col("total")).alias("day_share"),
        F.sum("occurrences").over(trailing_week_window()).alias("occurrences_7d"),
    )


def emerging_keywords(
    texts: DataFrame, stopwords: DataFrame, since: datetime
) -> DataFrame:
    """Return keywords first used at or after `since`, with their first story and usage counts."""
    # Older occurrences only exclude a keyword, so collapse them into one row before the shuffle.
    recent_story_id = F.when(F.col("submitted_at") >= since, F.col("story_id"))
    per_story = (
        tokenize(texts.withColumn("story_id", recent_story_id))
        .groupBy("keyword", "story_id")
        .agg(F.count("*").alias("uses"), F.min("submitted_at").alias("used_at"))
    )
    first_occurrence = F.min(F.struct("used_at", "story_id"))
    keywords = per_story.groupBy("keyword").agg(
        F.sum("uses").alias("occurrences"),
        F.count("*").alias("stories"),
        first_occurrence["used_at"].alias("first_used_at"),
        first_occurrence["story_id"].alias("first_story_id"),
    )
    return drop_stopwords(keywords.filter(F.col("first_used_at") >= since), stopwords)


def trending_phrases(
    texts: DataFrame, stopwords: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Compute spike scores for keyword bigrams in the output of `build_trend_corpus`."""
    tokenized = texts.withColumn(
        "pieces", split_adjacent_words("text", rules.separators)
    )
    min_length = rules.min_keyword_length
    counts = (
        tokenized.select("is_recent", F.inline(to_bigrams(F.col("pieces"))))
        .filter(
            is_keyword(F.col("previous"), min_length)
            & is_keyword(F.col("word"), min_length)
        )
        .groupBy("previous", "word")
        .agg(*period_counts())
    )
    filtered = drop_stopwords(
        drop_stopwords(counts, stopwords, "previous"), stopwords, "word"
    )
    phrase = F.concat_ws(" ", "previous", "word").alias("phrase")
    return with_spike_score(
        filtered.select(phrase, "recent_count", "baseline_count"), rules
    )


def trending_keyword_stories(
    texts: DataFrame,
    stopwords: DataFrame,
    n: int = TOP_N,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top `n` stories by recent mentions for each spiking keyword.

    `texts` is the output of `build_trend_corpus`.
    """
    story = F.col("story_id")
    mentions = F.col("mentions")
    tokens = tokenize(
        texts.withColumn("story_id", F.when(F.col("is_recent"), story)), rules=rules
    )
    # The row with a null story_id holds the keyword's baseline count.
    counts = tokens.groupBy("keyword", "story_id").agg(F.count("*").alias("mentions"))
    per_story = drop_stopwords(counts, stopwords)
    totals = per_story.groupBy("keyword").agg(
        F.sum(F.when(story.isNotNull(), mentions).otherwise(0)).alias("recent_count"),
        F.sum(F.when(story.isNull(), mentions).otherwise(0)).alias("baseline_count"),
    )
    spiking_keywords = with_spike_score(totals, rules).filter(F.col("spike_score") > 0)
    top_stories = top_per_key(
        per_story, ["keyword"], [story.isNull(), mentions.desc(), story], n
    )
    mention_share = (mentions / F.col("recent_count")).alias("mention_share")
    keyword_stories = top_stories.filter(story.isNotNull()).join(
        spiking_keywords, "keyword"
    )
    return keyword_stories.select(
        "keyword", "rank", "story_id", "mentions", mention_share
    )


def keyword_surprise(counts: DataFrame, n: int = TOP_SURPRISE_KEYWORDS) -> DataFrame:
    """Return the `n` keywords from `keyword_counts` with the most significant rise in share.

    The spike score grows with word frequency, so common words dominate it on high-volume days. This
    instead ranks by the log-likelihood ratio of the recent versus baseline share (Dunning, 1993).
    """
    count_cols = ("recent_count", "baseline_count")
    totals_expr = F.array(*(F.coalesce(F.sum(name), F.lit(0)) for name in count_cols))
    counts, totals = materialize_with_metric(counts, totals_expr)
    occurrences = F.col("recent_count") + F.col("baseline_count")
    expected = [
        occurrences * float(total) / float(sum(totals) or 1) for total in totals
    ]
    terms = (
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected_count)
        ).otherwise(0)
        for name, expected_count in zip(count_cols, expected)
    )
    scored = counts.withColumns(
        {"expected_count": expected[0], "surprise": 2 * sum(terms)}
    )
    return global_top_n(
        scored.filter(F.col("recent_count") > expected[0]), "surprise", "keyword", n
    )


def _build_latest_trend_corpus(data: Dataset) -> DataFrame:
    return build_trend_corpus(
        data.snapshots, data.comments, latest_poll_time(data.snapshots)
    )


def run_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index over all titles and comments.

    One row per keyword and text containing it, with the occurrence count. The index is stored as a
    table that `search` reads to drill down from a trend to its source posts.
    """
    return build_keyword_index(Warehouse.scratch(spark, Dataset(spark, data_dir)))


def run_keyword_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily usage time series for every keyword.

    One row per keyword and UTC date on which it occurs. The daily share and seven-day total
    distinguish real growth from a high-volume day.
    """
    data = Dataset(spark, data_dir)
    return keyword_daily_series(
        build_text_corpus(data.snapshots, data.comments), data.stopwords
    )


def run_emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keywords that were first used in the last 24 hours.

    One row per keyword absent from all older texts, with the story it first appeared in and its
    story count. These keywords are still too rare to rank highly by spike score.
    """
    data = Dataset(spark, data_dir)
    since = latest_poll_time(data.snapshots) - DEFAULT_RULES.recent
    return emerging_keywords(
        build_text_corpus(data.snapshots, data.comments), data.stopwords, since
    )


def run_trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams from the last 24 hours against the weekly baseline.

    One row per recently used pair of adjacent keywords, scored like a single keyword. This surfaces
    names and topics whose individual words do not stand out.
    """
    data = Dataset(spark, data_dir)
    return trending_phrases(_build_latest_trend_corpus(data), data.stopwords)


def run_trending_keyword_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five stories with the most recent-window mentions of each spiking keyword.

    One row per keyword and rank. A `mention_share` near 1 means that the spike comes from a single
    discussion rather than a trend.
    """
    data = Dataset(spark, data_dir)
    return trending_keyword_stories(_build_latest_trend_corpus(data), data.stopwords)


def run_keyword_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 50 keywords with the most statistically significant recent increase.

    One row per rank, with the keyword's expected recent count given its overall share.
    """
    data = Dataset(spark, data_dir)
    return keyword_surprise(
        keyword_counts(_build_latest_trend_corpus(data), data.stopwords)
    )
