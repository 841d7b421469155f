"""Build a text corpus from titles and comments and extract its keywords."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import DAY, MICROSECOND, elapsed
from storytide.functions.text import (
    DEFAULT_STOPWORDS,
    is_keyword,
    run_bounds,
    split_words,
)
from storytide.operators.relational import filter_by_time_range
from storytide.operators.silver import latest_stories
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import STOPWORDS
from storytide.session import create_local_dataframe


def default_stopwords(spark: SparkSession, extra: DataFrame | None = None) -> DataFrame:
    """Return the distinct union of the default stopwords and the `word` column of `extra`."""
    defaults = create_local_dataframe(
        spark, [(word,) for word in DEFAULT_STOPWORDS], STOPWORDS.ddl
    )
    return (
        defaults
        if extra is None
        else defaults.unionByName(extra.select("word")).distinct()
    )


def build_text_corpus(
    snapshots: DataFrame, comments: DataFrame, may_copy: bool = True
) -> DataFrame:
    """Union each story's latest title with all comments, equally weighted, keeping duplicates."""

    def to_corpus_schema(
        df: DataFrame, source: str, id_column: str, text_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("item_id"),
            "story_id",
            "submitted_at",
            F.col(text_column).alias("text"),
        )

    titles = to_corpus_schema(
        latest_stories(snapshots, may_copy), "title", "story_id", "title"
    )
    return titles.unionByName(
        to_corpus_schema(comments, "comment", "comment_id", "text")
    )


def build_trend_corpus(
    snapshots: DataFrame,
    comments: DataFrame,
    as_of: datetime,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the corpus at `as_of`, with an `is_recent` flag based on submission time.

    Includes stories polled within the lookback, regardless of age, and comments submitted within
    it. Submission time has no upper bound because items can be posted while a poll is running.
    """
    since = as_of - rules.lookback
    polled = filter_by_time_range(snapshots, "polled_at", since, as_of)
    texts = build_text_corpus(
        polled, filter_by_time_range(comments, "submitted_at", since), may_copy=False
    )
    return texts.withColumn("is_recent", F.col("submitted_at") >= as_of - rules.recent)


def tokenize(
    texts: DataFrame,
    column: str = "text",
    distinct: bool = False,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Explode a text column into `keyword` rows, deduplicated within each text if `distinct`."""
    tokens = split_words(column, rules.separators)
    keyword = F.explode(F.array_distinct(tokens) if distinct else tokens)
    exploded = texts.withColumn("keyword", keyword).drop(column)
    return exploded.filter(is_keyword(F.col("keyword"), rules.min_keyword_length))


def count_keyword_occurrences(
    texts: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Explode `text` into one row per distinct `keyword`, with its number of `occurrences`.

    Words are sorted and counted within each row, so no shuffle is needed.
    """
    sorted_words = F.col("_words")
    bounds = F.col("_bounds")

    def encode_run(end: Column, index: Column) -> Column:
        start = F.get(bounds, index)
        return F.struct(
            F.get(sorted_words, start).alias("keyword"),
            (end - start).alias("occurrences"),
        )

    return (
        texts.withColumn("_words", F.sort_array(split_words("text", rules.separators)))
        .withColumn("_bounds", run_bounds(sorted_words))
        .select(
            "*", F.inline(F.transform(F.slice(bounds, 2, F.size(bounds)), encode_run))
        )
        .drop("text", "_words", "_bounds")
        .filter(is_keyword(F.col("keyword"), rules.min_keyword_length))
    )


def drop_stopwords(
    df: DataFrame, stopwords: DataFrame, column: str = "keyword"
) -> DataFrame:
    """Drop rows whose `column` is a stopword. Stopwords are matched exactly as stored.

    Spark broadcasts the stopwords only if the list is small. Apply this after aggregating where
    possible, so that frequent words do not skew the join when the list is too large to broadcast.
    """
    stopword_keys = stopwords.select(F.col("word").alias("_stopword"))
    return df.join(stopword_keys, F.col(column) == F.col("_stopword"), "left_anti")


def count_daily_keyword_uses(
    texts: DataFrame, stopwords: DataFrame, end: datetime, days: int
) -> DataFrame:
    """Count each `keyword` per 24-hour period before `end`, as a `uses` array, latest first."""
    in_range = filter_by_time_range(
        texts, "submitted_at", end - days * DAY, end - MICROSECOND
    )
    day = F.ceil(elapsed("submitted_at", F.lit(end), DAY)).alias("day")
    counts = F.array(
        *(F.count_if(F.col("day") == days_ago) for days_ago in range(1, days + 1))
    )
    series = (
        tokenize(in_range.select(day, "text"))
        .groupBy("keyword")
        .agg(counts.alias("uses"))
    )
    return drop_stopwords(series, stopwords)


def title_keywords(stories: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return one row per story and distinct title keyword."""
    story_keywords = tokenize(
        stories.select("story_id", "title"), "title", distinct=True
    )
    return drop_stopwords(story_keywords, stopwords)


def collect_keyword_sets(story_keywords: DataFrame) -> DataFrame:
    """Collect `title_keywords` into one sorted array per story, bounded by the title's length."""
    return story_keywords.groupBy("story_id").agg(
        F.sort_array(F.collect_list("keyword")).alias("keywords")
    )
