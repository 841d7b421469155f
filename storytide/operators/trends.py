"""Point-in-time keyword trends, story velocity and domain statistics, with top-N rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.instants import HOUR, elapsed, to_micros
from storytide.operators.corpus import drop_stopwords, tokenize, build_trend_corpus
from storytide.operators.relational import filter_by_time_range, global_top_n
from storytide.operators.silver import latest_linked_stories
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import POLL_ORDER

TOP_N = 5


def period_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count recent and baseline rows based on `is_recent`."""
    is_recent = F.col("is_recent")
    return F.count_if(is_recent).alias("recent_count"), F.count_if(~is_recent).alias(
        "baseline_count"
    )


def keyword_counts(
    corpus: DataFrame, stopwords: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Count each keyword's recent and baseline occurrences, including repeats within a text."""
    counts = tokenize(corpus, rules=rules).groupBy("keyword").agg(*period_counts())
    return drop_stopwords(counts, stopwords)


def with_spike_score(counts: DataFrame, rules: TrendRules = DEFAULT_RULES) -> DataFrame:
    """Filter to rows with recent occurrences and add `spike_score`, which may be negative."""
    recent_count = F.col("recent_count")
    baseline_count = F.col("baseline_count")
    return counts.filter(recent_count > 0).withColumn(
        "spike_score", rules.spike_score(recent_count, baseline_count)
    )


def trending_keywords(
    snapshots: DataFrame,
    comments: DataFrame,
    stopwords: DataFrame,
    as_of: datetime,
    rules: TrendRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each keyword in the recent window against its own baseline."""
    corpus = build_trend_corpus(snapshots, comments, as_of, rules)
    return with_spike_score(keyword_counts(corpus, stopwords, rules), rules)


def get_first_and_last_readings(
    snapshots: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Return each story's `first` and `last` metrics, earliest `submitted_at` and snapshot count."""
    metrics = F.struct(*POLL_ORDER, "score", "comment_count")
    return snapshots.groupBy("story_id", *extra_group_cols).agg(
        F.min(metrics).alias("first"),
        F.max(metrics).alias("last"),
        F.min("submitted_at").alias("submitted_at"),
        F.count("*").alias("snapshots"),
    )


def with_hourly_rates(
    story_metrics: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to stories with at least two snapshots and add points and comments gained per hour.

    The denominator is the story's age at its last snapshot, not the time between snapshots.
    """
    age_hours = F.greatest(
        elapsed("submitted_at", "last.polled_at", HOUR), F.lit(rules.min_age_hours)
    )

    def compute_rate(field: str) -> Column:
        return (
            F.col(f"last.{field}").cast("long") - F.col(f"first.{field}")
        ) / age_hours

    return story_metrics.filter(F.col("snapshots") >= 2).withColumns(
        {
            "points_per_hour": compute_rate("score"),
            "comments_per_hour": compute_rate("comment_count"),
        }
    )


def story_velocity(
    snapshots: DataFrame, as_of: datetime, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Compute points and comments per hour for stories seen at least twice in the recent window."""
    recent_snapshots = filter_by_time_range(
        snapshots, "polled_at", as_of - rules.recent, as_of
    )
    rates = with_hourly_rates(get_first_and_last_readings(recent_snapshots), rules)
    return rates.select("story_id", "points_per_hour", "comments_per_hour")


def count_domain_stories(
    stories: DataFrame, as_of: datetime, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Count recent and baseline stories per domain, and sum the scores of the recent stories."""
    flagged = stories.withColumn(
        "is_recent", F.col("submitted_at") >= as_of - rules.recent
    )
    recent_points = F.sum(F.when(F.col("is_recent"), F.col("score"))).alias(
        "recent_points"
    )
    return flagged.groupBy("domain").agg(*period_counts(), recent_points)


def with_trend_direction(
    counts: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Derive trend statistics from domain counts, dropping domains with no recent stories."""
    recent_count = F.col("recent_count")
    stat_cols = {
        "story_count": recent_count.cast("int"),
        "avg_score": F.col("recent_points") / recent_count,
        "trend_direction": rules.direction(recent_count, F.col("baseline_count")),
    }
    stats_df = counts.filter(recent_count > 0).withColumns(stat_cols)
    return stats_df.drop("recent_count", "baseline_count", "recent_points")


def domain_stats(
    snapshots: DataFrame, as_of: datetime, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each domain's recent story count, their average latest score and trend direction."""
    lookback_snapshots = filter_by_time_range(
        snapshots, "polled_at", as_of - rules.lookback, as_of
    )
    stories = latest_linked_stories(lookback_snapshots, may_copy=False)
    return with_trend_direction(count_domain_stories(stories, as_of, rules), rules)


def with_recent_window(df: DataFrame, rules: TrendRules = DEFAULT_RULES) -> DataFrame:
    """Add the bounds of the recent window that ends at `computed_at`."""
    window_start = F.timestamp_micros(
        F.unix_micros("computed_at") - to_micros(rules.recent)
    )
    return df.withColumns(
        {"window_start": window_start, "window_end": F.col("computed_at")}
    )


def top_keywords(keywords: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return a single poll's top `n` keywords by spike score."""
    return global_top_n(
        keywords.select("keyword", "spike_score"), "spike_score", "keyword", n
    )


def top_stories(velocity: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return a single poll's top `n` stories by points per hour."""
    rates = velocity.select("story_id", "points_per_hour")
    return global_top_n(rates, "points_per_hour", "story_id", n)


def top_domains(domains: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return a single poll's top `n` domains by recent story count, regardless of trend."""
    counts = domains.select("domain", "story_count", "trend_direction")
    return global_top_n(counts, "story_count", "domain", n)
