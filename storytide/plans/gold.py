"""Silver-to-gold jobs for a single poll."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators import trends
from storytide.operators.relational import filter_by_time_range
from storytide.operators.silver import validate_bronze_rows, is_comment, story_comments
from storytide.operators.timeline import Poll, latest_poll, latest_poll_time
from storytide.schemas import DOMAIN_STATS, STORY_VELOCITY, TRENDING_KEYWORDS
from storytide.session import run_concurrently
from storytide.sources.dataset import Dataset
from storytide.sources.tables import Table
from storytide.sources.warehouse import Warehouse

KEYWORDS_WITH_RUN = TRENDING_KEYWORDS.extended("added_by_run int")


def _store(table: Table, df: DataFrame, poll: Poll) -> int:
    return table.insert_new(df, F.col("poll_id") == poll.poll_id, {poll.at.date()})


def _compute_poll_keywords(
    warehouse: Warehouse, poll: Poll, as_known: bool = False
) -> DataFrame:
    since = poll.at - warehouse.rules.lookback
    snapshots = warehouse.snapshots.read(since, poll.at)
    comments = warehouse.comments.read(since)
    if as_known:
        comments = filter_by_time_range(comments, "first_polled_at", until=poll.at)
    stopwords = warehouse.stopwords.read()
    return poll.label(
        trends.trending_keywords(
            snapshots, comments, stopwords, poll.at, warehouse.rules
        )
    )


def store_trending_keywords(
    warehouse: Warehouse, poll: Poll, as_known: bool = False
) -> int:
    """Insert a poll's keyword scores into gold and return the inserted count.

    If `as_known` is set, comments first fetched by later polls are excluded.
    """
    return _store(
        warehouse.keywords, _compute_poll_keywords(warehouse, poll, as_known), poll
    )


def store_keyword_run(warehouse: Warehouse, poll: Poll, run: int) -> int:
    """Insert scores like `store_trending_keywords`, tagging each new row with the run number."""
    keywords = _compute_poll_keywords(warehouse, poll).withColumn(
        "added_by_run", F.lit(run)
    )
    return _store(warehouse.table(KEYWORDS_WITH_RUN), keywords, poll)


def store_story_velocity(warehouse: Warehouse, poll: Poll) -> int:
    """Insert a poll's story velocities into gold and return the inserted count."""
    snapshots = warehouse.snapshots.read(poll.at - warehouse.rules.recent, poll.at)
    velocities = poll.label(trends.story_velocity(snapshots, poll.at, warehouse.rules))
    return _store(warehouse.velocity, velocities, poll)


def store_domain_stats(warehouse: Warehouse, poll: Poll) -> int:
    """Insert a poll's domain statistics into gold and return the inserted count."""
    snapshots = warehouse.snapshots.read(poll.at - warehouse.rules.lookback, poll.at)
    stats = poll.label(trends.domain_stats(snapshots, poll.at, warehouse.rules))
    return _store(
        warehouse.domains, trends.with_recent_window(stats, warehouse.rules), poll
    )


def store_gold(
    warehouse: Warehouse, poll: Poll, as_known: bool = False
) -> dict[str, int]:
    """Run all three analyses for a poll and return inserted counts per table."""
    analyses = {
        TRENDING_KEYWORDS.name: partial(
            store_trending_keywords, warehouse, poll, as_known
        ),
        STORY_VELOCITY.name: partial(store_story_velocity, warehouse, poll),
        DOMAIN_STATS.name: partial(store_domain_stats, warehouse, poll),
    }
    return run_concurrently(warehouse.spark, analyses)


def _prepare_latest_poll(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Poll]:
    dataset = Dataset(spark, data_dir)
    return Warehouse.scratch(spark, dataset), latest_poll(dataset.snapshots)


def run_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords from the last 24 hours against the weekly baseline and store the result.

    One row per keyword used recently in a title or comment, as of the latest poll. `spike_score` is
    its recent hourly rate minus its earlier mentions per hour of the week, so it is high for
    keywords with a sudden rise in mentions.
    """
    warehouse, poll = _prepare_latest_poll(spark, data_dir)
    store_trending_keywords(warehouse, poll)
    return warehouse.keywords.read()


def run_story_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute story velocity over the last 24 hours and store the result.

    One row per story with at least two snapshots in that window, as of the latest poll. Points and
    comments gained are divided by the story's age, which favours newer stories.
    """
    warehouse, poll = _prepare_latest_poll(spark, data_dir)
    store_story_velocity(warehouse, poll)
    return warehouse.velocity.read()


def run_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's story count and trend over the last 24 hours and store the result.

    One row per domain with a recently submitted story, as of the latest poll, with the mean of
    those stories' latest scores. A domain is `rising` or `falling` if its hourly story rate differs
    from the weekly baseline by more than 10%.
    """
    warehouse, poll = _prepare_latest_poll(spark, data_dir)
    store_domain_stats(warehouse, poll)
    return warehouse.domains.read()


def run_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five keywords by spike score as of the latest poll.

    Computes `trending_keywords` without storing it. Ties are broken by keyword, ascending.
    """
    dataset = Dataset(spark, data_dir)
    as_of = latest_poll_time(dataset.snapshots)
    keywords = trends.trending_keywords(
        dataset.snapshots, dataset.comments, dataset.stopwords, as_of
    )
    return trends.top_keywords(keywords)


def run_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five stories by score velocity as of the latest poll.

    Computes `story_velocity` without storing it. Ties are broken by story id, ascending.
    """
    snapshots = Dataset(spark, data_dir).snapshots
    return trends.top_stories(
        trends.story_velocity(snapshots, latest_poll_time(snapshots))
    )


def run_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five domains by recent story count as of the latest poll.

    Computes `domain_stats` without storing it. The trend label is included but does not affect the
    ranking. Ties are broken by domain, ascending.
    """
    snapshots = Dataset(spark, data_dir).snapshots
    return trends.top_domains(
        trends.domain_stats(snapshots, latest_poll_time(snapshots))
    )


def run_gold_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest poll's keywords, load late-arriving comments and insert any new keywords.

    Published scores are never updated, even if the late comments contain their keywords.
    """
    warehouse, poll = _prepare_latest_poll(spark, data_dir)
    store_keyword_run(warehouse, poll, run=1)
    pending_comments = story_comments(
        validate_bronze_rows(Dataset(spark, data_dir).bronze.filter(is_comment()))
    )
    warehouse.comments.insert_new(
        filter_by_time_range(pending_comments, "submitted_at", until=poll.at)
    )
    store_keyword_run(warehouse, poll, run=2)
    return warehouse.table(KEYWORDS_WITH_RUN).read().drop("computed_at")
