"""Point-in-time backfills from silver to gold for batches of polls."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storytide.operators.history import (
    compute_domain_intervals,
    compute_keyword_intervals,
    explode_to_polls,
    compute_velocity_intervals,
)
from storytide.operators.timeline import Timeline, get_stored_polls, paginate_polls
from storytide.operators.trends import with_recent_window
from storytide.plans.gold import (
    store_domain_stats,
    store_story_velocity,
    store_trending_keywords,
)
from storytide.schemas import DOMAIN_STATS, STORY_VELOCITY, TRENDING_KEYWORDS
from storytide.session import run_concurrently
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse


def backfill_keywords(
    warehouse: Warehouse, timeline: Timeline, shared: DataFrame | None = None
) -> int:
    """Insert missing keyword scores for the timeline's polls and return the inserted count."""
    since = timeline.start - warehouse.rules.lookback
    intervals = compute_keyword_intervals(
        warehouse.snapshots.read(since, timeline.end) if shared is None else shared,
        warehouse.comments.read(since),
        warehouse.stopwords.read(),
        timeline,
        warehouse.rules,
        by_story=shared is not None,
    )
    keywords = explode_to_polls(intervals, timeline)
    return warehouse.keywords.insert_new(keywords, timeline.holds(), timeline.days)


def backfill_velocity(warehouse: Warehouse, timeline: Timeline) -> int:
    """Insert missing story velocities for the timeline's polls and return the inserted count."""
    snapshots = warehouse.snapshots.read(
        timeline.start - warehouse.rules.recent, timeline.end
    )
    velocities = explode_to_polls(
        compute_velocity_intervals(snapshots, timeline, warehouse.rules), timeline
    )
    return warehouse.velocity.insert_new(velocities, timeline.holds(), timeline.days)


def backfill_domains(
    warehouse: Warehouse, timeline: Timeline, shared: DataFrame | None = None
) -> int:
    """Insert missing domain statistics for the timeline's polls and return the inserted count."""
    since = timeline.start - warehouse.rules.lookback
    snapshots = (
        warehouse.snapshots.read(since, timeline.end) if shared is None else shared
    )
    intervals = compute_domain_intervals(
        snapshots, timeline, warehouse.rules, by_story=shared is not None
    )
    stats = with_recent_window(explode_to_polls(intervals, timeline), warehouse.rules)
    return warehouse.domains.insert_new(stats, timeline.holds(), timeline.days)


def build_gold_steps(
    warehouse: Warehouse, shared: DataFrame | None = None
) -> dict[str, Callable[[Timeline], int]]:
    """Build the three gold steps, keyed by table name. A single poll uses the cheaper direct path.

    `shared` is the cached result of `get_latest_snapshots_by_story`, covering every poll the steps
    may receive. If set, the keyword and domain steps read it instead of the stored snapshots.
    """

    def run_step(
        single_poll_fn: Callable, batch_fn: Callable, timeline: Timeline
    ) -> int:
        first, *rest = timeline.polls
        return (
            batch_fn(warehouse, timeline) if rest else single_poll_fn(warehouse, first)
        )

    point_in_time_keywords = partial(store_trending_keywords, as_known=True)
    batch_keywords = partial(backfill_keywords, shared=shared)
    batch_domains = partial(backfill_domains, shared=shared)
    return {
        TRENDING_KEYWORDS.name: partial(
            run_step, point_in_time_keywords, batch_keywords
        ),
        STORY_VELOCITY.name: partial(run_step, store_story_velocity, backfill_velocity),
        DOMAIN_STATS.name: partial(run_step, store_domain_stats, batch_domains),
    }


def backfill_gold(warehouse: Warehouse, timeline: Timeline) -> dict[str, int]:
    """Run all three analyses for the timeline's polls and return inserted counts per table."""
    analyses = {
        name: partial(step, timeline)
        for name, step in build_gold_steps(warehouse).items()
    }
    return run_concurrently(warehouse.spark, analyses)


def backfill(
    warehouse: Warehouse,
    polls: DataFrame,
    analysis: Callable[[Warehouse, Timeline], object] = backfill_gold,
) -> None:
    """Run an analysis for all polls present in silver. Safe to rerun after an interruption."""
    warehouse.calendar.record(polls, "polled_at")
    for timeline in paginate_polls(get_stored_polls(polls, warehouse.snapshots.read())):
        analysis(warehouse, timeline)


def create_backfilled_warehouse(
    spark: SparkSession, data_dir: str, analysis: Callable
) -> Warehouse:
    """Create a warehouse in the shared work directory and backfill one analysis for all polls."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    backfill(warehouse, dataset.polls, analysis)
    return warehouse


def run_keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trending keywords for every stored poll.

    One row per poll and keyword, using only the titles and comments known as of that poll, so a
    new warehouse gets the same history that incremental runs would have produced.
    """
    return create_backfilled_warehouse(
        spark, data_dir, backfill_keywords
    ).keywords.read()


def run_velocity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the story velocities for every stored poll.

    One row per poll and story with at least two snapshots in the 24 hours up to that poll, even if
    the poll itself did not include the story. Later snapshots never affect a poll's rows.
    """
    return create_backfilled_warehouse(
        spark, data_dir, backfill_velocity
    ).velocity.read()


def run_domain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the domain statistics for every stored poll.

    One row per poll and domain with a recent story, using each story's URL and score as of that
    poll.
    """
    return create_backfilled_warehouse(spark, data_dir, backfill_domains).domains.read()
