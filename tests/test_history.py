"""Test backfills with pagination and non-default time windows."""

import random
import re
from datetime import timedelta

import pytest
from storytide.operators.corpus import default_stopwords
from storytide.operators.history import (
    compute_domain_intervals,
    has_unresolved_ties,
    compute_keyword_intervals,
    get_latest_snapshots_by_story,
    explode_to_slots,
    partition_snapshots_by_story,
    compute_velocity_intervals,
)
from storytide.operators.timeline import (
    Poll,
    Timeline,
    get_stored_polls,
    paginate_polls,
)
from storytide.plans.backfill import backfill_gold
from storytide.plans.gold import store_gold
from storytide.rules import TrendRules
from storytide.schemas import COMMENTS, SNAPSHOTS
from storytide.session import cached_on_disk, materialize
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse
from tests.support import (
    ago,
    assert_same_rows,
    frame,
    snapshot,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_paginate_polls_returns_each_poll_once_in_order(data):
    pages = list(paginate_polls(data.polls, page_size=3))
    paged_polls = [(poll.at, poll.poll_id) for page in pages for poll in page.polls]
    assert paged_polls == collect_sorted_tuples(data.polls, "polled_at", "poll_id")
    assert [page.first_slot for page in pages] == list(range(0, len(paged_polls), 3))


def test_backfill_matches_incremental_load_with_custom_rules(spark, data, tmp_path):
    windows = {"recent": timedelta(hours=3), "lookback": timedelta(hours=24)}
    rules = TrendRules(**windows, separators="\n-.", min_keyword_length=2)
    backfilled, incremental = (
        Warehouse(spark, str(tmp_path / name), data, rules) for name in "ab"
    )
    polls = next(paginate_polls(get_stored_polls(data.polls, data.snapshots))).polls[
        -5::2
    ]
    assert all(backfill_gold(backfilled, Timeline(polls)).values())
    for poll in polls:
        store_gold(incremental, poll, as_known=True)
    for actual, expected in zip(backfilled.derived_tables, incremental.derived_tables):
        assert_same_rows(actual.added().toArrow(), expected.added().toArrow())


@pytest.fixture
def odd_snapshots(spark):
    """Rows made up for the test: edited stories with nulls in every column, some rows twice."""
    choice = random.Random(1).choice
    rows = [
        snapshot(
            story_id,
            ago(hours=hours),
            poll_id=poll_id,
            title=choice([None, "", "comet", "comet tail"]),
            domain=choice([None, None, "a.test", "b.test"]),
            score=choice([None, 1, 5, 9]),
            comment_count=choice([None, 0, 3]),
            submitted_at=choice(
                [None, ago(hours=hours + 1), ago(hours=hours + 9), ago(days=20)]
            ),
        )
        for story_id, interval_hours in (
            (None, 7),
            (1, 1),
            (2, 2),
            (3, 5),
            (4, 31),
            (5, 190),
        )
        for hours in range(0, 400, interval_hours)
        for poll_id in choice([["a"], ["a"], ["a", "b"], [None, "a"]])
    ]
    return frame(spark, SNAPSHOTS, [*rows, *rows[::3], rows[9] | {"polled_at": None}])


def make_timeline(*hours_ago: int) -> Timeline:
    return Timeline(tuple(Poll(f"p{age}", ago(hours=age)) for age in hours_ago))


def compute_title_keyword_levels(snapshots, timeline, **options):
    spark = snapshots.sparkSession
    comments_df = frame(spark, COMMENTS, [])
    stopwords_df = default_stopwords(spark)
    return compute_keyword_intervals(
        snapshots, comments_df, stopwords_df, timeline, **options
    )


def test_partitioning_by_story_preserves_results_with_nulls_and_duplicates(
    odd_snapshots, any_skew
):
    timeline = make_timeline(200, 190, 120, 40, 30, 8, 0)
    with cached_on_disk(
        partition_snapshots_by_story(odd_snapshots, timeline)
    ) as partitioned_df:
        for interval_fn in (
            compute_title_keyword_levels,
            compute_velocity_intervals,
            compute_domain_intervals,
        ):
            expected = collect_sorted_tuples(
                explode_to_slots(interval_fn(odd_snapshots, timeline))
            )
            assert (
                collect_sorted_tuples(
                    explode_to_slots(
                        interval_fn(partitioned_df, timeline, by_story=True)
                    )
                )
                == expected
                != []
            )


def test_latest_snapshots_preserve_results_for_poll_subsets_with_nulls(odd_snapshots):
    full_timeline = make_timeline(50, 40, 30, 8, 0)
    assert has_unresolved_ties(
        get_latest_snapshots_by_story(odd_snapshots, full_timeline)
    )
    deduplicated_df = materialize(
        odd_snapshots.dropDuplicates(["story_id", "polled_at"])
    )
    with cached_on_disk(
        get_latest_snapshots_by_story(deduplicated_df, full_timeline)
    ) as latest_df:
        assert not has_unresolved_ties(latest_df)
        assert latest_df.filter("story_id = 1").count() <= 2 * len(full_timeline.polls)
        for timeline in (full_timeline, full_timeline.excluding({"p50", "p30", "p0"})):
            for interval_fn in (compute_title_keyword_levels, compute_domain_intervals):
                expected = collect_sorted_tuples(
                    explode_to_slots(interval_fn(deduplicated_df, timeline))
                )
                assert (
                    collect_sorted_tuples(
                        explode_to_slots(
                            interval_fn(latest_df, timeline, by_story=True)
                        )
                    )
                    == expected
                    != []
                )
