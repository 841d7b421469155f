"""Tests for the keyword, story velocity and domain analyses against hand-computed results."""

from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from storytide.operators import trends
from storytide.operators.corpus import default_stopwords
from storytide.operators.timeline import Poll
from storytide.plans.gold import store_gold
from storytide.rules import TrendRules
from storytide.schemas import COMMENTS, SNAPSHOTS, STOPWORDS
from storytide.sources.dataset import Dataset
from tests.support import (
    NOW,
    ago,
    comment,
    frame,
    physical_plan,
    override_spark_conf,
    snapshot,
    collect_sorted_tuples,
)


def keywords(spark, snapshots=(), comments=(), as_of=NOW, **rule_overrides):
    stopwords_df = default_stopwords(
        spark, frame(spark, STOPWORDS, [{"word": "filler"}])
    )
    silver_dfs = frame(spark, SNAPSHOTS, snapshots), frame(spark, COMMENTS, comments)
    return trends.trending_keywords(
        *silver_dfs, stopwords_df, as_of, TrendRules(**rule_overrides)
    )


def velocity(spark, *snapshots):
    return trends.story_velocity(frame(spark, SNAPSHOTS, snapshots), NOW)


def domains(spark, *snapshots):
    return trends.domain_stats(frame(spark, SNAPSHOTS, snapshots), NOW)


def test_trending_keywords_scores_new_keyword_and_excludes_stopwords(spark):
    snapshots = [
        snapshot(n, ago(hours=1), title="The comet, filler!") for n in range(3)
    ]
    assert collect_sorted_tuples(keywords(spark, snapshots)) == [("comet", 3, 0, 0.125)]


def test_tokenization_uses_configured_separators_and_min_length(spark):
    scores_df = keywords(
        spark, [], [comment(1, "AI/ML x")], separators="/", min_keyword_length=2
    )
    assert collect_sorted_tuples(scores_df, "keyword") == [("ai",), ("ml",)]


def test_submitted_at_has_inclusive_lower_bounds_and_no_upper_bound(spark):
    times = [ago(hours=-1), ago(days=1), ago(days=1, microseconds=1), ago(days=7)]
    comments = [
        comment(n, "comet", ts)
        for n, ts in enumerate([*times, ago(days=7, seconds=1e-6)])
    ]
    assert collect_sorted_tuples(keywords(spark, comments=comments)) == [
        ("comet", 2, 2, 12 / 168)
    ]


def test_story_is_counted_once_using_latest_title_and_submission_time(spark):
    snapshots = [
        snapshot(1, ago(hours=2), title="draft"),
        snapshot(1, ago(hours=1), title="comet"),
        snapshot(1, ago(hours=-1), title="unseen"),
        snapshot(2, ago(hours=1), title="comet", submitted_at=ago(days=30)),
        snapshot(3, ago(days=8), title="comet"),
    ]
    assert collect_sorted_tuples(keywords(spark, snapshots)) == [
        ("comet", 1, 1, 6 / 168)
    ]


def test_recent_window_spans_24_hours_across_dst_transition(spark):
    zone = "America/New_York"
    as_of = Poll("p", datetime(2024, 3, 10, 12, tzinfo=ZoneInfo(zone))).at
    comments = [
        comment(1, "comet", datetime(2024, 3, 9, 11, 30, tzinfo=ZoneInfo(zone)))
    ]
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_sorted_tuples(
            keywords(spark, [], comments, as_of), "recent_count"
        ) == [(1,)]


def test_poll_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Poll("p", datetime(2026, 8, 20))


def test_top_keywords_break_ties_by_keyword(spark):
    scores_df = keywords(spark, comments=[comment(1, "zeta " * 5 + "beta alpha")])
    assert collect_sorted_tuples(trends.top_keywords(scores_df, 2)) == [
        (1, "zeta", 5 / 24),
        (2, "alpha", 1 / 24),
    ]


def test_velocity_divides_by_story_age_not_snapshot_interval(spark):
    velocity_df = velocity(
        spark,
        snapshot(1, ago(hours=2), score=10, comment_count=2, submitted_at=ago(hours=4)),
        snapshot(
            1, ago(minutes=10), score=50, comment_count=20, submitted_at=ago(hours=4)
        ),
    )
    assert collect_sorted_tuples(velocity_df) == [
        (1, pytest.approx(10.434783), pytest.approx(4.695652))
    ]


def test_top_stories_handles_min_age_negative_velocity_and_single_snapshot(spark):
    velocity_df = velocity(
        spark,
        snapshot(1, ago(hours=2), score=50),
        snapshot(1, NOW, score=40),
        snapshot(2, ago(seconds=10), score=10),
        snapshot(2, NOW, score=15),
        snapshot(3, ago(hours=25), score=0),
        snapshot(3, NOW, score=900),
    )
    assert collect_sorted_tuples(trends.top_stories(velocity_df)) == [
        (1, 2, 500.0),
        (2, 1, -5.0),
    ]
    assert collect_sorted_tuples(trends.top_stories(velocity_df, 1), "story_id") == [
        (2,)
    ]


def test_domain_with_many_recent_stories_is_rising(spark):
    recent_snapshots = [
        snapshot(n, ago(hours=1), domain="a.test", score=98 + n) for n in range(5)
    ]
    old_snapshot = snapshot(9, ago(days=3), domain="a.test", score=7)
    assert collect_sorted_tuples(domains(spark, *recent_snapshots, old_snapshot)) == [
        ("a.test", 5, 100.0, "rising")
    ]


def test_domain_stats_uses_latest_snapshot_with_non_null_domain(spark):
    stats_df = domains(
        spark, snapshot(1, ago(hours=1), domain="", score=3), snapshot(1, NOW, score=8)
    )
    assert collect_sorted_tuples(stats_df) == [("", 1, 3.0, "rising")]


def test_top_domains_ranks_by_story_count_regardless_of_trend(spark):
    top_domain_snapshots = [
        snapshot(n, ago(days=0 if n < 2 else 3), domain="z.test") for n in range(20)
    ]
    other_snapshots = [
        snapshot(20, NOW, domain="a.test"),
        snapshot(21, ago(days=2), domain="gone.test"),
    ]
    assert collect_sorted_tuples(
        trends.top_domains(domains(spark, *top_domain_snapshots, *other_snapshots))
    ) == [
        (1, "z.test", 2, "falling"),
        (2, "a.test", 1, "rising"),
    ]


def test_rerun_inserts_new_keywords_without_updating_existing_rows(spark, warehouse):
    snapshots = [
        snapshot(1, ts, title="comet", domain="a.test") for ts in (ago(hours=1), NOW)
    ]
    warehouse.snapshots.append(frame(spark, SNAPSHOTS, snapshots))
    assert list(store_gold(warehouse, Poll("p", NOW)).values()) == [1, 1, 1]
    warehouse.table(COMMENTS).append(frame(spark, COMMENTS, [comment(1, "comet tail")]))
    assert list(store_gold(warehouse, Poll("p", NOW)).values()) == [1, 0, 0]
    stored_rows = collect_sorted_tuples(
        warehouse.keywords.read(), "keyword", "recent_count"
    )
    assert stored_rows == [("comet", 1), ("tail", 1)]


def test_plan_pushes_down_time_filters_and_deduplicates_before_shuffle(
    spark, small_sample_dir
):
    dataset = Dataset(spark, small_sample_dir)
    scores_df = trends.trending_keywords(
        dataset.snapshots, dataset.comments, dataset.stopwords, NOW
    )
    plan = physical_plan(scores_df)
    assert (
        "GreaterThanOrEqual(polled_at" in plan
        and "GreaterThanOrEqual(submitted_at" in plan
    )
    assert "row_number(), 1, Partial" in plan
    assert "author" not in plan and "url" not in plan
