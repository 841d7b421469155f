"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from storytide import catalog
from storytide.analytics import sketches
from storytide.sources.dataset import Dataset
from tests.support import (
    sql_definition_rows,
    extract_expected_keywords,
    sql_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_frequent_keywords_are_detected_within_count_error_bounds(spark, data_dir):
    occurrences_sql = (
        f"SELECT keyword, is_recent FROM ({catalog.build_sql_definition('trend_uses')})"
    )
    recent, baseline = Counter(), Counter()
    for row in sql_rows(occurrences_sql, data_dir):
        (recent if row["is_recent"] else baseline)[row["keyword"]] += 1
    rows = collect_sorted_tuples(sketches.run_approx_trending_keywords(spark, data_dir))
    assert {word for word in recent if recent[word] > recent.total() / 1000} <= {
        r[0] for r in rows
    }
    for keyword, recent_estimate, baseline_estimate, spike in rows:
        assert (
            abs(recent_estimate - recent[keyword])
            <= recent.total() / 2000
            < recent[keyword]
        )
        assert abs(baseline_estimate - baseline[keyword]) <= baseline.total() / 2000
        assert spike == pytest.approx(recent_estimate / 24 - baseline_estimate / 168)


def test_frequent_keywords_are_detected_when_cardinality_exceeds_sketch_size(
    spark, warehouse
):
    texts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id % 2 = 0 AS is_recent",
        "IF(id % 15 = 0, 'comet', concat('rare', id)) AS text",
    )
    trending_df = sketches.approx_trending_keywords(
        texts_df, warehouse.stopwords.read(), share=0.05
    )
    expected_count = pytest.approx(2000, abs=30_000 * 0.05 / 4)
    assert collect_sorted_tuples(trending_df.drop("spike_estimate")) == [
        ("comet", expected_count, expected_count)
    ]


def exact_author_counts(data_dir):
    stopwords = {row["word"] for row in sql_rows("FROM stopwords", data_dir)}
    authors = defaultdict(set)
    for row in sql_rows("FROM story_comments WHERE author IS NOT NULL", data_dir):
        for keyword in extract_expected_keywords(row["text"], stopwords):
            authors[keyword, row["submitted_at"].date()].add(row["author"])
    return dict(authors)


def test_daily_and_weekly_reach_are_within_error_bounds(spark, data_dir):
    authors = exact_author_counts(data_dir)
    comparisons = []
    rows = collect_sorted_tuples(sketches.run_approx_keyword_reach(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(authors)
    for keyword, day, *estimates in rows:
        daily_authors = [
            authors.get((keyword, day - timedelta(days=n)), set()) for n in range(7)
        ]
        comparisons.extend(
            zip(estimates, (len(daily_authors[0]), len(set().union(*daily_authors))))
        )
    assert all(
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in comparisons
    )


def test_daily_sketches_merge_over_a_date_range(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    start_date = date(2026, 8, 11)
    end_date = date(2026, 8, 13)
    expected = defaultdict(set)
    for (keyword, day), authors in exact_author_counts(awkward_dir).items():
        if start_date <= day <= end_date:
            expected[keyword] |= authors
    daily_sketches_df = sketches.daily_author_sketches(data.comments, data.stopwords)
    reach = dict(
        collect_sorted_tuples(
            sketches.estimate_reach_between(daily_sketches_df, start_date, end_date)
        )
    )
    assert reach == {keyword: len(authors) for keyword, authors in expected.items()}


def test_quantiles_are_observed_scores_within_rank_error_bounds(spark, data_dir):
    scores = defaultdict(list)
    for row in sql_definition_rows("latest_linked_stories", data_dir):
        scores[row["domain"]].append(row["score"])
    rows = collect_sorted_tuples(sketches.run_approx_score_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (domain, len(scores[domain])) for domain in scores
    )
    for domain, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in scores[domain]
            assert (
                sum(score < estimate for score in scores[domain])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(score <= estimate for score in scores[domain])
                >= (quantile - 0.005) * count
            )


def test_id_filter_is_compact_with_low_false_positive_rate(spark):
    ids_df = spark.range(-50_000, 50_000).toDF("comment_id")
    id_filter_df = sketches.comment_filter(ids_df.filter("comment_id % 2 = 0"))
    positives_df = sketches.probe_comment_filter(ids_df, id_filter_df).filter(
        "maybe_stored"
    )
    assert positives_df.filter("comment_id % 2 = 0").count() == 50_000
    assert positives_df.count() - 50_000 < 0.005 * 50_000
    assert id_filter_df.count() * len(id_filter_df.columns) * 8 < 4 * 50_000


def test_seen_comment_filter_returns_each_id_once_without_false_negatives(
    spark, data_dir
):
    exact_rows = sql_rows(
        """SELECT entity_id, count(*), entity_id IN (SELECT comment_id FROM story_comments)
        FROM bronze WHERE entity_type = 'comment' GROUP BY entity_id ORDER BY entity_id""",
        data_dir,
    )
    expected = [tuple(row.values()) for row in exact_rows]
    rows = collect_sorted_tuples(sketches.run_seen_comment_filter(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    mismatches = [
        row for row, expected_row in zip(rows, expected) if row != expected_row
    ]
    assert len(mismatches) <= 3 and all(
        maybe_stored for _, _, maybe_stored in mismatches
    )
