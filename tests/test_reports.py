"""Test reports against hand-computed results."""

from storytide.analytics.freshness import fetch_health, trend_completeness
from storytide.analytics.keywords import build_keyword_index, search
from storytide.analytics.poll_history import PollHistory, keyword_surges
from storytide.operators.timeline import extract_polls
from storytide.plans.stopwords import find_stopword_candidates
from storytide.schemas import COMMENTS, ITEM_RESPONSES, SNAPSHOTS
from tests.support import (
    NOW,
    ago,
    comment,
    frame,
    item_response,
    snapshot,
    collect_sorted_tuples,
)


def make_poll_history(spark, *poll_times):
    snapshots_df = frame(
        spark, SNAPSHOTS, [snapshot(1, polled_at) for polled_at in poll_times]
    )
    return PollHistory(extract_polls(snapshots_df), snapshots_df, page_size=3)


def test_keyword_index_does_not_truncate_long_text(spark, warehouse):
    long_text = " ".join(f"word{n % 20_000}" for n in range(100_000)) + " Comet"
    rows = [
        comment(1, long_text),
        comment(2, "comet the COMET"),
        comment(3, ""),
        comment(4),
    ]
    warehouse.table(COMMENTS).append(frame(spark, COMMENTS, rows))
    assert build_keyword_index(warehouse).count() == 20_002
    assert collect_sorted_tuples(
        search(warehouse, "comet"), "item_id", "occurrences"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_tuples(
        search(warehouse, "word7"), "item_id", "occurrences"
    ) == [(1, 5)]


def test_fetch_health_classifies_by_first_response_and_counts_recoveries(spark):
    responses = [(1, 200), (1, 500), (2, 429), (2, 200), (3, None), (3, 503), (4, 404)]
    rows = [
        item_response(n, item_id, "{}", status=status)
        for n, (item_id, status) in enumerate(responses)
    ]
    # These response bodies are deliberately malformed.
    malformed = [(5, '{"id": 5, "te'), (3, "<html>"), (6, ""), (6, "null")]
    rows += [
        item_response(n, item_id, body)
        for n, (item_id, body) in enumerate(malformed, 10)
    ]
    health_df = fetch_health(frame(spark, ITEM_RESPONSES, rows * 2))
    assert collect_sorted_tuples(health_df) == [("p1", NOW, 0.0, 6, 1, 1, 1, 2, 2)]


def test_comment_counts_as_late_between_submission_and_first_poll(spark):
    history = make_poll_history(spark, ago(hours=30), ago(hours=3), ago(hours=2), NOW)
    rows = [
        comment(1, at=ago(hours=26)),
        comment(2, at=ago(hours=3), first_polled_at=NOW),
    ]
    report_df = trend_completeness(history, frame(spark, COMMENTS, rows))
    assert collect_sorted_tuples(report_df.drop("poll_id")) == [
        (ago(hours=30), 0, 0, None),
        (ago(hours=3), 1, 1, 0.5),
        (ago(hours=2), 1, 1, 0.5),
        (NOW, 1, 0, 1.0),
    ]


def test_keyword_surges_end_as_mentions_expire_and_include_early_and_small_surges(
    spark, warehouse
):
    history = make_poll_history(spark, ago(days=9), ago(hours=30), ago(hours=29), NOW)
    text_by_time = {
        ago(days=9): "early " * 50,
        ago(hours=30): "comet " * 12,
        NOW: "tail " * 12,
    }
    text_by_time[ago(hours=29)] = "comet " * 12 + "rare " * 9
    rows = [
        comment(n, text, submitted_at)
        for n, (submitted_at, text) in enumerate(text_by_time.items())
    ]
    surges_df = keyword_surges(
        history, frame(spark, COMMENTS, rows), warehouse.stopwords.read()
    )
    assert collect_sorted_tuples(surges_df) == [
        (
            "comet",
            ago(hours=30),
            ago(hours=29),
            2,
            1.0,
            ago(hours=29),
            24,
            False,
            False,
        ),
        ("early", ago(days=9), ago(days=9), 1, 50 / 24, ago(days=9), 50, False, True),
        (
            "rare",
            ago(hours=29),
            ago(hours=29),
            1,
            9 / 24,
            ago(hours=29),
            9,
            False,
            False,
        ),
        ("tail", NOW, NOW, 1, 0.5, NOW, 12, True, False),
    ]


def test_stopword_candidates_include_steady_words_and_exclude_spiking_words(
    spark, warehouse
):
    rows = [
        comment(day, "the comet " + "really " * 9, ago(days=day)) for day in range(1, 8)
    ]
    comments_df = frame(
        spark, COMMENTS, [*rows, comment(9, "comet comet", ago(hours=1)), comment(10)]
    )
    candidates_df = find_stopword_candidates(
        comments_df, warehouse.stopwords.read(), NOW
    )
    assert collect_sorted_tuples(candidates_df) == [("really", 63, 0.75, 0.9)]
