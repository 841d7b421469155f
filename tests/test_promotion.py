"""From bronze to silver. The faulty items are made up for the tests."""

from datetime import datetime, timezone

from storytide.operators.silver import (
    validate_bronze_rows,
    story_comments,
    story_snapshots,
)
from storytide.plans.promotion import (
    CURRENT_STORIES,
    promote,
    upsert_current_stories,
    validate,
)
from storytide.plans.stopwords import seed_stopwords
from storytide.schemas import BRONZE, SNAPSHOTS, STOPWORDS
from tests.support import NOW, ago, frame, raw, snapshot, collect_sorted_tuples

POSTED_AT = datetime(2025, 3, 1, 8, 30, tzinfo=timezone.utc)
STORY = {"title": "A story", "time": int(POSTED_AT.timestamp())}
REPLY = {"parent": 1, "time": int(POSTED_AT.timestamp())}


def checked(spark, *rows):
    return validate_bronze_rows(frame(spark, BRONZE, rows))


def test_story_snapshots_parse_fields_and_apply_defaults(spark):
    url = "https://www.a.test/x"
    fields = {
        "id": 99,
        "type": "job",
        "by": "ada",
        "url": url,
        "score": "42",
        "descendants": 5,
    }
    validated_df = checked(
        spark, raw(1, "story", 1, STORY | fields), raw(2, "story", 2, STORY)
    )
    assert collect_sorted_tuples(story_snapshots(validated_df)) == [
        (1, "p1", NOW, "A story", url, "a.test", "ada", 42, 5, "top", POSTED_AT),
        (2, "p1", NOW, "A story", None, None, None, 0, 0, "top", POSTED_AT),
    ]


def test_deduplication_keeps_first_valid_row_per_story_and_poll(spark):
    validated_df = checked(
        spark,
        raw(3, "story", 1, STORY, source_listing="ask"),
        raw(2, "story", 1, STORY, source_listing="new"),
        raw(1, "story", 1, "null"),
    )
    assert collect_sorted_tuples(story_snapshots(validated_df), "story_type") == [
        ("new",)
    ]


def test_deduplication_keeps_earliest_comment_version_even_if_deleted(spark):
    validated_df = checked(
        spark,
        raw(1, "comment", 7, REPLY | {"text": "edited"}, poll_id="p2"),
        raw(
            2,
            "comment",
            7,
            REPLY | {"text": "first", "by": "bo"},
            polled_at=ago(hours=1),
        ),
        raw(3, "comment", 8, REPLY | {"deleted": True}),
    )
    assert collect_sorted_tuples(story_comments(validated_df)) == [
        (7, 1, "bo", "first", POSTED_AT, ago(hours=1), "p1"),
        (8, 1, None, None, POSTED_AT, NOW, "p1"),
    ]


def test_validation_lists_all_rejection_reasons_per_row(spark):
    validated_df = checked(
        spark,
        raw(
            1,
            "story",
            1,
            {"score": 4.5, "descendants": 3_000_000_000},
            source_listing=None,
        ),
        raw(2, "story", 2, STORY | {"title": "", "score": None, "parent": "x"}),
        raw(3, "comment", 3, "null"),
    )
    assert collect_sorted_tuples(validated_df, "bronze_id", "reasons") == [
        (1, "descendants,listing,score,time,title"),
        (2, ""),
        (3, "parent,time"),
    ]


def test_validation_counts_reconcile_with_input_across_reruns(spark, warehouse):
    rows = [
        raw(1, "story", 1, STORY),
        raw(2, "story", 1, STORY),
        raw(3, "comment", 7, STORY),
    ]
    for _ in range(2):
        assert validate(warehouse, frame(spark, BRONZE, rows)) == {
            "accepted": 2,
            "rejected": 1,
        }
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "bronze_id", "reasons"
    ) == [(3, "parent")]


def test_promote_is_idempotent_and_excludes_conflicts_from_counts(spark, warehouse):
    first_batch = [
        raw(1, "story", 1, STORY),
        raw(2, "comment", 7, REPLY),
        raw(3, "story", 2, "[]"),
    ]
    second_batch = [
        raw(4, "comment", 7, REPLY | {"text": "new"}),
        raw(5, "comment", 8, REPLY),
    ]

    def promote_and_count(rows):
        counts = promote(warehouse, frame(spark, BRONZE, rows))
        return counts["story_snapshots"], counts["story_comments"], counts["quarantine"]

    assert promote_and_count(first_batch) == (1, 1, 1)
    assert promote_and_count(first_batch + second_batch) == (0, 1, 0)
    assert collect_sorted_tuples(warehouse.comments.read(), "comment_id", "text") == [
        (7, None),
        (8, None),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "raw_json", "reasons"
    ) == [("[]", "time,title")]


def test_strict_mode_skips_late_valid_rows_of_failed_poll(spark, warehouse):
    for row in (raw(1, "story", 1, "null"), raw(2, "story", 2, STORY)):
        promote(warehouse, frame(spark, BRONZE, [row]), strict=True)
    assert collect_sorted_tuples(warehouse.poll_outcomes.read(), "status") == [
        ("failed_stories",)
    ]
    assert warehouse.snapshots.read().isEmpty()


def test_upsert_updates_current_story_only_from_newer_poll(spark, warehouse):
    existing_rows = [snapshot(1, ago(hours=1), score=1), snapshot(2, NOW, score=2)]
    warehouse.snapshots.append(frame(spark, SNAPSHOTS, existing_rows))
    bronze_df = frame(
        spark, BRONZE, [raw(n, "story", n, STORY | {"score": 9}) for n in (1, 2, 3)]
    )
    for _ in range(2):
        upsert_current_stories(warehouse, bronze_df)
        current_df = warehouse.upsert_table(CURRENT_STORIES).read()
        assert collect_sorted_tuples(current_df, "story_id", "score", "action") == [
            (1, 9, "updated"),
            (2, 2, "kept"),
            (3, 9, "inserted"),
        ]


def test_seed_stopwords_ignores_duplicates(spark, warehouse):
    table = warehouse.table(STOPWORDS)
    extra_stopwords_df = frame(
        spark, STOPWORDS, [{"word": word} for word in ("the", "The", "The")]
    )
    assert [seed_stopwords(table, extra_stopwords_df) for _ in range(2)] == [78, 0]
