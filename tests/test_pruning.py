"""Test partition pruning: each poll reads only its own partitions, regardless of history size."""

from storytide.plans.promotion import promote
from storytide.schemas import BRONZE
from storytide.sources import calendar
from tests.support import ago, frame, raw, corrupt_partition_files


def make_poll_rows(days_ago):
    """Return bronze rows for one poll: a story, a comment and an invalid row."""
    polled_at = ago(days=days_ago)
    item = {
        "title": "comet",
        "url": "a.test",
        "parent": 1,
        "time": int(polled_at.timestamp()),
    }
    payloads = [("story", item), ("comment", item), ("story", "null")]
    return [
        raw(
            row_id,
            item_type,
            row_id,
            payload,
            poll_id=f"p{days_ago}",
            polled_at=polled_at,
        )
        for row_id, (item_type, payload) in enumerate(payloads, 1000 - 3 * days_ago)
    ]


def test_promote_prunes_partitions_with_over_1000_polls(spark, warehouse, monkeypatch):
    monkeypatch.setattr(calendar, "POLLS_PER_PAGE", 600)
    promote(warehouse, frame(spark, BRONZE, make_poll_rows(9)))
    for table in (warehouse.snapshots, warehouse.quarantine):
        corrupt_partition_files(table, before=ago(days=8))
    story = make_poll_rows(0)[0]
    rows = [
        story | {"poll_id": f"q{n}", "polled_at": ago(minutes=n)} for n in range(1100)
    ]
    assert promote(warehouse, frame(spark, BRONZE, rows[:5]))["story_snapshots"] == 5
    assert promote(warehouse, frame(spark, BRONZE, rows))["story_snapshots"] == 1095


def test_promote_deduplicates_poll_redelivered_with_different_date(spark, warehouse):
    story = make_poll_rows(20)[0]
    for row, expected_inserts in ((story, 1), (story | {"polled_at": ago(days=0)}, 0)):
        assert (
            promote(warehouse, frame(spark, BRONZE, [row]))["story_snapshots"]
            == expected_inserts
        )
