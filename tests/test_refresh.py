"""Test end-to-end poll processing across layers: reruns, failures and strict mode."""

import pytest
from storytide.operators.timeline import Poll, Timeline
from storytide.plans.isolation import IsolationPolicy
from storytide.schemas import BRONZE, SNAPSHOTS
from storytide.sources.tables import Table
from tests.support import (
    ago,
    frame,
    raw,
    collect_sorted_tuples,
)

POSTED_EPOCH_SECONDS = int(ago(hours=5).timestamp())


def make_hourly_timeline(num_polls: int) -> Timeline:
    return Timeline(
        tuple(Poll(f"p{n}", ago(hours=num_polls - n)) for n in range(num_polls))
    )


def make_failing_isolation(failing_poll_id: str, failing_step: str) -> IsolationPolicy:
    def inject_fault(poll: Poll, step_name: str) -> None:
        if (poll.poll_id, step_name) == (failing_poll_id, failing_step):
            raise RuntimeError("made up for the test")

    return IsolationPolicy(stepwise=True, drill=inject_fault)


def test_poll_failure_does_not_rerun_step_for_other_polls(warehouse):
    step_calls = []
    succeeded = make_failing_isolation("p3", "step").survivors(
        warehouse, make_hourly_timeline(8), {"step": step_calls.append}
    )
    assert step_calls == [succeeded] and succeeded.ids == [
        "p0",
        "p1",
        "p2",
        "p4",
        "p5",
        "p6",
        "p7",
    ]
    assert collect_sorted_tuples(warehouse.failed_steps.read(), "poll_id", "step") == [
        ("p3", "step")
    ]


def test_step_error_is_isolated_to_its_poll_during_fault_injection(warehouse):
    processed_ids = []

    def run_step(polls: Timeline) -> None:
        if "p5" in polls.ids:
            raise OSError("made up for the test")
        processed_ids.extend(polls.ids)

    succeeded = make_failing_isolation("p3", "step").survivors(
        warehouse, make_hourly_timeline(8), {"step": run_step}
    )
    assert processed_ids == succeeded.ids == ["p0", "p1", "p2", "p4", "p6", "p7"]
    assert collect_sorted_tuples(warehouse.failed_steps.read(), "poll_id") == [
        ("p3",),
        ("p5",),
    ]


def make_raw_story_rows(spark, timeline: Timeline):
    """Return a bronze DataFrame with one row per poll for the same story."""
    payload = {"title": "comet", "url": "https://a.test", "time": POSTED_EPOCH_SECONDS}
    rows = [
        raw(n, "story", 1, payload, poll_id=poll.poll_id, polled_at=poll.at)
        for n, poll in enumerate(timeline.polls)
    ]
    return frame(spark, BRONZE, rows)


@pytest.fixture
def days_read(monkeypatch) -> list[int]:
    """Record the length in days of each time range read from the snapshots table."""
    original_read, day_counts = Table.read, []

    def read_spy(table: Table, since=None, until=None):
        if table.layout == SNAPSHOTS and since is not None:
            day_counts.append((until - since).days)
        return original_read(table, since, until)

    monkeypatch.setattr(Table, "read", read_spy)
    return day_counts
