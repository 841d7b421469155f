"""Tests that streaming output is independent of batching, arrival order and restarts."""

import time
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storytide.schemas import (
    BRONZE,
    COMMENTS,
    ITEM_RESPONSES,
    LISTING_RESPONSES,
    POLL_COMPLETIONS,
    SNAPSHOTS,
)
from storytide.sources.dataset import Dataset
from storytide.sources.inbox import Inbox
from storytide.sources.warehouse import Warehouse
from storytide.streaming import comments, layers, trends
from storytide.streaming.replay import replay, assign_deliveries
from tests.crashes import crash_after_writing
from tests.support import (
    NOW,
    ago,
    assert_matches_definition,
    comment,
    sql_definition_rows,
    frame,
    item_response,
    listing_response,
    raw,
    override_spark_conf,
    snapshot,
    corrupt_partition_files,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with override_spark_conf(spark, conf):
        yield


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def new_job(spark, tmp_path):
    def create_job(job_type, seed=None, **inbox_options):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed)
        return job_type(
            Inbox(spark, str(tmp_path / "in box"), **inbox_options), warehouse
        )

    return create_job


def split_into_micro_batches(job, data, num_batches):
    assigned_dfs = {
        spec: assign_deliveries(job, data, spec, num_batches) for spec in job.inputs
    }
    return [
        {
            spec: df.filter(F.col("delivery") == index)
            for spec, df in assigned_dfs.items()
        }
        for index in range(num_batches)
    ]


def run_with_restarts(job, deliveries, crash_after):
    """Restart the job for each delivery, injecting one crash partway through the second."""
    for index, delivery in enumerate(deliveries):
        for spec, df in delivery.items():
            job.inbox.deliver(spec, df)
        if index == 1:
            with crash_after_writing(crash_after):
                job.catch_up()
        job.catch_up()
    job.close()
    return job.result()


@pytest.mark.parametrize("direction", [1, -1], ids=["first ahead", "second ahead"])
@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_capture", layers.CaptureStream),
        ("stream_comment_story_join", comments.EnrichedCommentStream),
        ("stream_trending_keywords", trends.KeywordTrendStream),
    ],
)
def test_result_is_independent_of_input_arrival_order(
    new_job, data, name, job_type, direction
):
    job = new_job(job_type, data)
    for spec in list(job.inputs)[::direction]:
        job.inbox.deliver(spec, data.read(spec))
        job.catch_up()
    job.close()
    assert_matches_definition(job.result(), name, data.folder)


def test_cycle_stream_processes_only_completed_polls(spark, new_job, tmp_path):
    story = {"id": 1, "title": "comet", "time": int(NOW.timestamp())}
    landing_dir = write_dataset(
        tmp_path / "landed",
        listing_responses=[
            listing_response(n, "Top", [1], poll_id=f"p{n}") for n in (1, 2)
        ],
        item_responses=[item_response(1, 1, story)],
    )
    job = new_job(layers.CycleStream, Dataset(spark, landing_dir))
    completions = [
        {"poll_id": poll_id, "finished_at": NOW} for poll_id in ("lost", "p1", "p1")
    ]
    for _ in range(2):
        job.inbox.deliver(POLL_COMPLETIONS, frame(spark, POLL_COMPLETIONS, completions))
        job.catch_up()
    assert collect_sorted_tuples(job.result(), "poll_id", "entry") == [("p1", "comet")]
    assert collect_sorted_tuples(job.warehouse.refresh_log.read(), "poll_id") == [
        ("p1",)
    ]
    assert set(
        collect_sorted_tuples(job.warehouse.failed_requests.read(), "poll_id")
    ) == {("p1",)}


def test_join_emits_matches_immediately_and_unmatched_comments_after_their_poll(
    spark, new_job
):
    job = new_job(comments.EnrichedCommentStream)
    hour_ago = ago(hours=1)
    pending_comments = [
        comment(10 + story_id, at=hour_ago, story_id=story_id) for story_id in (1, 2, 3)
    ]
    job.inbox.deliver(COMMENTS, frame(spark, COMMENTS, pending_comments))
    expected = []
    for story_id, polled_at, score in (
        (1, hour_ago, 0),
        (2, hour_ago, 0),
        (3, NOW, None),
    ):
        job.inbox.deliver(
            SNAPSHOTS, frame(spark, SNAPSHOTS, [snapshot(story_id, polled_at)])
        )
        job.catch_up()
        expected.append((story_id, score))
        assert collect_sorted_tuples(job.result(), "story_id", "score") == expected


def test_late_comment_merges_two_bursts(spark, new_job):
    job = new_job(comments.BurstStream)
    for minutes_ago, expected_bursts in (((60, 0), 2), ((30,), 1)):
        rows = [comment(n, at=ago(minutes=n), author="ada") for n in minutes_ago]
        job.inbox.deliver(COMMENTS, frame(spark, COMMENTS, rows))
        job.catch_up()
        assert job.result().count() == expected_bursts
    assert collect_sorted_tuples(job.result()) == [(1, ago(hours=1), NOW, 3, 1)]


def test_dedup_state_survives_restarts_until_evicted_by_watermark(spark, new_job):
    job = new_job(comments.RecentCommentStream)
    for bronze_id, (comment_id, hours) in enumerate([(7, 20), (7, 19), (8, 1), (7, 0)]):
        row = raw(bronze_id, "comment", comment_id, {"parent": 1, "time": 0})
        job.inbox.deliver(
            BRONZE, frame(spark, BRONZE, [row | {"polled_at": ago(hours=hours)}])
        )
        job.catch_up()
    assert collect_sorted_tuples(job.result(), "bronze_id", "comment_id") == [
        (0, 7),
        (2, 8),
        (3, 7),
    ]


def test_dedup_retains_on_time_comments_and_drops_duplicates_within_watermark(
    spark, new_job, sample_dir
):
    watermark_delay = timedelta(hours=6)
    max_event_time = ago(days=99)
    valid_rows = set()
    on_time_ids = set()
    for row in sorted(
        sql_definition_rows("checked_rows", sample_dir),
        key=lambda row: row["bronze_id"],
    ):
        if row["entity_type"] == "comment" and not row["reasons"]:
            valid_rows.add(
                (row["polled_at"], row["bronze_id"], row["entity_id"], row["parent"])
            )
            if row["polled_at"] > max_event_time - watermark_delay:
                on_time_ids.add(row["entity_id"])
        max_event_time = max(max_event_time, row["polled_at"])
    job = new_job(comments.RecentCommentStream)
    event_times_by_id = defaultdict(list)
    replay(job, Dataset(spark, sample_dir), 4)
    rows = collect_sorted_tuples(
        job.result(), "polled_at", "bronze_id", "comment_id", "story_id"
    )
    for polled_at, _, comment_id, _ in rows:
        event_times_by_id[comment_id].append(polled_at)
    assert set(rows) <= valid_rows and on_time_ids <= set(event_times_by_id)
    assert all(
        b - a >= watermark_delay
        for times in event_times_by_id.values()
        for a, b in pairwise(times)
    )


def test_running_stream_processes_new_deliveries(spark, new_job):
    job = new_job(trends.ScoreAlertStream)
    query = job.start(every=timedelta(milliseconds=200))
    try:
        for hours, score in ((2, 120), (1, 40), (0, 130)):
            rows = [snapshot(1, ago(hours=hours), score=score)]
            job.inbox.deliver(SNAPSHOTS, frame(spark, SNAPSHOTS, rows))
            time.sleep(0.2)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "threshold", "score") == [
        (50, 120),
        (100, 120),
    ]


@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_capture", layers.CaptureStream),
        ("stream_discussion_bursts", comments.BurstStream),
    ],
)
def test_replay_in_ten_deliveries_matches_sql_definition(new_job, data, name, job_type):
    job = new_job(job_type)
    replay(job, data, 10)
    assert_matches_definition(job.result(), name, data.folder)


def test_backlog_is_applied_exactly_once_in_batches_of_whole_deliveries(new_job, data):
    job = new_job(comments.KeywordCountStream, data, portion_bytes=1)
    applied_batches = []
    [spec], original_apply = job.inputs, job.apply
    deliveries = [
        data.read(spec).filter(f"pmod(comment_id, 3) = {n}") for n in range(3)
    ]
    for df in deliveries:
        job.inbox.deliver(spec, df.repartition(2))

    def apply_and_fail_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        applied_batches.append(collect_sorted_tuples(batch_df, "comment_id"))
        if len(applied_batches) == 2:
            raise InterruptedError("stopped for the test")

    job.apply = apply_and_fail_once
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up()
    job.catch_up()
    assert applied_batches == [
        collect_sorted_tuples(deliveries[n], "comment_id") for n in (0, 1, 1, 2)
    ]
    assert_matches_definition(job.result(), "stream_keyword_counts", data.folder)


def test_capture_resolves_only_stories_affected_by_the_batch(
    spark, new_job, monkeypatch
):
    job = new_job(layers.CaptureStream)
    resolved_ids = []
    original_item_requests = layers.item_requests

    def spy_item_requests(entries, items):
        resolved_ids.append(
            [story_id for (story_id,) in collect_sorted_tuples(entries, "story_id")]
        )
        return original_item_requests(entries, items)

    monkeypatch.setattr(layers, "item_requests", spy_item_requests)
    listings = [
        listing_response(n, name, [n])
        for n, name in enumerate(["Top", "New", "Ask"], 1)
    ]
    job.inbox.deliver(LISTING_RESPONSES, frame(spark, LISTING_RESPONSES, listings))
    for items in ([{"id": 1}, {"id": 2, "kids": [4, 5]}], [{"id": 4}]):
        rows = [item_response(item["id"], item["id"], item) for item in items]
        job.inbox.deliver(ITEM_RESPONSES, frame(spark, ITEM_RESPONSES, rows))
        job.catch_up()
    job.close()
    assert resolved_ids == [[1, 2, 3], [2]]
    assert collect_sorted_tuples(job.result(), "entity_id") == [(1,), (2,), (4,)]
    missing = collect_sorted_tuples(
        job.warehouse.failed_requests.read(), "listing", "item_id", "reason"
    )
    assert missing == [
        ("ask", 3, "missing"),
        ("new", 5, "missing"),
        ("show", None, "missing"),
    ]


def test_comment_batch_reads_only_affected_date_partitions(spark, new_job):
    job = new_job(comments.BurstStream)
    midnight = ago(hours=12)
    history = [comment(days, at=ago(days=days)) for days in (5, 10, 15)]
    evening_comment = comment(1, at=midnight - timedelta(minutes=20))
    for rows in (
        [*history, evening_comment],
        [comment(2, at=midnight), comment(3, at=ago(days=20))],
    ):
        job.inbox.deliver(COMMENTS, frame(spark, COMMENTS, rows))
        job.catch_up()
        corrupt_partition_files(
            job.warehouse.table(comments.BURST_COMMENTS), before=ago(days=1)
        )
    assert collect_sorted_tuples(job.result(), "comment_count") == [(1,)] * 4 + [(2,)]


def test_duplicate_comments_are_dropped_before_the_state_store(spark, new_job):
    job = new_job(comments.RecentCommentStream)
    rows = [raw(n, "comment", 7, {"parent": 1, "time": 0}) for n in range(500)]
    job.inbox.deliver(BRONZE, frame(spark, BRONZE, rows).coalesce(1))
    query = job.start(every=None)
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
