"""More input makes more tasks, not larger ones. All rows here are made up for the tests."""

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storytide import catalog
from storytide.analytics.reposts import repost_clusters
from storytide.models.outlook import build_first_day_outcomes
from storytide.models.recommendations import recommend_domains
from storytide.operators import relational
from storytide.operators.history import compute_velocity_intervals
from storytide.operators.skew import TASK_ROWS_SETTING, limit_split_size
from storytide.operators.timeline import extract_polls, paginate_polls
from storytide.plans.archive import build_item_versions
from storytide.schemas import BRONZE, SNAPSHOTS
from storytide.session import TASK_BYTES_SETTING, create_local_dataframe
from storytide.sources.dataset import Dataset
from storytide.sources.inbox import Inbox
from storytide.sources.warehouse import Warehouse
from storytide.streaming import trends
from storytide.streaming.replay import replay
from tests.support import (
    ago,
    frame,
    physical_plan,
    raw,
    override_spark_conf,
    snapshot,
    collect_sorted_tuples,
    write_dataset,
)

SNAPSHOT_ROWS = [
    snapshot(
        story_id,
        ago(hours=2 * story_id + poll),
        score=story_id + poll,
        title=f"title {story_id}",
    )
    for poll in range(20)
    for story_id in range(100)
]


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def test_velocity_task_count_scales_with_snapshot_count(spark):
    snapshots_df = frame(spark, SNAPSHOTS, SNAPSHOT_ROWS)
    timeline = next(paginate_polls(extract_polls(snapshots_df)))
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "100"}):
        intervals_df = compute_velocity_intervals(snapshots_df, timeline)
    assert len(count_rows_per_task(intervals_df)) > 15
    assert collect_sorted_tuples(intervals_df) == collect_sorted_tuples(
        compute_velocity_intervals(snapshots_df, timeline)
    )


MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Use Spark's single-core partition defaults with a task size limit small tables exceed."""
    default_conf = {
        MAX_PARTITION_BYTES_KEY: "128m",
        ADVISORY_PARTITION_SIZE_KEY: "64MB",
        "spark.sql.files.minPartitionNum": "1",
    }
    with override_spark_conf(spark, {**default_conf, TASK_BYTES_SETTING: "16k"}):
        yield


def test_partition_size_settings_are_lowered_but_never_raised(
    spark, tmp_path, small_tasks
):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "4096")
    Warehouse(spark, str(tmp_path))
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("4096", "16k")


@pytest.mark.parametrize(
    "job",
    [
        "current_stories_upsert",
        "predict_peak_score",
        "predict_top_listing",
        "repost_clusters",
        "stream_score_alerts",
        "stream_trending_keywords",
    ],
)
def test_jobs_read_snapshots_in_small_splits(
    spark, tmp_path, monkeypatch, small_tasks, job
):
    data_dir = write_dataset(tmp_path, story_snapshots=SNAPSHOT_ROWS)
    filename = "story_snapshots.parquet"
    pq.write_table(
        pq.read_table(tmp_path / filename), tmp_path / filename, row_group_size=50
    )
    original_read = Dataset.read
    split_sizes_per_read = []

    def spy_read(data: Dataset, spec) -> DataFrame:
        df = original_read(data, spec)
        if spec.name == SNAPSHOTS.name:
            split_sizes_per_read.append(count_rows_per_task(df))
        return df

    monkeypatch.setattr(Dataset, "read", spy_read)
    assert collect_sorted_tuples(catalog.discover_jobs()[job](spark, data_dir))
    assert {sum(sizes) for sizes in split_sizes_per_read} == {len(SNAPSHOT_ROWS)}
    assert max(map(max, split_sizes_per_read)) < len(SNAPSHOT_ROWS) / 3


def test_first_day_outcomes_task_count_scales_with_snapshot_count(spark, any_skew):
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "100"}):
        outcomes_df = build_first_day_outcomes(frame(spark, SNAPSHOTS, SNAPSHOT_ROWS))
    assert re.search(
        r"hashpartitioning\(story_id#[^)]*, 20\)", physical_plan(outcomes_df)
    )
    assert collect_sorted_tuples(outcomes_df, "story_id", "peak_score") == [
        (n, n + 19) for n in range(100)
    ]


def test_domain_recommendation_task_count_scales_with_candidate_count(spark, any_skew):
    interactions = {
        (f"a{n}", f"d{n * step % 23}", 1)
        for n in range(30)
        for step in range(1, 2 + n % 7)
    }
    interactions_df = create_local_dataframe(
        spark, sorted(interactions), "author string, domain string, comments long"
    )
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "60"}):
        recommendations_df = recommend_domains(interactions_df)
    for key in ("audience", "author"):
        partition_counts = re.findall(
            rf"hashpartitioning\({key}#[^)]*, (\d+)\)",
            physical_plan(recommendations_df),
        )
        assert max(map(int, partition_counts)) > 15
    rows = collect_sorted_tuples(recommendations_df)
    assert len(rows) == 30 * 5 and not interactions & {
        (row[0], row[2], 1) for row in rows
    }
    with override_spark_conf(spark, {"spark.storytide.hotKeyRows": "1000000"}):
        assert rows == collect_sorted_tuples(recommend_domains(interactions_df))


def test_item_versions_task_count_scales_with_fetch_count(spark):
    fetches = [raw(n, "story", n % 200, {"score": n // 800}) for n in range(1000)]
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "50"}):
        versions_df = build_item_versions(frame(spark, BRONZE, fetches))
    assert len(count_rows_per_task(versions_df)) > 15
    expected = [
        (item_id, *version) for item_id in range(200) for version in ((1, 4), (2, 1))
    ]
    assert (
        collect_sorted_tuples(versions_df, "entity_id", "version", "fetches")
        == expected
    )


@pytest.fixture
def one_row_group(spark, tmp_path) -> Iterator[Dataset]:
    """Yield a dataset with enough snapshots for twenty tasks in a single Parquet row group."""
    data_dir = write_dataset(tmp_path / "data", story_snapshots=SNAPSHOT_ROWS)
    assert pq.ParquetFile(f"{data_dir}/story_snapshots.parquet").num_row_groups == 1
    with override_spark_conf(spark, {TASK_ROWS_SETTING: "100"}):
        yield Dataset(spark, data_dir)


@pytest.fixture
def sorted_splits(monkeypatch) -> list[int]:
    """Record the row count of every input split that `top_per_key` sorts."""
    original_top_per_key = relational.top_per_key
    split_sizes = []

    def spy_top_per_key(df: DataFrame, *args, **kwargs) -> DataFrame:
        split_sizes.extend(count_rows_per_task(df))
        return original_top_per_key(df, *args, **kwargs)

    monkeypatch.setattr(relational, "top_per_key", spy_top_per_key)
    return split_sizes


def test_first_day_outcomes_split_large_row_group_before_sorting(
    one_row_group, sorted_splits, any_skew
):
    outcomes = collect_sorted_tuples(
        build_first_day_outcomes(one_row_group.snapshots),
        "story_id",
        "polled_at",
        "peak_score",
    )
    assert outcomes == [(n, ago(hours=2 * n + 19), n + 19) for n in range(100)]
    assert sum(sorted_splits) == len(SNAPSHOT_ROWS) and max(sorted_splits) <= 200


def test_repost_clusters_split_large_row_group_before_sorting(
    one_row_group, sorted_splits
):
    clusters_df = repost_clusters(one_row_group.snapshots)
    rows = collect_sorted_tuples(
        clusters_df, "story_id", "cluster_id", "cluster_size", "cluster_points"
    )
    assert rows == [(n, n, 1, n) for n in range(100)]
    assert sum(sorted_splits) == len(SNAPSHOT_ROWS) and max(sorted_splits) <= 200


@pytest.mark.parametrize("stories", [0, 20])
def test_limit_split_size_is_noop_for_small_splits(one_row_group, stories):
    small_df = one_row_group.snapshots.filter(F.col("story_id") < stories)
    assert limit_split_size(small_df) is small_df


def test_replay_writes_delivery_partitions_without_sorting(
    spark, one_row_group, tmp_path, monkeypatch
):
    def partitioned_write_has_sort() -> bool:
        plan = spark.sql(
            "EXPLAIN INSERT INTO dealt SELECT id, id % 2 FROM range(9)"
        ).first()[0]
        assert "WriteFiles" in plan
        return "Sort [" in plan

    original_prepare, sort_flags = Inbox.prepare, []

    def spy_prepare(inbox: Inbox, spec, df: DataFrame):
        sort_flags.append(partitioned_write_has_sort())
        return original_prepare(inbox, spec, df)

    monkeypatch.setattr(Inbox, "prepare", spy_prepare)
    spark.sql(
        "CREATE TABLE dealt (id bigint, delivery bigint) USING parquet "
        f"PARTITIONED BY (delivery) LOCATION '{tmp_path / 'dealt'}'"
    )
    try:
        alerts_df = trends.run_stream_score_alerts(spark, one_row_group.folder)
        assert sort_flags == [False] and partitioned_write_has_sort()
    finally:
        spark.sql("DROP TABLE dealt")
    expected = [
        (n, threshold, n + 19)
        for n in range(100)
        for threshold in (50, 100)
        if n + 19 >= threshold
    ]
    assert (
        collect_sorted_tuples(alerts_df, "story_id", "threshold", "score") == expected
    )


@pytest.mark.parametrize("replayed", [True, False], ids=["replayed", "delivered"])
def test_large_row_group_is_split_into_small_inbox_files(
    one_row_group, warehouse, tmp_path, replayed
):
    job = trends.KeywordTrendStream(
        Inbox(warehouse.spark, str(tmp_path / "inbox")), warehouse
    )
    if replayed:
        replay(job, one_row_group)
    else:
        job.inbox.deliver(trends.STORY_TITLE_SNAPSHOTS, one_row_group.snapshots)
        job.catch_up()
    split_sizes = count_rows_per_task(job.inbox.read(trends.STORY_TITLE_SNAPSHOTS))
    assert sum(split_sizes) == len(SNAPSHOT_ROWS) and max(split_sizes) <= 200
    assert collect_sorted_tuples(
        job.result(), "keyword", "recent_count", "baseline_count"
    ) == [("title", 13, 72)]
