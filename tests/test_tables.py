"""Tests for table storage and the shared working directory."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from storytide.schemas import COMMENTS, SNAPSHOTS, TableSpec
from storytide.session import (
    cached,
    create_local_dataframe,
    materialize,
    materialize_with_metric,
    new_work_dir,
)
from storytide.sources import tables
from storytide.sources.tables import Table
from tests.crashes import fail_first_task_attempt
from tests.support import (
    NOW,
    ago,
    comment,
    frame,
    physical_plan,
    snapshot,
    collect_sorted_tuples,
)

PAIRS = TableSpec("pairs", "name string, value int", key=("name",))


def pairs(spark, **values):
    return create_local_dataframe(spark, values.items(), PAIRS.ddl)


def test_seed_rows_take_precedence_and_are_not_copied(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS, seed=pairs(spark, a=1))
    assert table.insert_new(pairs(spark, a=2, b=2)) == 1
    assert table.insert_new(pairs(spark, b=3)) == 0
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.added()) == [("b", 2)]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "string(id) AS name", "1 AS value"
    )
    table = warehouse.table(PAIRS)
    assert table.append(fail_first_task_attempt(df)) == table.read().count() == 30_000
    materialized_df, total = materialize_with_metric(
        fail_first_task_attempt(df), F.sum("value")
    )
    assert total == materialized_df.count() == 30_000


def test_time_bounds_prune_date_partitions(spark, warehouse):
    timestamps = [
        ago(days=2),
        ago(hours=1, microseconds=1),
        ago(hours=1),
        NOW,
        ago(hours=-1),
    ]
    stories = [snapshot(story_id, ts) for story_id, ts in enumerate(timestamps)]
    warehouse.snapshots.append(frame(spark, SNAPSHOTS, stories))
    df = warehouse.snapshots.read(ago(hours=1), NOW)
    assert collect_sorted_tuples(df, "story_id") == [(2,), (3,)]
    assert "PartitionFilters: [isnotnull(poll_date" in physical_plan(df)


def test_time_bounds_are_exact_at_min_and_max_timestamps(spark, warehouse):
    table = warehouse.table(COMMENTS)
    bounds = [ts.replace(tzinfo=timezone.utc) for ts in (datetime.min, datetime.max)]
    table.append(
        frame(spark, COMMENTS, [comment(n, at=ts) for n, ts in enumerate(bounds)])
    )
    assert [
        collect_sorted_tuples(table.read(ts, ts), "comment_id") for ts in bounds
    ] == [[(0,)], [(1,)]]


def test_append_writes_one_file_per_date_partition(spark, warehouse):
    df = frame(spark, COMMENTS, [comment(n, at=ago(days=n % 3)) for n in range(60)])
    table = warehouse.table(COMMENTS)
    assert table.append(df.repartition(8)) == 60
    assert len(table.read().inputFiles()) == 3


def test_upserts_replace_and_delete_across_a_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
    table, expected = warehouse.upsert_table(PAIRS), {}
    steps = [
        ({"a": 0, "b": 0}, "c"),
        ({"c": 1}, "a"),
        ({"b": 2}, "b"),
        ({"a": 3}, "c"),
        ({}, "b"),
    ]
    for version, (values, deleted_key) in enumerate(steps):
        previous_rows = sorted(expected.items())
        table.upsert(
            pairs(spark, **values), version, pairs(spark, **{deleted_key: None})
        )
        expected = {
            name: expected[name] for name in expected if name != deleted_key
        } | values
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert collect_sorted_tuples(table.read(before=version)) == previous_rows
    assert len(list(Path(table.path).glob("*-whole-*"))) == 2


def test_counters_increment_once_per_version_across_a_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 1)
    table = warehouse.counter_table(PAIRS)
    for version in (0, 1, 1, 2, 3):
        table.add(pairs(spark, a=1).union(pairs(spark, a=10, b=version)), version)
    assert collect_sorted_tuples(table.read()) == [("a", 44), ("b", 6)]
    with pytest.raises(TypeError, match="has changes"):
        warehouse.versioned_table(PAIRS).read()


def test_version_commits_are_atomic_and_idempotent(spark, warehouse):
    table = warehouse.versioned_table(PAIRS)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            pairs(spark, a=1).repartition(2).withColumn("value", F.raise_error("no")), 0
        )
    assert table.next_version() == 0
    table.replace(pairs(spark, a=2), 0)
    table.replace(pairs(spark, a=3), 0)
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(pairs(spark, a=1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_dir(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_eager_cache_is_fully_materialized_on_context_entry(spark, tmp_path):
    spark.range(100, numPartitions=4).write.parquet(str(tmp_path / "numbers"))
    with cached(spark.read.parquet(str(tmp_path / "numbers")), eager=True) as cached_df:
        # Corrupt the source files so that any recomputation would fail.
        for part_file in tmp_path.glob("numbers/*.parquet"):
            part_file.write_bytes(b"no longer readable")
        assert collect_sorted_tuples(cached_df) == [(number,) for number in range(100)]
