"""Tests comparing joins and sequence operators to naive results, with and without hot keys."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from storytide.operators import sequences
from storytide.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    lookup_join,
    prepartitioned_join,
    salted_join,
    tiled_join,
)
from storytide.session import create_local_dataframe
from tests.support import physical_plan, override_spark_conf, collect_sorted_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "100",
}


@pytest.fixture
def series():
    """Return (key, position, value) rows. Key 0 is a hot key with a long run of null values."""
    choice = random.Random(5).choice
    values = [
        None if 40 < n < 140 else choice([None, 1, 1, 1, 2, 7]) for n in range(200)
    ]
    return sorted(
        (choice([0, 0, 0, 1, 2 + n]), n, value) for n, value in enumerate(values)
    )


def make_series_df(spark, series):
    return create_local_dataframe(spark, series, "key int, position int, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, any_skew, series, how):
    df = make_series_df(spark, series)
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "value long, x string"
    )
    joined_dfs = [
        join(df, lookup_df, ["value"], how) for join in (salted_join, lookup_join)
    ]
    if how == "inner":
        joined_dfs.append(tiled_join(df, lookup_df, ["value"]))
    expected = collect_sorted_tuples(df.join(lookup_df, "value", how))
    assert all(collect_sorted_tuples(joined_df) == expected for joined_df in joined_dfs)


@pytest.mark.parametrize("join", [salted_join, tiled_join])
def test_hot_key_is_distributed_across_partitions(spark, join):
    left_df, right_df = (
        spark.range(300).selectExpr("1 AS key", f"id AS {name}") for name in "ab"
    )
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF):
        local_dfs = (
            create_local_dataframe(spark, df.collect(), df.schema.toDDL())
            for df in (left_df, right_df)
        )
        partition_sizes = Counter(
            collect_sorted_tuples(
                join(*local_dfs, ["key"]).select(F.spark_partition_id())
            )
        )
    assert (
        sum(partition_sizes.values()) == 90_000
        and max(partition_sizes.values()) < 36_000
    )


@pytest.mark.parametrize("broadcast_rows", ["2000", "0"], ids=["broadcast", "shuffled"])
def test_salted_join_splits_each_of_over_1000_hot_keys(spark, broadcast_rows):
    df = spark.range(1200 * 101).selectExpr("id % 1200 AS key", "id")
    lookup_df = spark.range(1200).selectExpr("id AS key", "-id AS found")
    with override_spark_conf(
        spark, SHUFFLE_JOIN_CONF | {BROADCAST_ROWS_SETTING: broadcast_rows}
    ):
        joined_df = salted_join(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        grouped = joined_df.filter("found = -key").groupBy("key")
        key_stats = collect_sorted_tuples(
            grouped.agg(F.count("*"), F.count_distinct("task"))
        )
    assert len(key_stats) == 1200 and all(
        count == 101 and num_tasks > 3 for _, count, num_tasks in key_stats
    )


def test_aqe_splits_skewed_partitions_when_joining_to_an_aggregate(spark):
    skewed_key = F.greatest("id", F.lit(15_000))
    df = spark.range(0, 30_000, numPartitions=8).withColumn("key", skewed_key)
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF | small_thresholds):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in physical_plan(joined_df)


def test_prepartitioned_join_shuffles_only_the_lookup_side(spark, any_skew, series):
    df = make_series_df(spark, series)
    lookup_dfs = [
        spark.range(size).selectExpr("id AS key", "-id AS found") for size in (2, 50)
    ]
    broadcast_disabled = override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, prepartitioned_join(df, ["key"]) as join:
        assert all(
            collect_sorted_tuples(join(lookup_df))
            == collect_sorted_tuples(df.join(lookup_df, "key"))
            for lookup_df in lookup_dfs
        )
        assert physical_plan(join(lookup_dfs[0])).count("ENSURE_REQUIREMENTS") == 1


def test_previous_non_null_and_preceding_sum(spark, any_skew, series):
    df = make_series_df(spark, series)
    df = sequences.with_previous_non_null(df, ["key"], ["position"], "value", "last")
    df = sequences.with_preceding_sum(df, ["key"], ["position"], "value", "total")
    expected = []
    for key, position, value in series:
        preceding = [
            v for k, p, v in series if k == key and p < position and v is not None
        ]
        expected.append(
            (key, position, value, preceding[-1] if preceding else None, sum(preceding))
        )
    assert collect_sorted_tuples(df) == expected


def test_collapse_runs_groups_consecutive_equal_values(spark, any_skew, series):
    runs_df = sequences.collapse_runs(
        make_series_df(spark, series),
        keys=["key"],
        order=["position"],
        values=["position", "value"],
        breaks=lambda previous, current: ~previous["value"].eqNullSafe(
            current["value"]
        ),
    )
    expected, run_counts = [], Counter()
    for (key, _), run in groupby(series, lambda row: (row[0], row[2])):
        positions = [position for _, position, _ in run]
        run_counts[key] += 1
        expected.append(
            (key, run_counts[key], positions[0], positions[-1], len(positions))
        )
    bounds_df = runs_df.withColumns(
        {"from": F.col("first.position"), "to": F.col("last.position")}
    )
    assert (
        collect_sorted_tuples(bounds_df, "key", "run", "from", "to", "length")
        == expected
    )


def test_exact_medians_from_histogram(spark, any_skew):
    groups = {
        0: [5],
        1: [1, 4],
        2: [1, 1, 9, 9],
        3: [1, 2, 2, 9],
        4: [*range(40), 0, 0, 39],
    }
    histogram = [
        (key, *entry) for key in groups for entry in Counter(groups[key]).items()
    ]
    df = create_local_dataframe(
        spark, [*histogram, (0, None, 9)], "key int, value int, n long"
    )
    medians = dict(
        collect_sorted_tuples(sequences.exact_medians(df, ["key"], "value", "n"))
    )
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_global_rank_is_equal_for_ties(spark, any_skew):
    values = [*range(-5, 20), *[0] * 30, 19, 7]
    df = create_local_dataframe(spark, enumerate(values), "id int, value int")
    expected = [
        (n, value, 1 + sum(v > value for v in values)) for n, value in enumerate(values)
    ]
    assert (
        collect_sorted_tuples(sequences.with_global_rank(df, "value", "rank"))
        == expected
    )
