"""Generic DataFrame operators for per-key selection and ranking.

The per-key operators filter on `row_number`, which Spark applies both before and after the
shuffle. Each task therefore shuffles only its top rows for a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storytide.functions.instants import from_micros, timestamp_literal


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered from 1 in the column named by `rank`.

    With `dense`, rows that tie on `order` share the same rank.
    """
    rank_function = F.dense_rank() if dense else F.row_number()
    position = rank_function.over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, position).filter(F.col(rank) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`."""
    return top_per_key(rows, keys, order, 1, rank="_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`."""
    return first_per_key(rows, keys, [F.desc(name) for name in order])


def global_top_n(rows: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure`, ranked from 1. Ties are broken by ascending `key`."""
    top_rows = rows.orderBy(F.desc(measure), key).limit(n)
    entry = F.struct(
        (-F.col(measure)).alias("order"), key, F.struct(*rows.columns).alias("row")
    )
    collected = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = collected.select(F.posexplode("entries"))
    return ranked.select((F.col("pos") + 1).alias("rank"), "col.row.*")


def max_with_key(measure: str, key: str) -> Column:
    """Aggregate to a struct of the maximum integer `measure` and the smallest `key` that has it."""
    return F.min(F.struct((-F.col(measure).cast("long")).alias("_order"), key, measure))


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    nulls_equal: bool = False,
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`."""
    existing_keys = existing.select(
        *(F.col(key).alias(f"_stored_{key}") for key in keys)
    )
    key_pairs = [(F.col(key), F.col(f"_stored_{key}")) for key in keys]
    join_conditions = [
        left.eqNullSafe(right) if nulls_equal else left == right
        for left, right in key_pairs
    ]
    return incoming.join(existing_keys, join_conditions, "left_anti")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_counts_per_key(
    rows: DataFrame, key: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column for each named DataFrame with its row count per key, or 0 if no rows match."""
    tagged = (
        df.select(key, F.lit(name).alias("_name")) for name, df in dfs_by_name.items()
    )
    count_exprs = (
        F.count_if(F.col("_name") == name).alias(name) for name in dfs_by_name
    )
    counts = union_all(tagged).groupBy(key).agg(*count_exprs)
    return rows.join(counts, key, "left").fillna(0, list(dfs_by_name))


def filter_by_poll(
    rows: DataFrame, poll_id: str, entity_type: str | None = None
) -> DataFrame:
    """Filter rows by poll and, optionally, by entity type."""
    poll_rows = rows.filter(F.col("poll_id") == poll_id)
    return (
        poll_rows
        if entity_type is None
        else poll_rows.filter(F.col("entity_type") == entity_type)
    )


def filter_by_time_range(
    rows: DataFrame,
    column: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Keep rows with `column` between `since` and `until`. Both are inclusive and optional."""
    if since is not None:
        rows = rows.filter(F.col(column) >= timestamp_literal(since))
    if until is not None:
        rows = rows.filter(F.col(column) <= timestamp_literal(until))
    return rows


def get_time_range(rows: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """Return the earliest and latest timestamps in `column`, or None if it has no values."""
    min_micros, max_micros = rows.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def get_max_timestamps(
    rows: DataFrame, *columns: Column | str
) -> list[datetime | None]:
    """Return the latest timestamp in each column, or None for a column with no values."""
    max_micros = rows.agg(*(F.unix_micros(F.max(column)) for column in columns)).first()
    return [None if value is None else from_micros(value) for value in max_micros]


def get_distinct_dates(rows: DataFrame, date_column: Column) -> set[date]:
    """Collect a date column's distinct values, used to select a table's date partitions."""
    return set(rows.agg(F.collect_set(date_column)).first()[0])


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a file-pruning predicate from the minimum and maximum of `column` in `rows`."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))
