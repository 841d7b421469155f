"""Skew-aware window operations that avoid processing an entire hot key in one task.

Regular keys use a single window. Hot keys are range-partitioned into consecutive chunks that are
processed independently, with one summary row per chunk propagating state across boundaries.

`order` must uniquely identify a row within its key. Hot key detection requires an extra scan, so if
the input is expensive to compute, pass a cheaper DataFrame with the same keys as `sized_by`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storytide.functions.instants import to_micros
from storytide.operators.relational import union_all
from storytide.operators.skew import (
    repartition_by_key,
    count_keys,
    needs_more_partitions,
    salted_join,
    get_shuffle_partitions,
)
from storytide.session import materialize

CHUNK_COLUMN = "_chunk"


def _split_by_skew(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, in enough tasks for a window, and those of hot keys, if any."""
    row_count, hot_keys = count_keys(df if sized_by is None else sized_by, keys)
    regular_df, hot_df = (df, None) if hot_keys is None else hot_keys.split(df)
    if needs_more_partitions(df.sparkSession, row_count):
        regular_df = repartition_by_key(regular_df, keys, row_count)
    return regular_df, hot_df


def _split_and_chunk_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sized_by: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of hot keys with their chunk number, if any."""
    regular_df, hot_df = _split_by_skew(df, keys, sized_by)
    if hot_df is None:
        return regular_df, None
    partitioned = hot_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    # Range boundaries are sampled, so materialize the chunk ids to keep them stable downstream.
    return regular_df, materialize(
        partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id())
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the key's preceding rows."""
    last_non_null = F.last(value_col, ignorenulls=True)
    regular_df, hot_df = _split_and_chunk_hot_keys(df, keys, order, sized_by)
    result = regular_df.withColumn(
        output_col, last_non_null.over(_preceding_rows_window(keys, order))
    )
    if hot_df is None:
        return result
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order))
    last_per_chunk = hot_df.groupBy(*keys, CHUNK_COLUMN).agg(
        F.max_by(value_col, sort_key).alias(value_col)
    )
    carryover = last_per_chunk.select(
        *keys,
        CHUNK_COLUMN,
        last_non_null.over(_preceding_rows_window(keys, [CHUNK_COLUMN])).alias(
            output_col
        ),
    )
    filled = F.coalesce(
        last_non_null.over(_preceding_rows_window([*keys, CHUNK_COLUMN], order)),
        output_col,
    )
    hot_result = hot_df.join(carryover, [*keys, CHUNK_COLUMN]).withColumn(
        output_col, filled
    )
    return result.unionByName(hot_result.drop(CHUNK_COLUMN))


def with_first_in_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    value_col: str,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with the key's first `value_col` in the inclusive `lookback` window.

    `value_col` must sort in row order, e.g. a struct whose first field is `time_col`.
    """
    epoch_micros = F.unix_micros(time_col)
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(epoch_micros)
        .rangeBetween(-to_micros(lookback), 0)
    )
    regular_df, hot_df = _split_by_skew(df, keys, sized_by)
    result = regular_df.withColumn(output_col, F.min(value_col).over(trailing_window))
    if hot_df is None:
        return result
    # A sliding frame is quadratic for dense keys. Use an as-of lookup instead: in reverse time
    # order, match each row to the last candidate value seen before passing its window start.
    candidates = hot_df.groupBy(*keys, (-epoch_micros).alias("_age")).agg(
        F.min(value_col).alias("_offer")
    )
    probes = hot_df.withColumn("_age", to_micros(lookback) - epoch_micros)
    combined = union_all([candidates, probes])
    matched = with_previous_non_null(
        combined, keys, ["_age", value_col], "_offer", output_col, sized_by
    )
    return result.unionByName(
        matched.filter(F.col("_offer").isNull()).drop("_age", "_offer")
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over the key's preceding rows, or 0 if none."""

    def sum_over(window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    regular_df, hot_df = _split_and_chunk_hot_keys(df, keys, order, None)
    result = regular_df.withColumn(
        output_col, sum_over(_preceding_rows_window(keys, order))
    )
    if hot_df is None:
        return result
    chunk_sums = hot_df.groupBy(*keys, CHUNK_COLUMN).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = chunk_sums.select(
        *keys,
        CHUNK_COLUMN,
        sum_over(_preceding_rows_window(keys, [CHUNK_COLUMN])).alias(output_col),
    )
    running_sum = F.col(output_col) + sum_over(
        _preceding_rows_window([*keys, CHUNK_COLUMN], order)
    )
    hot_result = hot_df.join(offsets, [*keys, CHUNK_COLUMN]).withColumn(
        output_col, running_sum
    )
    return result.unionByName(hot_result.drop(CHUNK_COLUMN))


def with_global_rank(df: DataFrame, metric_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the global SQL `RANK` by descending `metric_col` (must be non-null).

    Only the distinct values are sorted, under a single key that is chunked if it is large.
    """
    materialized = materialize(df.withColumn("_ranking", F.lit(metric_col)))
    histogram = materialized.groupBy("_ranking", metric_col).agg(
        F.count("*").alias("_rows")
    )
    cumulative = with_preceding_sum(
        histogram, ["_ranking"], [F.desc(metric_col)], "_rows", "_ahead"
    )
    ranks = cumulative.select(metric_col, (F.col("_ahead") + 1).alias(output_col))
    return salted_join(materialized, ranks, [metric_col]).select(
        *df.columns, output_col
    )


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact `median` per key from a histogram with one row per key and value."""
    value_counts = histogram.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, count_col
    )
    midpoints = value_counts.groupBy(*keys).agg((F.sum(count_col) / 2).alias("_half"))
    cumulative = with_preceding_sum(
        value_counts, keys, [value_col], count_col, "_below"
    ).join(midpoints, list(keys))
    median_rows = cumulative.filter(
        F.col("_half").between(F.col("_below"), F.col("_below") + F.col(count_col))
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    breaks: Callable[[Column, Column], Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows into runs (gaps and islands).

    `breaks(previous, current)` takes two structs of `values` and returns whether a new run starts.
    The result has the keys, a 1-based `run` number, the `first` and `last` structs, and `length`.
    """
    states = df.select(*keys, *order, F.struct(*values).alias("_state"))
    regular_df, hot_df = _split_and_chunk_hot_keys(states, keys, order, sized_by)
    runs = _collapse_runs_per_group(regular_df, keys, order, breaks)
    if hot_df is None:
        return runs
    chunk_runs = _collapse_runs_per_group(hot_df, [*keys, CHUNK_COLUMN], order, breaks)
    return runs.unionByName(_merge_chunk_runs(chunk_runs, keys, breaks))


def _run_start_flag(previous: Column, current: Column, breaks: Callable) -> Column:
    return F.when(previous.isNull() | breaks(previous, current), 1).otherwise(0)


def _collapse_runs_per_group(
    states: DataFrame, group_cols: Sequence[str], order: Sequence[str], breaks: Callable
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    numbered = states.withColumns(
        {
            "_previous": F.lag("_state").over(window),
            "_position": F.row_number().over(window),
        }
    )
    run_id = F.sum(_run_start_flag(F.col("_previous"), F.col("_state"), breaks)).over(
        cumulative_window
    )
    return (
        numbered.withColumn("run", run_id)
        .groupBy(*group_cols, "run")
        .agg(
            F.min_by("_state", "_position").alias("first"),
            F.max_by("_state", "_position").alias("last"),
            F.count("*").alias("length"),
        )
    )


def _merge_chunk_runs(
    chunk_runs: DataFrame, keys: Sequence[str], breaks: Callable
) -> DataFrame:
    """Renumber per-chunk runs and merge those that span chunk boundaries."""
    chunk_summaries = chunk_runs.groupBy(*keys, CHUNK_COLUMN).agg(
        F.min_by("first", "run").alias("head"),
        F.max_by("last", "run").alias("tail"),
        F.max("run").alias("runs"),
    )
    window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    new_run_count = (
        F.col("runs") - 1 + _run_start_flag(F.col("previous"), F.col("head"), breaks)
    )
    offsets = chunk_summaries.withColumn("previous", F.lag("tail").over(window)).select(
        *keys,
        CHUNK_COLUMN,
        (F.sum(new_run_count).over(window) - F.col("runs")).alias("offset"),
    )
    return (
        chunk_runs.join(offsets, [*keys, CHUNK_COLUMN])
        .groupBy(*keys, (F.col("run") + F.col("offset")).alias("run"))
        .agg(
            F.min_by("first", CHUNK_COLUMN).alias("first"),
            F.max_by("last", CHUNK_COLUMN).alias("last"),
            F.sum("length").alias("length"),
        )
    )
