"""Deterministic shuffles, running totals and samples that never load a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storytide.operators.skew import get_shuffle_partitions

_TEMP_COLUMNS = ("_order", "_weight", "_stretch", "_offset")


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    order_bits: int,
    weight: Column,
) -> DataFrame:
    """Add `position`, the total `weight` of all preceding rows in the same group.

    `order` must be an integer uniformly distributed over `order_bits` bits. Its high bits split
    each group into about one range bucket per shuffle partition, so only the bucket totals of a
    group go through a single task. `df` is read twice, and `group_cols` must not contain nulls.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucket = F.shiftright("_order", max(0, order_bits - bucket_bits))
    bucketed = df.withColumns({"_order": order, "_weight": weight}).withColumn(
        "_stretch", bucket
    )
    keys = [*group_cols, "_stretch"]

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum("_weight").over(running_window) - F.col("_weight")

    totals = bucketed.groupBy(*keys).agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        *keys, sum_preceding(group_cols, "_stretch").alias("_offset")
    )
    position = F.col("_offset") + sum_preceding(keys, "_order")
    return (
        bucketed.join(offsets, keys)
        .withColumn("position", position)
        .drop(*_TEMP_COLUMNS)
    )


def with_shuffled_position(
    df: DataFrame, group_cols: Sequence[str], weight: Column, seed: int
) -> DataFrame:
    """Apply `with_position` in a pseudorandom order determined only by row content and `seed`."""
    return with_position(df, group_cols, F.xxhash64(F.lit(seed), "*"), 64, weight)


def bounded_sample(df: DataFrame, key: str, row_count: int, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` of the `row_count` rows by hashing `key`; keep all if they fit."""
    key_hash = F.xxhash64(key)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(row_count, 1))) < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )
