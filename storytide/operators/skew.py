"""Join strategies for skewed data.

- `salted_join`: joins to a lookup with few rows per key, when the input is cheap to scan twice.
- `broadcast_or_salted_join`: broadcasts a lookup of known size if it is small, otherwise salts.
- `lookup_join`: relies on adaptive query execution (AQE) to handle skew in expensive inputs.
- `tiled_join`: handles many-to-many joins where a hot key's output is far larger than its input.
- `prepartitioned_join`: joins the same input to successive lookups, as in iterative algorithms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storytide.session import cached, materialize, materialize_with_metric

HOT_KEY_ROWS_SETTING = "spark.storytide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

BROADCAST_ROWS_SETTING = "spark.storytide.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

TASK_ROWS_SETTING = "spark.storytide.taskRows"
DEFAULT_TASK_ROWS = 250_000

# An input split is only worth rewriting once it exceeds this multiple of the target rows per task.
SPLIT_TOLERANCE = 4

IS_HOT_COLUMN = "_is_hot"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and distributed across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a single task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate how many partitions are needed to sort the given number of rows in memory."""
    return math.ceil(rows / get_rows_per_task(spark))


def needs_more_partitions(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count requires more shuffle partitions than are configured."""
    return estimate_num_partitions(spark, rows) > get_shuffle_partitions(spark)


def repartition_by_key(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition by non-skewed keys, scaling the partitions with the estimated row `count`."""
    if needs_more_partitions(rows.sparkSession, count):
        return rows.repartition(
            estimate_num_partitions(rows.sparkSession, count), *keys
        )
    return rows.repartition(*keys)


def limit_split_size(rows: DataFrame) -> DataFrame:
    """Ensure a scan's input splits are small enough to sort in memory, regardless of file layout.

    Spark never splits a Parquet row group. If any split has too many rows, the data is copied to
    smaller files in the work directory, which requires no sort or shuffle.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    split_sizes = rows.groupBy(F.spark_partition_id()).count()
    max_split_size = split_sizes.agg(F.max("count")).first()[0] or 0
    return (
        materialize(rows, rows_per_task)
        if max_split_size > SPLIT_TOLERANCE * rows_per_task
        else rows
    )


def _content_salt(rows: DataFrame, num_salts: int) -> Column:
    """Derive a deterministic salt from row content, so task retries partition rows identically."""
    return F.pmod(F.hash(*rows.columns), F.lit(num_salts))


@dataclass(frozen=True)
class HotKeys:
    """An arbitrarily large set of hot keys, stored as a materialized table of key hashes.

    Hash collisions are harmless: they only cause a regular key to be treated as hot.
    """

    keys: tuple[str, ...]
    hashes: DataFrame
    count: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the boolean `IS_HOT_COLUMN` flag without shuffling a hot key into one partition."""
        spark = rows.sparkSession
        hashed = rows.withColumn("_key_hash", F.xxhash64(*self.keys))
        flags = self.hashes.withColumn(IS_HOT_COLUMN, F.lit(True))
        join_keys = ["_key_hash"]
        if self.count <= broadcast_rows(spark):
            flags = F.broadcast(flags)
        else:
            # The replication factor stays below the row count of every hot key.
            num_salts = min(get_shuffle_partitions(spark), get_hot_key_threshold(spark))
            join_keys = [*join_keys, "_key_salt"]
            hashed = hashed.withColumn("_key_salt", _content_salt(rows, num_salts))
            flags = flags.withColumn(
                "_key_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
            )
        flagged = hashed.join(flags, join_keys, "left")
        return flagged.select(
            *rows.columns, F.col(IS_HOT_COLUMN).isNotNull().alias(IS_HOT_COLUMN)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ordinary keys and those of hot keys."""
        flagged = self.mark(rows)
        return flagged.filter(~F.col(IS_HOT_COLUMN)).drop(
            IS_HOT_COLUMN
        ), flagged.filter(IS_HOT_COLUMN).drop(IS_HOT_COLUMN)

    def scatter(
        self, rows: DataFrame, num_salts: int, salt_col: str = "_salt"
    ) -> DataFrame:
        """Assign a deterministic salt to each hot-key row. All other rows get salt 0."""
        salt = F.when(F.col(IS_HOT_COLUMN), _content_salt(rows, num_salts)).otherwise(0)
        return self.mark(rows).withColumn(salt_col, salt).drop(IS_HOT_COLUMN)

    def replicate(
        self, rows: DataFrame, num_salts: int, salt_col: str = "_salt"
    ) -> DataFrame:
        """Replicate each hot-key row once per salt value. All other rows get salt 0."""
        salt_values = F.sequence(
            F.lit(0), F.when(F.col(IS_HOT_COLUMN), num_salts - 1).otherwise(0)
        )
        return (
            self.mark(rows)
            .withColumn(salt_col, F.explode(salt_values))
            .drop(IS_HOT_COLUMN)
        )


def count_keys(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> tuple[int, HotKeys | None]:
    """Return the total row count and the hot keys (or None), computed in a single job."""
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    observation = Observation()
    observed = key_counts.observe(observation, F.sum("count").alias("rows"))
    hot_key_counts = observed.filter(
        F.col("count") > (above or get_hot_key_threshold(rows.sparkSession))
    )
    hashes, count = materialize_with_metric(hot_key_counts.drop("count"), F.count("*"))
    return observation.get["rows"] or 0, (
        HotKeys(tuple(keys), hashes, count) if count else None
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], above: int | None = None
) -> HotKeys | None:
    """Count rows per key in a separate job and return the hot keys, or None if there are none."""
    return count_keys(rows, keys, above)[1]


def _align_key_types(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast join keys to match `reference_df`: equal values of different types hash differently."""
    return rows.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count: int = 0,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting hot keys to balance the tasks.

    Only hot-key lookup rows are replicated. `rows` should be a scan or a cached DataFrame. If the
    lookup is also large, pass the row count of `rows` as `count` to scale the join's partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of kind {how!r}")
    hot_keys = find_hot_keys(rows, keys)
    is_large = needs_more_partitions(rows.sparkSession, count)
    if hot_keys is None and not is_large:
        return lookup_join(rows, lookup, keys, how)
    lookup = _align_key_types(lookup, rows, keys)
    join_keys = list(keys)
    if hot_keys is not None:
        num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
        rows = hot_keys.scatter(rows, num_salts)
        lookup = hot_keys.replicate(lookup, num_salts)
        join_keys = [*join_keys, "_salt"]
    if is_large:
        rows = repartition_by_key(rows, join_keys, count)
        lookup = repartition_by_key(lookup, join_keys, count)
    return rows.join(lookup, join_keys, how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a narrow `lookup` of known size, broadcasting if small and salting if not."""
    if lookup_row_count <= broadcast_rows(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


@contextmanager
def prepartitioned_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to a lookup, shuffling only the lookup.

    The rows are salted, partitioned and sorted once, and cached for the duration of the block.
    """
    hot_keys = find_hot_keys(rows, keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = 4 * num_partitions
    salted, join_keys = (
        (hot_keys.scatter(rows, num_salts), [*keys, "_salt"])
        if hot_keys
        else (rows, list(keys))
    )
    partitioned = salted.repartition(num_partitions, *join_keys).sortWithinPartitions(
        *join_keys
    )

    def join(lookup: DataFrame) -> DataFrame:
        aligned_lookup = _align_key_types(lookup, rows, keys)
        return partitioned.join(
            (
                hot_keys.replicate(aligned_lookup, num_salts)
                if hot_keys
                else aligned_lookup
            ),
            join_keys,
        ).drop("_salt")

    with cached(partitioned):
        yield join


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with a plan that allows AQE to split skewed partitions.

    AQE only splits them when both sides read directly from a shuffle, which is not the case for a
    lookup just aggregated by the join keys. Also joining on the key hash forces that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    hashed_lookup = _align_key_types(lookup, rows, keys).withColumn("_hash", key_hash)
    return (
        rows.withColumn("_hash", key_hash)
        .join(hashed_lookup, [*keys, "_hash"], how)
        .drop("_hash")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting both to split each hot key's output into a grid of tiles.

    Both sides are scanned twice.
    """
    spark = left.sparkSession
    right = _align_key_types(right, left, keys)
    all_keys = left.select(*keys).unionByName(right.select(*keys))
    hot_keys = find_hot_keys(
        all_keys, keys, above=2 * math.isqrt(get_hot_key_threshold(spark))
    )
    if hot_keys is None:
        return left.join(right, list(keys))
    num_partitions = get_shuffle_partitions(spark)
    grid_size = math.isqrt(4 * num_partitions)
    join_keys = [*keys, "_row", "_column"]

    def partition_by_tile(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return hot_keys.replicate(
            hot_keys.scatter(rows, grid_size, salt_col), grid_size, replica_col
        ).repartition(num_partitions, *join_keys)

    joined = partition_by_tile(left, "_row", "_column").join(
        partition_by_tile(right, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")
