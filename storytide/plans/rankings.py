"""Read per-poll rankings from the gold tables. No silver tables are required."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.relational import filter_by_poll, top_per_key, union_all
from storytide.operators.timeline import latest_poll
from storytide.operators.trends import TOP_N
from storytide.plans.backfill import backfill_domains, create_backfilled_warehouse
from storytide.sources.tables import Table
from storytide.sources.warehouse import Warehouse


def _top_n_per_poll(
    df: DataFrame, entry_col: str, metric_col: str, n: int
) -> DataFrame:
    return top_per_key(df, ["poll_id"], [F.desc(metric_col), entry_col], n)


def _get_poll_partition_dates(warehouse: Warehouse, poll_id: str) -> set[date] | None:
    """Return a poll's partition dates, or None (full scan) if it is missing from the calendar."""
    return warehouse.calendar.page([poll_id]).days("polled_at") or None


def read_rankings(
    warehouse: Warehouse,
    among: Column,
    n: int = TOP_N,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Return the top `n` keywords, stories and domains for each stored poll matching `among`.

    `trend_direction` is null except for domains. `dates` limits the partitions that are scanned.
    """

    def build_ranking(
        name: str, table: Table, entry_col: str, metric_col: str, *extra_cols: str
    ) -> DataFrame:
        return _top_n_per_poll(
            table.added_on(dates).filter(among), entry_col, metric_col, n
        ).select(
            "poll_id",
            F.lit(name).alias("ranking"),
            "rank",
            F.col(entry_col).cast("string").alias("entry"),
            F.col(metric_col).cast("double").alias("measure"),
            "computed_at",
            *extra_cols,
        )

    return union_all(
        [
            build_ranking("keywords", warehouse.keywords, "keyword", "spike_score"),
            build_ranking("stories", warehouse.velocity, "story_id", "points_per_hour"),
            build_ranking(
                "domains", warehouse.domains, "domain", "story_count", "trend_direction"
            ),
        ]
    )


def read_poll_rankings(
    warehouse: Warehouse, poll_id: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return `read_rankings` for one poll, defaulting to the latest poll with gold rows."""
    if poll_id is not None:
        return read_rankings(
            warehouse,
            F.col("poll_id") == poll_id,
            n,
            _get_poll_partition_dates(warehouse, poll_id),
        )
    gold_tables = (warehouse.keywords, warehouse.velocity, warehouse.domains)
    partition_dates = sorted(day for table in gold_tables for day in table.days())[-1:]
    gold_df = union_all(table.added_on(partition_dates) for table in gold_tables)
    latest = latest_poll(gold_df.withColumnRenamed("computed_at", "polled_at"))
    return read_rankings(
        warehouse, F.col("poll_id") == latest.poll_id, n, partition_dates
    )


def read_domain_rankings(
    warehouse: Warehouse, poll_id: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` domains by story count, with trend labels, for `poll_id` or every poll."""
    stats_df = warehouse.domains.added_on(
        None if poll_id is None else _get_poll_partition_dates(warehouse, poll_id)
    )
    filtered_df = stats_df if poll_id is None else filter_by_poll(stats_df, poll_id)
    return _top_n_per_poll(filtered_df, "domain", "story_count", n).select(
        "poll_id", "rank", "domain", "story_count", "trend_direction", "computed_at"
    )


def run_stored_domain_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill domain statistics and return each poll's top five domains by story count.

    Returns one row per poll and rank, with the domain's trend label as of that poll. The label does
    not affect the ranking. Consumers can query history this way without recomputing it.
    """
    return read_domain_rankings(
        create_backfilled_warehouse(spark, data_dir, backfill_domains)
    )
