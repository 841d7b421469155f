"""Silver retention: keep live tables small by archiving rows that later polls cannot use."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import timestamp_literal, utc_date
from storytide.operators.relational import (
    get_max_timestamps,
    union_all,
    build_range_filter,
)
from storytide.plans.promotion import promote
from storytide.sources.dataset import Dataset
from storytide.sources.tables import Table
from storytide.sources.warehouse import Warehouse


def expire_silver(warehouse: Warehouse) -> None:
    """Archive snapshots polled and comments submitted before the latest poll's lookback window.

    Trends for that poll and all later polls are unaffected, and archived keys are never reinserted.
    Rows are archived before they are deleted from the live table, so an interrupted run loses no
    data and the next run completes the move. This is a no-op if there are no snapshots.
    """
    (max_polled_at,) = get_max_timestamps(warehouse.snapshots.read(), "polled_at")
    if max_polled_at is not None:
        for table in (warehouse.snapshots, warehouse.comments):
            _archive_before(warehouse, table, max_polled_at - warehouse.rules.lookback)


def _archive_before(warehouse: Warehouse, table: Table, cutoff: datetime) -> None:
    is_expired = F.col(table.layout.dated_by) < timestamp_literal(cutoff)
    expired_df = table.read().filter(is_expired)
    if expired_df.isEmpty():
        return
    if "poll_id" in table.layout.key:
        warehouse.calendar.insert_new(table.archive, expired_df)
    else:
        table.archive.insert_new(
            expired_df, build_range_filter(expired_df, *table.layout.key)
        )
    warehouse.rewrite(table, lambda df: df.filter(~is_expired))


def count_silver_rows_by_day(warehouse: Warehouse) -> DataFrame:
    """Count archived, live and added (live but not seed) rows per silver table and UTC date."""

    def label_rows_by_source(table: Table) -> DataFrame:
        name_col = F.lit(table.layout.name).alias("table_name")
        day_col = utc_date(table.layout.dated_by).alias("day")
        sources = {
            "archive": table.archive.read(),
            "seed": table.seed,
            "added": table.added(),
        }
        return union_all(
            df.select(name_col, day_col, F.lit(label).alias("part"))
            for label, df in sources.items()
            if df is not None
        )

    source_col = F.col("part")
    labelled_df = union_all(
        map(label_rows_by_source, (warehouse.snapshots, warehouse.comments))
    )
    return labelled_df.groupBy("table_name", "day").agg(
        F.count_if(source_col == "archive").alias("archived_rows"),
        F.count_if(source_col != "archive").alias("live_rows"),
        F.count_if(source_col == "added").alias("added_rows"),
    )


def run_expire_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive silver rows older than a week, promote bronze to silver, and return row counts.

    Returns one row per silver table and UTC date, with archived, live and newly added counts. Live
    silver shrinks to the rows trends can still use. Refetched archived comments are not reinserted.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    expire_silver(warehouse)
    promote(warehouse, dataset.bronze)
    return count_silver_rows_by_day(warehouse)
