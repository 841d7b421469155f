"""Bronze maintenance jobs: import, reconciliation and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import utc_date
from storytide.functions.json_values import is_valid_json
from storytide.operators.relational import filter_by_poll
from storytide.operators.sequences import collapse_runs
from storytide.operators.silver import EARLIEST_POLL_ORDER
from storytide.schemas import TableSpec
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

BRONZE_VERSIONS = TableSpec(
    "bronze_versions",
    "entity_type string, entity_id bigint, version int, raw_json string, "
    "first_polled_at timestamp, last_polled_at timestamp, fetches bigint",
    key=("entity_type", "entity_id", "version"),
)


def append_bronze(warehouse: Warehouse, df: DataFrame) -> int:
    """Append rows to bronze unchanged and return the row count.

    If any body is invalid JSON, the job fails and nothing is committed.
    """
    body = F.col("raw_json")
    error_msg = F.format_string(
        "item %s of poll %s is not valid JSON", "entity_id", "poll_id"
    )
    validated_body = F.when(is_valid_json(body), body).otherwise(
        F.raise_error(error_msg)
    )
    warehouse.calendar.record(df, "polled_at")
    return warehouse.bronze.append(df.withColumn("raw_json", validated_body))


def read_poll(
    warehouse: Warehouse, poll_id: str, entity_type: str | None = None
) -> DataFrame:
    """Read the bronze rows for one poll, optionally filtered by entity type."""
    bronze = warehouse.calendar.page([poll_id]).added(warehouse.bronze)
    return filter_by_poll(bronze, poll_id, entity_type)


def compute_control_totals(bronze: DataFrame) -> DataFrame:
    """Compute control totals per date, poll and entity type to reconcile copies of bronze."""
    return bronze.groupBy(
        utc_date("polled_at").alias("poll_date"), "poll_id", "entity_type"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("entity_id").alias("entities"),
        F.sum(F.octet_length("raw_json")).alias("json_bytes"),
        F.min("bronze_id").alias("first_bronze_id"),
        F.max("bronze_id").alias("last_bronze_id"),
    )


def build_item_versions(bronze: DataFrame) -> DataFrame:
    """Collapse consecutive fetches of an item with identical bodies into one version."""
    runs = collapse_runs(
        bronze,
        keys=["entity_type", "entity_id"],
        order=EARLIEST_POLL_ORDER,
        values=["polled_at", "raw_json"],
        breaks=lambda previous, current: previous["raw_json"] != current["raw_json"],
    )
    return runs.select(
        "entity_type",
        "entity_id",
        F.col("run").cast("int").alias("version"),
        "first.raw_json",
        F.col("first.polled_at").alias("first_polled_at"),
        F.col("last.polled_at").alias("last_polled_at"),
        F.col("length").alias("fetches"),
    )


def run_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by date, read it back and return its control totals.

    One row per UTC date, poll and entity type, with counts, bytes and the id range. Compare these
    with the source totals to verify that no data was lost or changed.
    """
    warehouse = Warehouse.scratch(spark)
    append_bronze(warehouse, Dataset(spark, data_dir).bronze)
    return compute_control_totals(warehouse.bronze.read())


def run_bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into a separate table of item versions and return that table.

    Polls mostly refetch unchanged items, so one row per run of identical bodies, with its time
    range and fetch count, preserves the history in far less space. Bronze is not modified.
    """
    versions = build_item_versions(Dataset(spark, data_dir).bronze)
    return Warehouse.scratch(spark).rebuild(BRONZE_VERSIONS, versions)
