"""Publish silver and gold tables to the relational database used by downstream consumers."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.relational import filter_by_time_range
from storytide.operators.timeline import latest_poll, extract_polls
from storytide.plans.gold import store_gold
from storytide.schemas import COMMENTS, POLLS, SNAPSHOTS, STOPWORDS
from storytide.session import create_local_dataframe
from storytide.sources.database import Database
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

SETTING_PREFIX = "spark.storytide.jdbc."
CONNECTION_SETTINGS = ("url", "user", "password")

PUBLISHED_COMMENTS = replace(COMMENTS, name="comments")


def publish(
    warehouse: Warehouse, database: Database, since: datetime | None = None
) -> DataFrame:
    """Insert rows with new keys into the database, silver first, and return per-table row counts.

    Each table is loaded atomically, so a rerun after a failure loads the remaining tables. If
    `since` is given, only rows from polls at or after that timestamp are published.
    """
    dfs_by_spec = {
        STOPWORDS: warehouse.stopwords.read(),
        PUBLISHED_COMMENTS: filter_by_time_range(
            warehouse.comments.read(), "first_polled_at", since
        ),
    }
    for table in (
        warehouse.snapshots,
        warehouse.keywords,
        warehouse.velocity,
        warehouse.domains,
    ):
        dfs_by_spec[table.layout] = table.read(since)
    row_counts = [
        (spec.name, database.insert_new(df, spec), database.count(spec))
        for spec, df in dfs_by_spec.items()
    ]
    ddl = "table_name string, rows_added bigint, rows_stored bigint"
    return create_local_dataframe(warehouse.spark, row_counts, ddl)


def export_dataset(database: Database, output_dir: str) -> None:
    """Export a database's silver tables and stopwords to a new dataset for seeding a warehouse.

    If the comments table has no `first_polled_at` column, it defaults to `submitted_at`.
    """
    comments_df = database.read(PUBLISHED_COMMENTS)
    if "first_polled_at" not in comments_df.columns:
        comments_df = comments_df.withColumn("first_polled_at", F.col("submitted_at"))
    comments_df.write.parquet(f"{output_dir}/{COMMENTS.name}.parquet")
    for spec in (SNAPSHOTS, STOPWORDS):
        database.read(spec).write.parquet(f"{output_dir}/{spec.name}.parquet")
    polls_df = extract_polls(Dataset(database.spark, output_dir).snapshots)
    polls_df.write.parquet(f"{output_dir}/{POLLS.name}.parquet")


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database specified by the session's JDBC settings."""
    settings = {
        name: spark.conf.get(SETTING_PREFIX + name, None)
        for name in CONNECTION_SETTINGS
    }
    url = settings.pop("url")
    if url is None:
        raise ValueError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    return Database(
        spark, url, {name: value for name, value in settings.items() if value}
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for trial runs. It only works in local mode."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def run_publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest poll's gold rows, then publish silver and gold to the database.

    In local mode, an embedded database is used if no JDBC URL is configured.
    """
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    use_embedded = is_local and spark.conf.get(f"{SETTING_PREFIX}url", None) is None
    database = (
        create_embedded_database(spark)
        if use_embedded
        else get_configured_database(spark)
    )
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    store_gold(warehouse, latest_poll(dataset.snapshots))
    return publish(warehouse, database)
