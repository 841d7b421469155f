"""Spark session configuration, the shared work directory, and caching and materialization."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storytide.sources import files

T = TypeVar("T")

_contexts_with_package: WeakSet[SparkContext] = WeakSet()

# Performance tuning only; these settings never affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_BYTES_SETTING = "spark.storytide.taskBytes"
DEFAULT_TASK_BYTES = "8m"

_TASK_INPUT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("storytide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _parse_byte_size(size: str) -> int:
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"{size!r} is no size such as 8m")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])


def limit_task_input(spark: SparkSession) -> None:
    """Cap the session's file split and coalesced shuffle partition sizes at `TASK_BYTES_SETTING`.

    Spark sizes tasks by compressed bytes. Every poll repeats the same titles, links and bodies, so
    the data expands about 20x when read, and sorting one default-sized split takes gigabytes.
    DataFrames are planned lazily, so the limit is left in place. Lower settings are unchanged.
    """
    limit = spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    for conf_key in _TASK_INPUT_SETTINGS:
        if _parse_byte_size(spark.conf.get(conf_key)) > _parse_byte_size(limit):
            spark.conf.set(conf_key, limit)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 8) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that partitioned writes can skip the sort.

    A task that reaches `open_files` output partitions falls back to sorting its remaining rows.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), open_files))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="storytide-", ignore_cleanup_errors=True)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs on one machine may leave the setting out. It gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_process_temp_dir().name
    return (
        f"{root.rstrip('/')}/storytide-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_work_dir(spark, 'code')}/{package_dir.name}-modules.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)


def materialize(rows: DataFrame, max_rows_per_file: int | None = None) -> DataFrame:
    """Write `rows` to the shared work directory and read them back.

    This truncates the lineage in a way that survives executor loss and, unlike a checkpoint, gives
    the planner accurate size statistics. `max_rows_per_file` optionally caps each output file.
    """
    return materialize_all([rows], max_rows_per_file)


def materialize_all(
    dfs: Iterable[DataFrame], max_rows_per_file: int | None = None
) -> DataFrame:
    """Materialize one or more DataFrames with the same schema into one table, one at a time."""
    path = None
    options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
    for df in dfs:
        path = path or new_work_dir(df.sparkSession, "step")
        df.write.options(**options).mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute an aggregate metric in the same pass (0 if null)."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"] or 0


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions, and unpersist them on exit.

    `eager` populates the cache up front. Use it for concurrent actions: executors do not wait for a
    cache block that another is still computing, so each action would otherwise recompute the rows.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist `rows` to executor disk only, and unpersist them on exit.

    Unlike `materialize`, this preserves partitioning, so later steps can avoid another shuffle.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(wrap_target(action)) for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def to_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Convert a small collection of tuples to an Arrow table using the Spark schema in `ddl`."""
    records = [dict(zip(_parse_ddl(ddl).names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(_parse_ddl(ddl)))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Convert tuples to a small DataFrame of known size that needs no Python worker."""
    if rows := list(rows):
        return spark.createDataFrame(to_arrow_table(rows, ddl), _parse_ddl(ddl))
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _parse_ddl(ddl)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
