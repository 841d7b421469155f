"""Replay stored tables through a streaming job to backfill its output.

A replay uses the job's regular inbox and checkpoint, so the job can resume with live
deliveries afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.skew import lookup_join
from storytide.schemas import TableSpec
from storytide.session import (
    run_concurrently,
    materialize,
    unsorted_writes,
    new_work_dir,
)
from storytide.sources.dataset import Dataset
from storytide.sources.inbox import Inbox
from storytide.sources.warehouse import Warehouse
from storytide.streaming.job import StreamJob

ROWS_PER_DELIVERY = 100_000_000


def assign_deliveries(
    job: StreamJob, dataset: Dataset, spec: TableSpec, num_deliveries: int
) -> DataFrame:
    """Read one of a job's inputs and add a zero-based `delivery` number in the expected order.

    Deliveries are equal-width buckets of the ordering column. Rows that must arrive together are
    assigned to the bucket of the earliest row in their group.
    """
    rows = dataset.read(spec)
    position = F.col("_position")
    group_col = job.delivered_whole
    with_position = rows.withColumn("_position", F.col(job.inputs[spec]).cast("double"))
    positions = with_position
    if group_col is not None:
        positions = materialize(
            with_position.groupBy(group_col).agg(F.min(position).alias("_position"))
        )
        with_position = lookup_join(rows, positions, [group_col])
    low, high = positions.agg(F.min(position), F.max(position)).first()
    if low == high:
        return rows.withColumn("delivery", F.lit(0))
    bucket = F.least(
        F.width_bucket(position, F.lit(low), F.lit(high), num_deliveries),
        F.lit(num_deliveries),
    )
    return with_position.select(*rows.columns, (bucket - 1).alias("delivery"))


def replay(job: StreamJob, dataset: Dataset, num_deliveries: int | None = None) -> None:
    """Replay stored tables through a job, starting and stopping it for each delivery.

    By default, the number of deliveries is based on the input row count, with a minimum of two.
    """
    if num_deliveries is None:
        row_count = sum(dataset.read(spec).count() for spec in job.inputs)
        num_deliveries = max(2, math.ceil(row_count / ROWS_PER_DELIVERY))

    def stage_input(spec: TableSpec) -> Callable[[int], None]:
        return job.inbox.prepare(
            spec, assign_deliveries(job, dataset, spec, num_deliveries)
        )

    staging_tasks = {spec.name: partial(stage_input, spec) for spec in job.inputs}
    with unsorted_writes(job.spark):
        delivery_callbacks = run_concurrently(job.spark, staging_tasks)
    for delivery_index in range(num_deliveries):
        for deliver in delivery_callbacks.values():
            deliver(delivery_index)
        job.catch_up()


def replay_dataset(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, seeded: bool = True
) -> DataFrame:
    """Replay a dataset through a new job in the shared work directory and return its final output.

    If `seeded`, the job's warehouse starts with the dataset's silver tables and stopwords.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset if seeded else None)
    job = job_type(Inbox(spark, new_work_dir(spark, "inbox")), warehouse)
    replay(job, dataset)
    job.close()
    return job.result()
