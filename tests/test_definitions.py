"""Every job with a SQL definition returns exactly the result of that query."""

import pytest

from storytide import catalog
from storytide.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from storytide.session import materialize
from tests.support import capture_plans

JOBS_WITH_SQL_DEFINITION = [
    name for name in catalog.discover_jobs() if catalog.has_sql_definition(name)
]

# Streaming jobs have their own edge-case tests, which add more input batches and crashes.
BATCH_JOBS = [
    name for name in JOBS_WITH_SQL_DEFINITION if not name.startswith("stream_")
]

# Use a time zone with a 45-minute offset, disable auto-broadcast and treat most keys as skewed.
ADVERSE_SPARK_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS_SETTING: "4",
    BROADCAST_ROWS_SETTING: "8",
}

FORBIDDEN_PLAN_OPERATORS = (
    "Cartesian",
    "NestedLoop",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def test_plan_capture_detects_cross_join_in_materialized_dataframe(spark):
    with capture_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).toArrow()
    assert plans.mention(*FORBIDDEN_PLAN_OPERATORS)
