"""Forecast keyword frequency in comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import DAY
from storytide.operators.corpus import count_daily_keyword_uses
from storytide.operators.timeline import latest_poll_time
from storytide.sources.dataset import Dataset

HISTORY_DAYS = 7


def forecast_keywords(
    comments: DataFrame, stopwords: DataFrame, start: datetime
) -> DataFrame:
    """Forecast counts in the 24 hours from `start` for keywords averaging at least one use a day.

    The forecast is the median of the preceding days, which minimises the absolute error and is
    robust to spikes. `actual_count` is the count recorded so far, and does not affect the forecast.
    """
    daily_counts = F.col("uses")
    history = [daily_counts[day] for day in range(1, HISTORY_DAYS + 1)]
    series = count_daily_keyword_uses(
        comments, stopwords, start + DAY, HISTORY_DAYS + 1
    )
    return series.filter(sum(history) >= HISTORY_DAYS).select(
        "keyword",
        daily_counts[1].alias("previous_count"),
        daily_counts[0].alias("actual_count"),
        F.sort_array(F.array(*history))[HISTORY_DAYS // 2]
        .cast("double")
        .alias("forecast"),
    )


def run_forecast_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the keyword forecast on the last 24 hours, using the preceding week as history.

    Returns one row per keyword with at least seven uses in that week's comments. A large gap
    between `forecast` and `actual_count` indicates an anomalous day.
    """
    data = Dataset(spark, data_dir)
    return forecast_keywords(
        data.comments, data.stopwords, latest_poll_time(data.snapshots) - DAY
    )
