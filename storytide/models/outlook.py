"""Predict a story's first-day outcomes from its first snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import DAY, HOUR, elapsed
from storytide.operators.relational import first_per_key
from storytide.operators.skew import limit_split_size, salted_join
from storytide.operators.timeline import latest_poll_time
from storytide.schemas import LISTINGS, POLL_ORDER
from storytide.session import create_local_dataframe, materialize, new_work_dir
from storytide.sources.dataset import Dataset

OUTCOME_WINDOW = timedelta(hours=24)
MAX_SCORE = 2**31 - 1

# Floating-point sums across tasks vary in their last bits. Round predictions for reproducibility.
DECIMALS = 6


@dataclass(frozen=True)
class BacktestSplit:
    """A time-based train/test split, with no overlap between the two sets' outcome windows."""

    learning: DataFrame
    held_out: DataFrame


def build_first_day_outcomes(snapshots: DataFrame) -> DataFrame:
    """Label each story's first snapshot with `peak_score` and `reached_top` for its first day."""
    snapshots = limit_split_size(snapshots.drop("url", "author"))
    first_snapshots = materialize(first_per_key(snapshots, ["story_id"], POLL_ORDER))
    # A task has no more start times than snapshots, and a hash join avoids sorting both sides.
    start_times = first_snapshots.select(
        "story_id", F.col("polled_at").alias("first_at")
    ).hint("shuffle_hash")
    outcomes = (
        salted_join(snapshots, start_times, ["story_id"], count=snapshots.count())
        .filter(elapsed("first_at", "polled_at", OUTCOME_WINDOW) <= 1)
        .groupBy("story_id")
        .agg(
            F.greatest(F.max("score"), F.lit(0)).alias("peak_score"),
            F.bool_or(F.col("story_type") == "top").alias("reached_top"),
        )
    )
    return first_snapshots.join(outcomes, "story_id")


def split_train_test(stories: DataFrame, as_of: datetime) -> BacktestSplit:
    """Hold out the last two days of stories with a complete outcome window; train on older ones."""
    materialized = materialize(stories)
    first_seen = F.col("polled_at")
    test_end = as_of - OUTCOME_WINDOW
    test_start = test_end - 2 * DAY
    return BacktestSplit(
        learning=materialized.filter(first_seen < test_start - OUTCOME_WINDOW),
        held_out=materialized.filter(
            (first_seen >= test_start) & (first_seen < test_end)
        ),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available in a story's first snapshot. All features are non-null."""

    def clipped_log1p(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    log_points = clipped_log1p(F.col("score"))
    log_age = clipped_log1p(elapsed("submitted_at", "polled_at", HOUR))
    return {
        "log_points": log_points,
        "log_points_squared": log_points * log_points,
        "log_age": log_age,
        "log_points_by_age": log_points * log_age,
        "log_comments": clipped_log1p(F.col("comment_count")),
        "log_title_length": clipped_log1p(F.length("title")),
        "has_link": F.col("domain").isNotNull().cast("double"),
        **{
            f"in_{name}": (F.col("story_type") == name).cast("double")
            for name in LISTINGS
        },
    }


def _fit_and_save_model(
    stories: DataFrame, label: Column, estimator: Estimator, path: str
) -> None:
    features = _feature_columns()
    labelled = stories.withColumns({**features, "label": label})
    examples = materialize(labelled.select(*features, "label"))
    if examples.isEmpty():
        # With no training data, use one all-zero example per label so that the fit is defined.
        ddl = ", ".join(f"{name} double" for name in examples.columns)
        placeholder_rows = [[0] * len(features) + [outcome] for outcome in (0, 1)]
        examples = create_local_dataframe(stories.sparkSession, placeholder_rows, ddl)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(examples).save(path)


def _predict(stories: DataFrame, path: str) -> DataFrame:
    return PipelineModel.load(path).transform(stories.withColumns(_feature_columns()))


def train_top_listing(stories: DataFrame, path: str) -> None:
    """Fit a logistic regression for `reached_top` and save it to a new directory."""
    _fit_and_save_model(
        stories,
        F.col("reached_top").cast("double"),
        LogisticRegression(regParam=0.001),
        path,
    )


def predict_top_listing(stories: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `probability` of reaching the top listing to each first snapshot."""
    probability = F.bround(vector_to_array(F.col("probability"))[1], DECIMALS).alias(
        "probability"
    )
    return _predict(stories, path).select(*stories.columns, probability)


def train_peak_score(stories: DataFrame, path: str) -> None:
    """Fit a linear regression for `log1p(peak_score)` and save it to a new directory."""
    _fit_and_save_model(
        stories,
        F.log1p("peak_score"),
        LinearRegression(regParam=0.001, solver="normal"),
        path,
    )


def predict_peak_score(stories: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `predicted_score` to each first snapshot."""
    clipped_score = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0)), F.lit(MAX_SCORE)
    )
    predicted_score = F.bround(clipped_score, DECIMALS).alias("predicted_score")
    return _predict(stories, path).select(*stories.columns, predicted_score)


def run_predict_top_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest a classifier for whether a story reaches the top listing within a day.

    Returns one row per held-out story first seen outside `top`, with the actual outcome and the
    probability predicted from its first snapshot alone, to identify stories worth watching.
    """
    snapshots = Dataset(spark, data_dir).snapshots
    path = new_work_dir(spark, "model")
    non_top_stories = build_first_day_outcomes(snapshots).filter(
        F.col("story_type") != "top"
    )
    split = split_train_test(non_top_stories, latest_poll_time(snapshots))
    train_top_listing(split.learning, path)
    predictions = predict_top_listing(split.held_out, path)
    return predictions.select("story_id", "reached_top", "probability")


def run_predict_peak_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest a regression model for a story's first-day peak score.

    Returns one row per held-out story, with its actual peak score and the score predicted from its
    first snapshot alone.
    """
    snapshots = Dataset(spark, data_dir).snapshots
    path = new_work_dir(spark, "model")
    split = split_train_test(
        build_first_day_outcomes(snapshots), latest_poll_time(snapshots)
    )
    train_peak_score(split.learning, path)
    predictions = predict_peak_score(split.held_out, path)
    return predictions.select("story_id", "peak_score", "predicted_score")
