"""Quality label preparation shared by both learned filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return one row per labelled `doc_id`, with the mean of its `quality` ratings as `label`.

    Rows with a null id or a rating other than 0 or 1 are ignored.
    """
    ratings_df = labels_df.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    valid_df = ratings_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
