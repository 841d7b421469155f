"""Validation and normalisation of bronze rows into silver snapshots and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.functions.instants import from_epoch_seconds
from storytide.functions.json_values import once, parse_text_fields, to_integer
from storytide.functions.links import extract_domain
from storytide.operators.relational import first_per_key, latest_per_key
from storytide.operators.skew import limit_split_size
from storytide.schemas import ARRIVAL_ORDER, POLL_ORDER, SNAPSHOTS, STORED_COMMENTS

EARLIEST_POLL_ORDER = ("polled_at", *ARRIVAL_ORDER)

_FIELDS = (
    "title",
    "url",
    "by",
    "text",
    "time",
    "parent",
    "score",
    "descendants",
    "deleted",
)


def is_story() -> Column:
    """Return whether a bronze row came from a listing, regardless of the type in its payload."""
    return F.col("entity_type") == "story"


def is_comment() -> Column:
    """Return whether a bronze row was fetched as a top-level comment on a story."""
    return F.col("entity_type") == "comment"


def is_valid() -> Column:
    """Return whether a row passed all checks in `validate_bronze_rows`."""
    return F.col("reasons") == ""


def validate_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Add typed item fields and a `reasons` column listing each bronze row's validation errors.

    Fields are parsed as strings and then cast, so quoted numbers are accepted. Supports streaming.
    """
    item = F.col("_item")

    def parse_count(field: str) -> Column:
        return to_integer(F.coalesce(item[field], F.lit("0")), "int")

    parsed_cols = {
        "title": item["title"],
        "url": item["url"],
        "author": item["by"],
        "text": item["text"],
        "deleted": item["deleted"],
        "submitted_at": from_epoch_seconds(to_integer(item["time"])),
        "parent": to_integer(item["parent"]),
        "score": parse_count("score"),
        "comment_count": parse_count("descendants"),
    }
    error_conditions = {
        "descendants": is_story() & F.col("comment_count").isNull(),
        "listing": is_story() & F.col("source_listing").isNull(),
        "parent": is_comment() & F.col("parent").isNull(),
        "score": is_story() & F.col("score").isNull(),
        "time": F.col("submitted_at").isNull(),
        "title": is_story() & F.col("title").isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        bronze.withColumn("_item", once(parse_text_fields(F.col("raw_json"), _FIELDS)))
        .withColumns(parsed_cols)
        .withColumn("reasons", reasons)
        .drop("_item")
    )


def story_snapshots(validated: DataFrame) -> DataFrame:
    """Build one snapshot per story and poll from the first valid row in arrival order."""
    valid_stories = validated.filter(is_story() & is_valid())
    return (
        first_per_key(valid_stories, ["entity_id", "poll_id"], ARRIVAL_ORDER)
        .withColumnsRenamed({"entity_id": "story_id", "source_listing": "story_type"})
        .withColumn("domain", extract_domain("url"))
        .select(*SNAPSHOTS.columns)
    )


def story_comments(
    validated: DataFrame, order: Sequence[str] = EARLIEST_POLL_ORDER
) -> DataFrame:
    """Return each comment's first valid version by `order`, including dead and deleted comments."""
    column_mapping = {
        "entity_id": "comment_id",
        "parent": "story_id",
        "polled_at": "first_polled_at",
    }
    first_versions = first_per_key(
        validated.filter(is_comment() & is_valid()), ["entity_id"], order
    )
    return first_versions.withColumnsRenamed(column_mapping).select(
        *STORED_COMMENTS.columns
    )


def poll_outcomes(validated: DataFrame) -> DataFrame:
    """Compute each poll's `status`: any invalid row fails its step; stories are promoted first."""
    error_counts = validated.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.count_if(is_story() & ~is_valid()).alias("bad_stories"),
        F.count_if(is_comment() & ~is_valid()).alias("bad_comments"),
    )
    status = (
        F.when(F.col("bad_stories") > 0, "failed_stories")
        .when(F.col("bad_comments") > 0, "failed_comments")
        .otherwise("complete")
    )
    return error_counts.select(
        "poll_id", "polled_at", status.alias("status"), "bad_stories", "bad_comments"
    )


def exclude_failed_steps(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply strict promotion by dropping rows from a poll's failed step and all later steps.

    Pass materialized `outcomes` so that Spark knows it is small and avoids shuffling `validated`.
    """
    status = F.col("status")
    with_status = validated.join(outcomes.select("poll_id", "status"), "poll_id")
    is_promotable = (status == "complete") | (
        is_story() & (status == "failed_comments")
    )
    return with_status.filter(is_promotable).drop("status")


def latest_stories(snapshots: DataFrame, may_copy: bool = True) -> DataFrame:
    """Return the latest snapshot per story, so that a story seen in many polls counts once.

    Oversized row groups are first copied to smaller files. Steps that run for every poll should
    disable `may_copy` to avoid leaving a copy behind on each run.
    """
    source_df = limit_split_size(snapshots) if may_copy else snapshots
    return latest_per_key(source_df, ["story_id"], POLL_ORDER)


def latest_linked_stories(snapshots: DataFrame, may_copy: bool = True) -> DataFrame:
    """Return each story's latest snapshot with a domain, even if its URL was later removed."""
    return latest_stories(snapshots.filter(F.col("domain").isNotNull()), may_copy)
