"""Bronze-to-silver jobs. Existing rows take precedence, so every job is idempotent."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.operators.relational import (
    with_counts_per_key,
    first_per_key,
    build_range_filter,
)
from storytide.operators.silver import (
    EARLIEST_POLL_ORDER,
    validate_bronze_rows,
    is_comment,
    is_story,
    is_valid,
    latest_stories,
    poll_outcomes,
    story_comments,
    story_snapshots,
    exclude_failed_steps,
)
from storytide.operators.timeline import Timeline, extract_polls, paginate_polls
from storytide.schemas import ARRIVAL_ORDER, COMMENTS, QUARANTINE, SNAPSHOTS, TableSpec
from storytide.session import cached, run_concurrently, materialize_with_metric
from storytide.sources.calendar import PollPage
from storytide.sources.dataset import Dataset
from storytide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CURRENT_STORIES = TableSpec(
    "current_stories",
    "story_id bigint, polled_at timestamp, title string, url string, score int, "
    "comment_count int, action string",
    key=("story_id",),
)


def _parse_bronze(bronze: DataFrame) -> DataFrame:
    """Parse and validate bronze, keeping `raw_json` only for invalid rows to reduce cache size."""
    return validate_bronze_rows(bronze).withColumn(
        "raw_json", F.when(~is_valid(), F.col("raw_json"))
    )


def _invalid_rows(validated: DataFrame) -> DataFrame:
    invalid = validated.filter(~is_valid()).select(*QUARANTINE.columns)
    return first_per_key(invalid, QUARANTINE.key, ["raw_json"])


def quarantine_invalid(warehouse: Warehouse, validated: DataFrame) -> int:
    """Quarantine invalid rows with their bodies and reasons, and return the inserted count."""
    return warehouse.calendar.insert_new(warehouse.quarantine, _invalid_rows(validated))


def validate(warehouse: Warehouse, bronze: DataFrame) -> dict[str, int]:
    """Quarantine invalid bronze rows and return the `accepted` and `rejected` row counts.

    The two counts sum to the input row count, even on a rerun.
    """
    rejected = F.when(~is_valid(), F.struct(*QUARANTINE.columns)).alias("rejected")
    is_accepted = F.col("rejected").isNull()
    counts_expr = F.array(F.count_if(is_accepted), F.count_if(~is_accepted))
    # Accepted rows are materialized as nulls to minimize storage.
    results, counts = materialize_with_metric(
        validate_bronze_rows(bronze).select(rejected), counts_expr
    )
    quarantine_invalid(warehouse, results.filter(~is_accepted).select("rejected.*"))
    logger.info("bronze: %d rows accepted, %d rejected", *counts)
    return dict(zip(("accepted", "rejected"), counts, strict=True))


@dataclass(frozen=True)
class Promotion:
    """The individual writes that promote bronze rows to silver. Cache `checked` while they run."""

    warehouse: Warehouse
    checked: DataFrame
    comment_order: Sequence[str] = EARLIEST_POLL_ORDER
    strict: bool = False

    @classmethod
    def of_polls(
        cls,
        warehouse: Warehouse,
        bronze: DataFrame,
        timeline: Timeline,
        strict: bool = False,
    ) -> Promotion:
        """Create a batch promotion equivalent to promoting the timeline's polls sequentially."""
        batch = bronze.filter(timeline.holds()).withColumn("slot", timeline.slot())
        return cls(
            warehouse, _parse_bronze(batch), ["slot", *EARLIEST_POLL_ORDER], strict
        )

    def only(self, timeline: Timeline) -> Promotion:
        """Return a promotion restricted to the timeline's polls, reusing the parsed rows."""
        return replace(self, checked=self.checked.filter(timeline.holds()))

    def judge_polls(self) -> None:
        """In strict mode, record each poll's immutable outcome. Call before the other writes."""
        if self.strict:
            self.warehouse.poll_outcomes.insert_new(poll_outcomes(self.checked))

    def pages(self) -> Iterator[PollPage]:
        """Register the polls and their comment dates in the calendar and return the poll pages."""
        df = self.checked.withColumn(
            "submitted_at", F.when(is_comment(), F.col("submitted_at"))
        )
        return self.warehouse.calendar.enter(df, "polled_at", "submitted_at")

    def _admitted(self) -> DataFrame:
        if not self.strict:
            return self.checked
        return exclude_failed_steps(self.checked, self.warehouse.poll_outcomes.read())

    def quarantine(self, page: PollPage) -> int:
        """Quarantine a page's invalid rows and return the inserted count."""
        return page.insert_new(self.warehouse.quarantine, _invalid_rows(self.checked))

    def add_snapshots(self, page: PollPage) -> int:
        """Insert a page's new snapshots and return the inserted count."""
        return page.insert_new(
            self.warehouse.snapshots, story_snapshots(self._admitted())
        )

    def add_comments(self) -> int:
        """Insert new comments and return the inserted count."""
        # Comments are deduplicated globally, but ids increase, so a range filter prunes most files.
        ids = self.checked.filter(is_comment()).select(
            F.col("entity_id").alias("comment_id")
        )
        comments = story_comments(self._admitted(), self.comment_order)
        return self.warehouse.comments.insert_new(
            comments, build_range_filter(ids, "comment_id")
        )

    def write(self, only: str | None = None) -> dict[str, int]:
        """Run all writes, or those for one entity type, and return inserted counts per table."""
        spark = self.warehouse.spark
        page_writers = {QUARANTINE.name: self.quarantine}
        if only != "comment":
            page_writers[SNAPSHOTS.name] = self.add_snapshots

        def write_pages() -> dict[str, int]:
            inserted_counts = Counter(dict.fromkeys(page_writers, 0))
            for page in self.pages():
                writes = {
                    name: partial(writer, page) for name, writer in page_writers.items()
                }
                inserted_counts.update(run_concurrently(spark, writes))
            return dict(inserted_counts)

        with cached(self.checked, eager=True):
            self.judge_polls()
            if only == "story":
                return write_pages()
            results = run_concurrently(
                spark, {"pages": write_pages, COMMENTS.name: self.add_comments}
            )
            return results.pop("pages") | results


def promote(
    warehouse: Warehouse,
    bronze: DataFrame,
    only: str | None = None,
    comment_order: Sequence[str] = EARLIEST_POLL_ORDER,
    strict: bool = False,
) -> dict[str, int]:
    """Insert new snapshots and comments from bronze into silver; return inserted counts per table.

    `only` restricts the job to the entity type `story` or `comment`. Invalid rows are quarantined.
    With `strict`, they also fail their step: an invalid story excludes its whole poll from silver,
    and an invalid comment excludes the poll's comments. Each poll's outcome is recorded as final.
    """
    if only is not None:
        bronze = bronze.filter(F.col("entity_type") == only)
    return Promotion(warehouse, _parse_bronze(bronze), comment_order, strict).write(
        only
    )


def get_poll_status(warehouse: Warehouse) -> DataFrame:
    """Return the outcome and inserted silver row counts of each poll promoted in strict mode."""
    inserted_rows = {
        "snapshots_added": warehouse.snapshots.added(),
        "comments_added": warehouse.comments.added(),
    }
    return with_counts_per_key(warehouse.poll_outcomes.read(), "poll_id", inserted_rows)


def upsert_current_stories(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Upsert each story's latest valid bronze row into the current stories table.

    The table is initialized from the latest snapshots. Only a strictly later poll updates a row, so
    stale or replayed rows have no effect. `action` records the last operation applied to each row.
    """
    table = warehouse.upsert_table(CURRENT_STORIES)
    if table.next_version() == 0:
        initial = latest_stories(warehouse.snapshots.read()).withColumn(
            "action", F.lit("kept")
        )
        table.replace(initial, 0)
    existing = table.read().select("story_id", F.col("polled_at").alias("stored_at"))
    action = F.when(F.col("stored_at").isNull(), "inserted").when(
        F.col("polled_at") > F.col("stored_at"), "updated"
    )
    with cached(_parse_bronze(bronze.filter(is_story()))) as validated:
        quarantine_invalid(warehouse, validated)
        valid = validated.filter(is_valid()).withColumnRenamed("entity_id", "story_id")
        latest = first_per_key(
            valid, ["story_id"], [F.desc("polled_at"), *ARRIVAL_ORDER]
        )
        joined = latest.join(existing, "story_id", "left").withColumn("action", action)
        table.upsert(joined.filter(F.col("action").isNotNull()), table.next_version())


def run_promote_story_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote bronze stories to silver snapshots and return the inserted rows.

    One row per story and poll not already in silver, from its first valid bronze row. The domain is
    extracted from the URL and missing counts default to 0. Invalid rows are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    promote(warehouse, dataset.bronze, only="story")
    return warehouse.snapshots.added()


def run_promote_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the first version of each bronze comment to silver and return the inserted rows.

    Every poll refetches comments, but trends must count each one once, so later versions and
    deletions are ignored. Invalid rows are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    promote(warehouse, dataset.bronze, only="comment")
    return warehouse.comments.added().select(*COMMENTS.columns)


def run_validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return them with all their validation errors.

    One row per invalid bronze row. `reasons` lists the fields that are missing or are not in-range
    integers, so upstream schema drift is visible before it causes data loss in silver.
    """
    warehouse = Warehouse.scratch(spark)
    validate(warehouse, Dataset(spark, data_dir).bronze)
    rejected = warehouse.quarantine.read()
    return rejected.select(
        "bronze_id", "poll_id", "entity_type", "entity_id", "reasons"
    )


def run_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote every bronze poll into an empty warehouse in strict mode and return the outcomes.

    One row per poll: `complete`, `failed_stories` (nothing stored) or `failed_comments` (only
    snapshots stored), with invalid and inserted row counts. A failed poll never blocks later ones.
    """
    bronze = Dataset(spark, data_dir).bronze
    warehouse = Warehouse.scratch(spark)
    for timeline in paginate_polls(extract_polls(bronze)):
        Promotion.of_polls(warehouse, bronze, timeline, strict=True).write()
    return get_poll_status(warehouse)


def run_current_stories_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze stories into the current stories table and return that table.

    One row per story, for consumers that need its current state rather than its time series.
    `action` indicates whether the row was inserted, updated or left unchanged.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, dataset)
    upsert_current_stories(warehouse, dataset.bronze)
    return warehouse.upsert_table(CURRENT_STORIES).read()
