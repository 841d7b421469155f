"""Streaming jobs for comments: watermarked deduplication, enrichment, keyword counts and bursts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.analytics.discussions import BURST_GAP, discussion_bursts
from storytide.functions.instants import (
    DAY,
    HOUR,
    to_micros,
    period_index,
    period_start,
    utc_date,
)
from storytide.operators.corpus import drop_stopwords, count_keyword_occurrences
from storytide.operators.relational import (
    get_distinct_dates,
    get_max_timestamps,
    union_all,
    build_range_filter,
)
from storytide.operators.silver import validate_bronze_rows, is_comment, is_valid
from storytide.operators.skew import salted_join, broadcast_or_salted_join
from storytide.schemas import BRONZE, COMMENTS, SNAPSHOTS, TableSpec
from storytide.session import cached, run_concurrently, materialize_with_metric
from storytide.sources.tables import VersionedTable
from storytide.streaming.job import AppendingJob, MergingJob
from storytide.streaming.replay import replay_dataset

COMMENT_LINKS = COMMENTS.only("comment_id", "story_id", "first_polled_at")
COMMENT_TEXTS = COMMENTS.only("comment_id", "text", "submitted_at", "first_polled_at")
STORY_STATES = SNAPSHOTS.only(
    "story_id", "poll_id", "polled_at", "title", "domain", "score"
)

COMMENT_SIGHTINGS = TableSpec(
    "comment_sightings",
    "bronze_id bigint, comment_id bigint, story_id bigint, polled_at timestamp",
    key=("comment_id", "polled_at"),
)
ENRICHED_COMMENTS = TableSpec(
    "enriched_comments",
    "comment_id bigint, poll_id string, story_id bigint, first_polled_at timestamp, title string, "
    "domain string, score int",
    key=("comment_id", "poll_id"),
    nullable_key=True,
)
HOURLY_KEYWORDS = TableSpec(
    "hourly_keywords",
    "hour_start timestamp, keyword string, occurrences bigint, comment_count bigint",
    key=("hour_start", "keyword"),
)
BURST_COMMENTS = TableSpec(
    "burst_comments",
    "comment_id bigint, story_id bigint, author string, submitted_at timestamp",
    key=("comment_id",),
    dated_by="submitted_at",
)
BURSTS = TableSpec(
    "discussion_bursts",
    "story_id bigint, started_at timestamp, ended_at timestamp, comment_count bigint, "
    "commenters bigint",
    key=("story_id", "started_at"),
)


class RecentCommentStream(AppendingJob):
    """Deduplicates comments within a six-hour watermark to keep state bounded.

    A comment fetched again after its state expires may be emitted again, and a row more than six
    hours late may be dropped. Use `CommentStream` for exact deduplication.
    """

    name = "recent_comments"
    inputs = {BRONZE: "bronze_id"}
    output = COMMENT_SIGHTINGS
    horizon = "6 hours"

    def stream(self) -> DataFrame:
        valid = validate_bronze_rows(
            self.inbox.stream(BRONZE).where(is_comment())
        ).where(is_valid())

        # A pinned story's comments arrive once per feed, so deduplicate locally before the shuffle.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_duplicate = (
                    batch.select(["comment_id", "polled_at"]).to_pandas().duplicated()
                )
                yield batch.filter(~is_duplicate.to_numpy())

        return (
            valid.withColumnsRenamed({"entity_id": "comment_id", "parent": "story_id"})
            .select(*COMMENT_SIGHTINGS.columns)
            .mapInArrow(deduplicate_batches, COMMENT_SIGHTINGS.ddl)
            .withWatermark("polled_at", self.horizon)
            .dropDuplicatesWithinWatermark(["comment_id"])
        )


class EnrichedCommentStream(MergingJob):
    """Joins each comment to its story's snapshot from the poll that first fetched the comment.

    Both inputs must arrive in poll order. Matches are emitted immediately, and unmatched comments
    once the snapshots advance past their poll. Only rows that could still match are buffered.
    A native stream-stream join would be skewed, sending all of a busy story's comments to one task.
    """

    name = "enriched_comments"
    inputs = {COMMENT_LINKS: "first_polled_at", STORY_STATES: "polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        comments, snapshots = (
            self.rows_of(spec, batch).unionByName(
                self._carried(spec).read(before=batch_id)
            )
            for spec in self.inputs
        )
        max_timestamps = get_max_timestamps(
            union_all([comments, snapshots]), *self.inputs.values()
        )
        comment_watermark, snapshot_watermark = (
            F.lit(ts).cast("timestamp") for ts in max_timestamps
        )
        is_settled = (F.col("first_polled_at") < snapshot_watermark).eqNullSafe(True)
        is_expired = (F.col("polled_at") < comment_watermark) & (
            F.col("polled_at") < snapshot_watermark
        )
        join_state = {
            COMMENT_LINKS: comments.where(~is_settled),
            STORY_STATES: snapshots.where(~is_expired.eqNullSafe(True)),
        }
        writes = {
            spec.name: partial(self._carried(spec).replace, rows, batch_id)
            for spec, rows in join_state.items()
        }
        writes[self.name] = partial(self._store, comments, snapshots, is_settled)
        run_concurrently(self.spark, writes)

    def _carried(self, spec: TableSpec) -> VersionedTable:
        return self.warehouse.versioned_table(replace(spec, name=f"open_{spec.name}"))

    def _store(
        self, comments: DataFrame, snapshots: DataFrame, is_settled: Column
    ) -> None:
        story_states = snapshots.withColumnRenamed("polled_at", "first_polled_at")
        joined = salted_join(
            comments, story_states, ["story_id", "first_polled_at"], "left"
        )
        finalized = joined.where(is_settled | F.col("poll_id").isNotNull())
        in_id_range = build_range_filter(comments, "comment_id")
        self.warehouse.table(ENRICHED_COMMENTS).insert_new(finalized, among=in_id_range)

    def close(self) -> None:
        """Flush the last polls' unmatched comments, since no later snapshot will finalize them."""
        comments, snapshots = (self._carried(spec).read() for spec in self.inputs)
        self._store(comments, snapshots, is_settled=F.lit(True))

    def result(self) -> DataFrame:
        return self.warehouse.table(ENRICHED_COMMENTS).read()


class KeywordCountStream(MergingJob):
    """Counts keywords per UTC hour of submission, adding each micro-batch to the stored counts.

    Comments can arrive weeks late and must still be counted. A streaming aggregation could
    therefore not use a watermark, and its state would grow without bound.
    """

    name = "keyword_counts"
    inputs = {COMMENT_TEXTS: "first_polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        texts = batch.select(
            period_start("submitted_at", HOUR).alias("hour_start"), "text"
        )
        occurrences = count_keyword_occurrences(texts, self.warehouse.rules)
        increments = drop_stopwords(occurrences, self.warehouse.stopwords.read())
        counts_table = self.warehouse.counter_table(HOURLY_KEYWORDS)
        counts_table.add(increments.withColumn("comment_count", F.lit(1)), batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.counter_table(HOURLY_KEYWORDS).read()


def _explode_by_day(
    intervals: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Explode each interval, padded by `margin` on both sides, into one row per epoch `day`."""

    def to_epoch_day(column: str, offset: timedelta) -> Column:
        return period_index(
            F.timestamp_micros(F.unix_micros(column) + to_micros(offset)), DAY
        )

    days = F.sequence(
        to_epoch_day("started_at", -margin), to_epoch_day("ended_at", margin)
    )
    return intervals.withColumn("day", F.explode(days))


class BurstStream(MergingJob):
    """Maintains each story's discussion bursts, merging them when a late comment closes the gap.

    A session window would drop late comments or withhold open bursts. Instead, each batch
    recomputes the bursts of the affected stories and days, reading only those date partitions.
    """

    name = "discussion_bursts"
    inputs = {
        COMMENTS.only(*BURST_COMMENTS.columns, "first_polled_at"): "first_polled_at"
    }

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        comments_table = self.warehouse.table(BURST_COMMENTS)
        submission_dates = get_distinct_dates(batch, utc_date("submitted_at"))
        comments_table.insert_new(
            batch, build_range_filter(batch, "comment_id"), submission_dates
        )
        interval_cols = ["story_id", "started_at", "ended_at"]
        join_keys = ["story_id", "day"]
        new_intervals = batch.select("story_id", "submitted_at", "submitted_at").toDF(
            *interval_cols
        )
        affected_keys = (
            _explode_by_day(new_intervals, BURST_GAP).select(*join_keys).distinct()
        )
        affected_keys, key_count = materialize_with_metric(affected_keys, F.count("*"))

        def filter_affected_stories(rows: DataFrame) -> DataFrame:
            in_range = rows.where(build_range_filter(affected_keys, "story_id"))
            return broadcast_or_salted_join(
                in_range,
                affected_keys.select("story_id"),
                key_count,
                ["story_id"],
                "left_semi",
            )

        bursts_table = self.warehouse.upsert_table(BURSTS)
        existing = _explode_by_day(bursts_table.read(batch_id, filter_affected_stories))
        with cached(
            existing.join(affected_keys, join_keys, "left_semi")
            .select(*interval_cols)
            .distinct()
        ) as stale_bursts:
            bounds = F.min("started_at").alias("since"), F.max("ended_at").alias(
                "until"
            )
            time_ranges = (
                _explode_by_day(new_intervals.union(stale_bursts))
                .groupBy(*join_keys)
                .agg(*bounds)
            )
            time_ranges, key_count = materialize_with_metric(time_ranges, F.count("*"))
            candidates = comments_table.added_on(
                get_distinct_dates(time_ranges, F.date_from_unix_date("day"))
            )
            with_day = candidates.withColumn("day", period_index("submitted_at", DAY))
            affected = broadcast_or_salted_join(
                with_day, time_ranges, key_count, join_keys
            )
            recomputed = discussion_bursts(
                affected.where("submitted_at BETWEEN since AND until")
            )
            bursts_table.upsert(recomputed, batch_id, retracted=stale_bursts)

    def result(self) -> DataFrame:
        return self.warehouse.upsert_table(BURSTS).read()


def run_stream_comment_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream's comments within a six-hour watermark.

    Returns one row per comment, or several at least six hours apart. This trades exact
    deduplication for state bounded to six hours of comments.
    """
    return replay_dataset(RecentCommentStream, spark, data_dir)


def run_stream_comment_story_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming comment with its story's snapshot from the same poll.

    Returns one row per comment and matching snapshot, so consumers get the title, domain and score
    without another join. Unmatched comments are kept with null snapshot columns.
    """
    return replay_dataset(EnrichedCommentStream, spark, data_dir)


def run_stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly keyword counts over the comment stream.

    Returns one row per UTC hour and keyword, with its occurrence and comment counts. A comment is
    counted in the hour it was posted, however late it arrives.
    """
    return replay_dataset(KeywordCountStream, spark, data_dir)


def run_stream_discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each story's streaming comments into discussion bursts.

    Returns one row per story and run of comments with no gap over 30 minutes, with its comment and
    commenter counts. This distinguishes intense discussions from sporadic activity.
    """
    return replay_dataset(BurstStream, spark, data_dir)
