"""Streaming jobs for score alerts, story velocity, domain statistics and keyword trends."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.instants import MICROSECOND, elapsed
from storytide.operators.corpus import drop_stopwords, tokenize
from storytide.operators.history import COUNT_COLUMNS, sum_deltas
from storytide.operators.relational import (
    first_per_key,
    get_max_timestamps,
    get_time_range,
    filter_by_time_range,
    union_all,
    build_range_filter,
)
from storytide.operators.silver import latest_linked_stories, latest_stories
from storytide.operators.skew import lookup_join
from storytide.operators.trends import (
    count_domain_stories,
    get_first_and_last_readings,
    with_hourly_rates,
    with_spike_score,
    with_trend_direction,
)
from storytide.schemas import POLL_ORDER, SNAPSHOTS, TableSpec
from storytide.session import create_local_dataframe
from storytide.streaming.comments import COMMENT_TEXTS
from storytide.streaming.job import MergingJob
from storytide.streaming.replay import replay_dataset

SCORE_THRESHOLDS = (50, 100, 500)

SCORE_ALERTS = TableSpec(
    "score_alerts",
    "story_id bigint, threshold int, polled_at timestamp, score int, title string",
    key=("story_id", "threshold"),
)
READINGS = TableSpec(
    "live_readings",
    "story_id bigint, poll_id string, polled_at timestamp, score int, comment_count int, "
    "submitted_at timestamp",
    key=("story_id", "poll_id"),
    dated_by="polled_at",
)
LIVE_VELOCITY = TableSpec(
    "live_story_velocity",
    "story_id bigint, last_polled_at timestamp, snapshots bigint, points_per_hour double, "
    "comments_per_hour double",
    key=("story_id",),
)
_LIVE_STORIES = TableSpec(
    "live_stories",
    "story_id bigint, poll_id string, polled_at timestamp, submitted_at timestamp",
    key=("story_id",),
)
LIVE_LINKS = replace(
    _LIVE_STORIES.extended("domain string, score int"), name="live_links"
)
LIVE_TITLES = replace(_LIVE_STORIES.extended("title string"), name="live_titles")
STORY_TITLE_SNAPSHOTS = SNAPSHOTS.only(*LIVE_TITLES.columns)
LIVE_DOMAIN_STATS = TableSpec(
    "live_domain_stats",
    "domain string, story_count int, avg_score double, trend_direction string",
    key=("domain",),
)
LIVE_COMMENTS = TableSpec(
    "live_comments",
    "comment_id bigint, text string, submitted_at timestamp, batch_id bigint",
    key=("comment_id",),
    dated_by="submitted_at",
)
LIVE_KEYWORD_COUNTS = TableSpec(
    "live_keyword_counts",
    "keyword string, recent_count bigint, baseline_count bigint",
    key=("keyword",),
)
LIVE_TRENDING_KEYWORDS = TableSpec(
    "live_trending_keywords",
    "keyword string, recent_count int, baseline_count int, spike_score double",
    key=("keyword",),
)


class ScoreAlertStream(MergingJob):
    """Emits at most one alert per story and threshold. Snapshots must arrive in poll order."""

    name = "score_alerts"
    inputs = {SNAPSHOTS.only("story_id", *POLL_ORDER, "score", "title"): "polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.filter(F.col("score") >= min(SCORE_THRESHOLDS))
        exploded = candidates.withColumn(
            "threshold", F.explode(F.lit(list(SCORE_THRESHOLDS)))
        )
        alerts = first_per_key(
            exploded.filter("score >= threshold"), SCORE_ALERTS.key, POLL_ORDER
        )
        self.warehouse.table(SCORE_ALERTS).insert_new(
            alerts, build_range_filter(candidates, "story_id")
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(SCORE_ALERTS).read()


class VelocityStream(MergingJob):
    """Recomputes the velocity of each story in a micro-batch, as of that story's latest poll."""

    name = "story_velocity"
    inputs = {SNAPSHOTS.only(*READINGS.columns): "polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        poll_range = get_time_range(batch, "polled_at")
        if poll_range is None:
            return
        rules = self.warehouse.rules
        readings = self.warehouse.table(READINGS)
        readings.insert_new(batch, among=F.col("polled_at").between(*poll_range))
        # Safe lower bound: no story in this batch was last polled before the batch's first poll.
        in_window = readings.read(since=poll_range[0] - rules.recent)
        updated_ids = batch.select("story_id").distinct()
        last_seen = in_window.groupBy("story_id").agg(
            F.max("polled_at").alias("last_polled_at")
        )
        series = lookup_join(
            in_window, last_seen.join(updated_ids, "story_id"), ["story_id"]
        )
        recent = series.filter(
            elapsed("polled_at", "last_polled_at", rules.recent) <= 1
        )
        rates = with_hourly_rates(
            get_first_and_last_readings(recent, "last_polled_at"), rules
        )
        # A story that reappears after a long gap has only one reading, so retract its old velocity.
        self.warehouse.upsert_table(LIVE_VELOCITY).upsert(
            rates, batch_id, retracted=updated_ids
        )

    def result(self) -> DataFrame:
        return self.warehouse.upsert_table(LIVE_VELOCITY).read()


class _EventTimeWindowJob(MergingJob):
    """Base job whose windows end at the latest poll time seen, even with out-of-order polls."""

    def advance_clock(
        self, snapshots: DataFrame, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        """Update the latest poll time and return its values before and after this micro-batch.

        Each value is None if no poll had been seen at that point.
        """
        spec = TableSpec(
            f"{self.name}_clock", "polled_at timestamp", key=("polled_at",)
        )
        clock = self.warehouse.versioned_table(spec)
        previous = clock.read(before=batch_id).select(
            F.col("polled_at").alias("previous")
        )
        poll_times = union_all([previous, snapshots.select("polled_at")])
        prev_as_of, as_of = get_max_timestamps(
            poll_times, "previous", F.greatest("previous", "polled_at")
        )
        clock.replace(
            create_local_dataframe(self.spark, [(as_of,)], spec.ddl), batch_id
        )
        return prev_as_of, as_of


class DomainStream(_EventTimeWindowJob):
    """Maintains domain statistics. State is one row per linked story in the lookback window."""

    name = "domain_stats"
    inputs = {SNAPSHOTS.only(*LIVE_LINKS.columns): "polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _, as_of = self.advance_clock(batch, batch_id)
        if as_of is None:
            return
        rules = self.warehouse.rules
        links = self.warehouse.versioned_table(LIVE_LINKS)
        combined = union_all([batch, links.read(before=batch_id)])
        in_window = filter_by_time_range(combined, "polled_at", as_of - rules.lookback)
        links.replace(latest_linked_stories(in_window), batch_id)
        statistics = with_trend_direction(
            count_domain_stories(links.read(), as_of, rules), rules
        )
        self.warehouse.versioned_table(LIVE_DOMAIN_STATS).replace(statistics, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.versioned_table(LIVE_DOMAIN_STATS).read()


class KeywordTrendStream(_EventTimeWindowJob):
    """Maintains keyword trends incrementally, without re-tokenizing a week of text on every poll.

    Each micro-batch applies count deltas only for texts that are new, were retitled, aged out of
    the recent window, or expired from the lookback window.
    """

    name = "trending_keywords"
    inputs = {STORY_TITLE_SNAPSHOTS: "polled_at", COMMENT_TEXTS: "first_polled_at"}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        snapshots = self.rows_of(STORY_TITLE_SNAPSHOTS, batch)
        prev_as_of, as_of = self.advance_clock(snapshots, batch_id)
        cutoff = None if as_of is None else as_of - self.warehouse.rules.lookback
        comments = filter_by_time_range(
            self.rows_of(COMMENT_TEXTS, batch), "submitted_at", cutoff
        )
        self.warehouse.table(LIVE_COMMENTS).insert_new(
            comments.withColumn("batch_id", F.lit(batch_id)),
            among=F.col("batch_id") == batch_id,
        )
        if as_of is None:
            return
        text_deltas = [
            self._title_changes(snapshots, batch_id, prev_as_of, as_of),
            *self._comment_changes(batch_id, prev_as_of, as_of),
        ]
        keyword_deltas = tokenize(union_all(text_deltas), rules=self.warehouse.rules)
        counts = self.warehouse.versioned_table(LIVE_KEYWORD_COUNTS)
        combined = union_all([keyword_deltas, counts.read(before=batch_id)])
        counts.replace(sum_deltas(combined, ["keyword"], COUNT_COLUMNS), batch_id)
        keywords = drop_stopwords(counts.read(), self.warehouse.stopwords.read())
        trends = with_spike_score(keywords, self.warehouse.rules)
        self.warehouse.versioned_table(LIVE_TRENDING_KEYWORDS).replace(trends, batch_id)

    def _counted_at(
        self, texts: DataFrame, text_col: str, as_of: datetime, sign: int
    ) -> DataFrame:
        """Weight each text by `sign` in the window (recent or baseline) it falls in at `as_of`."""
        is_recent = (F.col("submitted_at") >= as_of - self.warehouse.rules.recent).cast(
            "int"
        )
        return _with_count_weights(
            texts, text_col, sign * is_recent, sign * (1 - is_recent)
        )

    def _title_changes(
        self,
        snapshots: DataFrame,
        batch_id: int,
        prev_as_of: datetime | None,
        as_of: datetime,
    ) -> DataFrame:
        titles = self.warehouse.versioned_table(LIVE_TITLES)
        prev_titles = titles.read(before=batch_id)
        cutoff = as_of - self.warehouse.rules.lookback
        in_window = filter_by_time_range(
            union_all([snapshots, prev_titles]), "polled_at", cutoff
        )
        titles.replace(latest_stories(in_window), batch_id)
        added = self._counted_at(titles.read(), "title", as_of, 1)
        retracted = self._counted_at(prev_titles, "title", prev_as_of or as_of, -1)
        return sum_deltas(union_all([added, retracted]), ["text"], COUNT_COLUMNS)

    def _comment_changes(
        self, batch_id: int, prev_as_of: datetime | None, as_of: datetime
    ) -> list[DataFrame]:
        rules = self.warehouse.rules
        comments = self.warehouse.table(LIVE_COMMENTS)
        in_window = comments.read(since=as_of - rules.lookback)
        if prev_as_of is None:
            return [self._counted_at(in_window, "text", as_of, 1)]
        is_new = F.col("batch_id") == batch_id
        aged = comments.read(
            prev_as_of - rules.recent, as_of - rules.recent - MICROSECOND
        )
        expired = comments.read(
            prev_as_of - rules.lookback, as_of - rules.lookback - MICROSECOND
        )
        return [
            self._counted_at(in_window.filter(is_new), "text", as_of, 1),
            _with_count_weights(aged.filter(~is_new), "text", F.lit(-1), F.lit(1)),
            _with_count_weights(expired.filter(~is_new), "text", F.lit(0), F.lit(-1)),
        ]

    def result(self) -> DataFrame:
        return self.warehouse.versioned_table(LIVE_TRENDING_KEYWORDS).read()


def _with_count_weights(
    texts: DataFrame, text_col: str, recent: Column, baseline: Column
) -> DataFrame:
    return texts.select(text_col, recent, baseline).toDF("text", *COUNT_COLUMNS)


def run_stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a story first reaches 50, 100 and 500 points.

    Returns one row per story and threshold, with the snapshot that crossed it. A score that drops
    and crosses the threshold again does not trigger a duplicate alert.
    """
    return replay_dataset(ScoreAlertStream, spark, data_dir)


def run_stream_story_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each story's latest velocity from the snapshot stream.

    Returns one row per story with at least two snapshots in the 24 hours up to its latest one, so
    a story retains its final velocity after it leaves the listings.
    """
    return replay_dataset(VelocityStream, spark, data_dir)


def run_stream_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain domain statistics from the snapshot stream.

    Returns one row per domain with a recent story, matching `domain_stats` as of the latest poll
    seen. Domains are dropped as their stories age out or change URL.
    """
    return replay_dataset(DomainStream, spark, data_dir)


def run_stream_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain keyword trends from the snapshot and comment streams.

    Returns one row per recently used keyword, matching `trending_keywords` as of the latest poll
    seen. When a title changes, the old title's counts are fully retracted.
    """
    return replay_dataset(KeywordTrendStream, spark, data_dir)
