"""Compute point-in-time keyword, domain and velocity analyses for many polls in one pass.

A text falls within the lookback of hundreds of polls, so joining texts to polls would multiply the
input. Instead each text produces two *events*: an entry with `sign` 1 and an exit with -1. Each
event changes the counts at its `slot`, and again at the slot where the text `ages` out of the
recent window. Running sums of these deltas give *intervals*: rows valid from `slot` (inclusive) to
`end_slot` (exclusive). No window function here processes more than two rows per key and poll,
regardless of key frequency.

By default, each analysis partitions the snapshots by story itself. To share that work, cache the
result of `partition_snapshots_by_story` or `get_latest_snapshots_by_story` and pass it to each
analysis with `by_story=True`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storytide.functions.instants import to_micros
from storytide.operators.corpus import drop_stopwords, tokenize
from storytide.operators.relational import (
    latest_per_key,
    filter_by_time_range,
    top_per_key,
    union_all,
)
from storytide.operators.skew import repartition_by_key, count_keys
from storytide.operators.timeline import Timeline
from storytide.operators.trends import (
    get_first_and_last_readings,
    with_hourly_rates,
    with_spike_score,
    with_trend_direction,
)
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import POLL_ORDER

COUNT_COLUMNS = ("recent_count", "baseline_count")

# Snapshot columns used by the analyses. The columns that order a story's readings come first.
_ANALYSIS_COLUMNS = (
    *POLL_ORDER,
    "score",
    "comment_count",
    "submitted_at",
    "title",
    "domain",
)


def _expiry_time(column: str, duration: timedelta) -> Column:
    """Return the first epoch microsecond at which `column` is older than `duration`."""
    return F.unix_micros(column) + (to_micros(duration) + 1)


def _spans_to_events(spans: DataFrame, *columns: str) -> DataFrame:
    """Explode each span into an entry at `appears` and an exit at `ends`, skipping null slots."""
    events = (
        F.struct(F.col(slot).alias("slot"), F.lit(sign).alias("sign"))
        for slot, sign in (("appears", 1), ("ends", -1))
    )
    return spans.select(*columns, F.inline(F.array(*events))).filter(
        F.col("slot").isNotNull()
    )


def _filter_to_lookback(
    snapshots: DataFrame, timeline: Timeline, lookback: timedelta, by_story: bool
) -> DataFrame:
    """Keep the snapshots within any poll's lookback and prepare them for per-story processing.

    That processing first reduces each story to one row per slot. Over a long timeline few snapshots
    share a slot, so they are partitioned by story up front to save a shuffle, unless a story is a
    hot key.
    """
    polled = filter_by_time_range(
        snapshots, "polled_at", timeline.start - lookback, timeline.end
    )
    if by_story or not timeline.spans(lookback):
        return polled
    count, hot_keys = count_keys(polled, ["story_id"])
    return (
        repartition_by_key(polled, ["story_id"], count) if hot_keys is None else polled
    )


def _prune_snapshots(
    snapshots: DataFrame, timeline: Timeline, rules: TrendRules
) -> DataFrame:
    """Reduce a story's snapshots that apply to the same polls to those an analysis can select.

    Keeps the first, the last, the last with a domain and the earliest submitted. A single snapshot
    is not duplicated, since two rows would be enough to produce a velocity.
    """
    with_slots = timeline.locate(
        snapshots,
        appears=F.unix_micros("polled_at"),
        ends=_expiry_time("polled_at", rules.recent),
    )
    row = F.struct(*_ANALYSIS_COLUMNS)
    row_with_domain = F.when(F.col("domain").isNotNull(), row)
    candidates = F.array(
        F.min(row), F.max(row), F.max(row_with_domain), F.min_by(row, "submitted_at")
    )
    selected = F.when(F.count("*") > 1, F.array_compact(candidates)).otherwise(
        F.array(F.max(row))
    )
    groups = with_slots.groupBy("story_id", "appears", "ends").agg(
        selected.alias("picked")
    )
    return groups.select("story_id", F.inline("picked"))


def partition_snapshots_by_story(
    snapshots: DataFrame, timeline: Timeline, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Partition the input of all three analyses by story, for a timeline that spans the lookback.

    Stories that are hot keys are first reduced to a few rows per poll. Sorting makes a story's
    repeated titles and domains adjacent, so they compress well when cached.
    """
    since = timeline.start - rules.lookback
    polled = filter_by_time_range(snapshots, "polled_at", since, timeline.end).select(
        "story_id", *_ANALYSIS_COLUMNS
    )
    count, hot_keys = count_keys(polled, ["story_id"])
    if hot_keys is not None:
        non_skewed, skewed = hot_keys.split(polled)
        polled = non_skewed.unionByName(_prune_snapshots(skewed, timeline, rules))
    return repartition_by_key(polled, ["story_id"], count).sortWithinPartitions(
        "story_id", "polled_at"
    )


def get_latest_snapshots_by_story(
    snapshots: DataFrame, timeline: Timeline, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return the timeline's input for the keyword and domain analyses, partitioned by story.

    Per story and slot, they need only the latest snapshot with a domain and the latest without.
    Over a long timeline that is nearly every snapshot, so none is dropped before the shuffle.

    For shorter timelines, poll ids are set to null to make room for domains in the rows each task
    sorts. Poll ids only break ties between snapshots with the same timestamp, so do not use the
    result if `has_unresolved_ties` returns true.
    """
    if timeline.spans(rules.lookback):
        return partition_snapshots_by_story(snapshots, timeline, rules)
    polled = filter_by_time_range(
        snapshots, "polled_at", timeline.start - rules.lookback, timeline.end
    )
    with_slots = timeline.locate(polled, appears=F.unix_micros("polled_at"))
    flagged = with_slots.withColumn("is_linked", F.col("domain").isNotNull())
    keys = ["story_id", "appears", "is_linked"]
    latest_first = [F.desc("polled_at")]
    latest_with_ties = top_per_key(flagged, keys, latest_first, 1, dense=True)
    # Two rows are enough to detect a tie.
    latest = top_per_key(latest_with_ties, keys, latest_first, 2).select(
        "story_id", *_ANALYSIS_COLUMNS
    )
    projected = latest.withColumn("poll_id", F.lit(None).cast("string")).drop(
        "comment_count"
    )
    return projected.repartition("story_id")


def has_unresolved_ties(latest_snapshots: DataFrame) -> bool:
    """Check whether any story has snapshots with equal timestamps and no poll ids to order them."""
    timestamp_counts = (
        latest_snapshots.filter(F.col("poll_id").isNull())
        .groupBy("story_id", "polled_at")
        .count()
    )
    return timestamp_counts.filter(F.col("count") > 1).count() > 0


def _build_story_events(
    snapshots: DataFrame,
    timeline: Timeline,
    rules: TrendRules,
    by_story: bool,
    *columns: str,
) -> DataFrame:
    """Build entry and exit events for the values of `columns` in each story's latest snapshot."""
    in_lookback = _filter_to_lookback(snapshots, timeline, rules.lookback, by_story)
    with_slots = timeline.locate(in_lookback, appears=F.unix_micros("polled_at"))
    with_expiry = timeline.locate(
        latest_per_key(with_slots, ["story_id", "appears"], POLL_ORDER),
        ages=_expiry_time("submitted_at", rules.recent),
        expires=_expiry_time("polled_at", rules.lookback),
    )
    window = Window.partitionBy("story_id").orderBy("appears")
    current_row = F.struct(
        F.struct(*columns, "ages").alias("state"), "appears", "expires"
    )
    prev_row = F.lag(current_row).over(window)
    next_row = F.lead(current_row).over(window)
    with_adjacent = with_expiry.withColumns(
        {"own": current_row, "before": prev_row, "after": next_row}
    )

    # Most snapshots are unchanged from the previous one, whose exit would cancel out their entry.
    def null_if_unchanged(earlier: str, later: str, slot: Column) -> Column:
        is_unchanged = F.col(f"{earlier}.state") == F.col(f"{later}.state")
        is_contiguous = F.col(f"{earlier}.expires") >= F.col(f"{later}.appears")
        return F.when(is_unchanged & is_contiguous, None).otherwise(slot)

    bounds = {
        "appears": null_if_unchanged("before", "own", F.col("appears")),
        "ends": null_if_unchanged("own", "after", F.least("expires", "after.appears")),
    }
    events = _spans_to_events(with_adjacent.withColumns(bounds), *columns, "ages")
    return events.filter(F.col("slot") < timeline.end_slot)


def _build_comment_spans(
    comments: DataFrame, timeline: Timeline, rules: TrendRules
) -> DataFrame:
    """Return comments with the slot range, `appears` to `ends`, in which they are counted."""
    in_lookback = filter_by_time_range(
        comments, "submitted_at", timeline.start - rules.lookback
    )
    spans = timeline.locate(
        filter_by_time_range(in_lookback, "first_polled_at", until=timeline.end),
        appears=F.unix_micros("first_polled_at"),
        ages=_expiry_time("submitted_at", rules.recent),
        ends=_expiry_time("submitted_at", rules.lookback),
    )
    return spans.filter(F.col("appears") < F.col("ends"))


def _events_to_deltas(
    events: DataFrame, timeline: Timeline, *columns: str
) -> DataFrame:
    """Convert events to signed deltas of the recent and baseline counts."""

    def build_delta(slot: Column, recent: Column, baseline: Column) -> Column:
        return F.struct(
            slot.alias("slot"),
            recent.alias(COUNT_COLUMNS[0]),
            baseline.alias(COUNT_COLUMNS[1]),
        )

    sign = F.col("sign")
    is_recent = F.col("ages") > F.col("slot")
    recent_delta = F.when(is_recent, sign).otherwise(0)
    immediate_delta = build_delta(F.col("slot"), recent_delta, sign - recent_delta)
    age_out_delta = build_delta(F.when(is_recent, F.col("ages")), -sign, sign)
    deltas = events.select(*columns, F.inline(F.array(immediate_delta, age_out_delta)))
    return deltas.filter(F.col("slot") < timeline.end_slot)


def sum_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum signed deltas per key and drop keys whose measures all sum to zero."""
    summed = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    return summed.filter(F.greatest(*(F.abs(name) for name in measures)) > 0)


def _levels(
    deltas: DataFrame, key: str, measures: Sequence[str], timeline: Timeline
) -> DataFrame:
    window = Window.partitionBy(key).orderBy("slot")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return sum_deltas(deltas, [key, "slot"], measures).select(
        key,
        "slot",
        F.lead("slot", 1, timeline.end_slot).over(window).alias("end_slot"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )


def compute_keyword_intervals(
    snapshots: DataFrame,
    comments: DataFrame,
    stopwords: DataFrame,
    timeline: Timeline,
    rules: TrendRules = DEFAULT_RULES,
    by_story: bool = False,
) -> DataFrame:
    """Compute trending keyword intervals, using the version of each title current at each poll."""
    title_events = _build_story_events(snapshots, timeline, rules, by_story, "title")
    title_tokens = tokenize(title_events, "title", rules=rules)
    comment_tokens = tokenize(
        _build_comment_spans(comments, timeline, rules), rules=rules
    )
    events = title_tokens.unionByName(
        _spans_to_events(comment_tokens, "keyword", "ages")
    )
    deltas = _events_to_deltas(events, timeline, "keyword")
    intervals = drop_stopwords(
        _levels(deltas, "keyword", COUNT_COLUMNS, timeline), stopwords
    )
    return with_spike_score(intervals, rules)


def compute_domain_intervals(
    snapshots: DataFrame,
    timeline: Timeline,
    rules: TrendRules = DEFAULT_RULES,
    by_story: bool = False,
) -> DataFrame:
    """Compute domain statistics as intervals."""
    with_domain = snapshots.filter(F.col("domain").isNotNull())
    events = _build_story_events(
        with_domain, timeline, rules, by_story, "domain", "score"
    )
    deltas = _events_to_deltas(events, timeline, "domain", "score").withColumn(
        "recent_points", F.col("score").cast("long") * F.col("recent_count")
    )
    intervals = _levels(deltas, "domain", [*COUNT_COLUMNS, "recent_points"], timeline)
    return with_trend_direction(intervals, rules)


def compute_velocity_intervals(
    snapshots: DataFrame,
    timeline: Timeline,
    rules: TrendRules = DEFAULT_RULES,
    by_story: bool = False,
) -> DataFrame:
    """Compute story velocities as intervals.

    A reading enters the recent window when it is polled and exits when it expires. Between two
    events, a story's last reading is the latest to have entered and its first is the next to exit.
    """
    with_slots = timeline.locate(
        _filter_to_lookback(snapshots, timeline, rules.recent, by_story),
        appears=F.unix_micros("polled_at"),
        ends=_expiry_time("polled_at", rules.recent),
    )
    readings = get_first_and_last_readings(
        with_slots.filter(F.col("appears") < F.col("ends")), "appears", "ends"
    )
    is_entry = F.col("sign") > 0
    event_time = F.when(is_entry, F.unix_micros("last.polled_at")).otherwise(
        _expiry_time("last.polled_at", rules.recent)
    )
    events = _spans_to_events(
        readings, "story_id", "first", "last", "submitted_at", "snapshots"
    ).select(
        "story_id",
        "slot",
        event_time.alias("at"),
        (F.col("sign") * F.col("snapshots")).alias("snapshots"),
        F.when(is_entry, F.col("submitted_at")).alias("submitted_at"),
        F.when(is_entry, F.col("last").dropFields("poll_id")).alias("entering"),
        F.when(~is_entry, F.struct("first.score", "first.comment_count")).alias(
            "exiting"
        ),
    )
    window = Window.partitionBy("story_id").orderBy("at")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    recent_window = window.rangeBetween(-to_micros(rules.recent), 0)
    endpoints = events.select(
        "story_id",
        "slot",
        F.lead("slot").over(window).alias("end_slot"),
        F.sum("snapshots").over(cumulative_window).alias("snapshots"),
        F.min("submitted_at").over(recent_window).alias("submitted_at"),
        F.expr("lead(exiting) IGNORE NULLS").over(window).alias("first"),
        F.last("entering", ignorenulls=True).over(cumulative_window).alias("last"),
    )
    rates = with_hourly_rates(
        endpoints.filter(F.col("slot") < F.col("end_slot")), rules
    )
    return rates.select(
        "story_id", "slot", "end_slot", "points_per_hour", "comments_per_hour"
    )


def compute_coverage_intervals(
    comments: DataFrame, timeline: Timeline, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Compute intervals of `seen` and `unseen` counts for comments posted in the recent window.

    Intervals from different comments overlap and must be summed.
    """
    with_slots = timeline.locate(
        filter_by_time_range(
            comments, "submitted_at", timeline.start - rules.recent, timeline.end
        ),
        posted=F.unix_micros("submitted_at"),
        appears=F.unix_micros("first_polled_at"),
        ages=_expiry_time("submitted_at", rules.recent),
    )
    first_seen_slot = F.least(F.greatest("posted", "appears"), "ages").alias("found")
    spans = with_slots.groupBy("posted", first_seen_slot, "ages").count()
    unseen = spans.select("posted", "found", "count").toDF("slot", "end_slot", "unseen")
    seen = spans.select("found", "ages", "count").toDF("slot", "end_slot", "seen")
    return union_all([unseen, seen]).filter(F.col("slot") < F.col("end_slot"))


def explode_to_slots(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per slot it covers."""
    slots = F.explode(F.sequence("slot", F.col("end_slot") - 1))
    return intervals.withColumn("slot", slots).drop("end_slot")


def explode_to_polls(intervals: DataFrame, timeline: Timeline) -> DataFrame:
    """Explode each interval into one row per poll, adding `poll_id` and `computed_at`."""
    polls = F.broadcast(timeline.frame(intervals.sparkSession))
    return explode_to_slots(intervals).join(polls, "slot").drop("slot")
