"""Reports across all stored polls.

They operate on slot intervals (see `operators.history`) without building the full gold tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from copy import copy
from fractions import Fraction
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storytide.functions.instants import elapsed
from storytide.operators.history import (
    compute_coverage_intervals,
    compute_domain_intervals,
    compute_keyword_intervals,
    explode_to_slots,
    partition_snapshots_by_story,
    compute_velocity_intervals,
)
from storytide.operators.relational import (
    with_counts_per_key,
    get_time_range,
    top_per_key,
)
from storytide.operators.timeline import (
    NO_POLL,
    POLLS_PER_PAGE,
    Timeline,
    assign_poll_slots,
    get_stored_polls,
    paginate_polls,
)
from storytide.operators.trends import TOP_N
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.session import cached_on_disk, run_concurrently, materialize_all
from storytide.sources.dataset import Dataset

ABSENT = "absent"

# A keyword is surging while its usage rate exceeds this multiple of its baseline rate.
SURGE_FACTOR = Fraction(3)


class PollHistory:
    """Point-in-time analyses for every poll loaded into the silver layer."""

    def __init__(
        self,
        polls: DataFrame,
        snapshots: DataFrame,
        rules: TrendRules = DEFAULT_RULES,
        page_size: int = POLLS_PER_PAGE,
    ) -> None:
        self.slots = assign_poll_slots(get_stored_polls(polls, snapshots), page_size)
        self.snapshots = snapshots
        self.rules = rules
        self.page_size = page_size
        self._only_page: Timeline | None = None
        self._by_story = False

    def _timelines(self) -> Iterator[Timeline]:
        if self._only_page is not None:
            return iter([self._only_page])
        pages = paginate_polls(
            self.slots.withColumnRenamed("computed_at", "polled_at"), self.page_size
        )
        return chain([next(pages, Timeline((NO_POLL,)))], pages)

    def _levels(
        self, analysis: Callable[[Timeline, TrendRules], DataFrame]
    ) -> DataFrame:
        """Materialize intervals page by page, so no query plan or list grows with the history."""
        return materialize_all(analysis(page, self.rules) for page in self._timelines())

    def _report_on(
        self, page: Timeline, report: Callable[[PollHistory], DataFrame]
    ) -> DataFrame:
        page_history = copy(self)
        page_history.slots = self.slots.filter(
            F.col("slot").between(page.first_slot, page.end_slot - 1)
        )
        page_history._only_page = page
        # On pages shorter than the lookback, each analysis filters out most snapshots before shuffling.
        if not page.spans(self.rules.lookback):
            return report(page_history)
        page_history.snapshots, page_history._by_story = (
            partition_snapshots_by_story(self.snapshots, page, self.rules),
            True,
        )
        with cached_on_disk(page_history.snapshots):
            return report(page_history)

    def per_page(self, report: Callable[[PollHistory], DataFrame]) -> DataFrame:
        """Materialize `report` for each page, sharing one shuffle by story across its analyses."""
        return materialize_all(
            self._report_on(page, report) for page in self._timelines()
        )

    def keywords(self, comments: DataFrame, stopwords: DataFrame) -> DataFrame:
        """Return the trending keyword intervals."""
        tables = self.snapshots, comments, stopwords
        return self._levels(
            partial(compute_keyword_intervals, *tables, by_story=self._by_story)
        )

    def velocity(self) -> DataFrame:
        """Return the story velocity intervals."""
        return self._levels(
            partial(compute_velocity_intervals, self.snapshots, by_story=self._by_story)
        )

    def domains(self) -> DataFrame:
        """Return the domain statistics intervals."""
        return self._levels(
            partial(compute_domain_intervals, self.snapshots, by_story=self._by_story)
        )

    def comment_coverage(self, comments: DataFrame) -> DataFrame:
        """Return the coverage intervals for seen and not yet seen recent comments."""
        return self._levels(partial(compute_coverage_intervals, comments))


def _top_n_per_slot(levels: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top `n` rows per slot. Only the top `n` intervals with equal bounds can qualify."""
    order_by = [F.desc(measure), key]
    candidates = top_per_key(levels, ["slot", "end_slot"], order_by, n).drop("rank")
    return top_per_key(explode_to_slots(candidates), ["slot"], order_by, n)


def _summarise_slots(
    rows: str,
    levels: Callable[[], DataFrame],
    measure: str,
    lists: Mapping[str, str],
    n: int,
) -> DataFrame:
    """Return each slot's row count, aliased as `rows`, and its top-`n` arrays.

    `lists` maps each output array to its source column. The first source column breaks ties.
    """
    key = next(iter(lists.values()))
    intervals = levels()
    interval_counts = intervals.groupBy("slot", "end_slot").count()
    slot_counts = (
        explode_to_slots(interval_counts)
        .groupBy("slot")
        .agg(F.sum("count").alias(rows))
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", *lists.values())))
    list_cols = (ranked[column].alias(name) for name, column in lists.items())
    return slot_counts.join(
        _top_n_per_slot(intervals, measure, key, n).groupBy("slot").agg(*list_cols),
        "slot",
    )


def poll_summary(
    history: PollHistory, comments: DataFrame, stopwords: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each poll's row counts in the five tables and its top keywords, stories and domains."""
    keyword_lists = {"top_keywords": "keyword"}
    story_lists = {"top_stories": "story_id"}
    domain_lists = {"top_domains": "domain", "top_domain_trends": "trend_direction"}
    get_keyword_intervals = partial(
        PollHistory.keywords, comments=comments, stopwords=stopwords
    )
    analyses = {
        "keyword_rows": (get_keyword_intervals, "spike_score", keyword_lists),
        "velocity_rows": (PollHistory.velocity, "points_per_hour", story_lists),
        "domain_rows": (PollHistory.domains, "story_count", domain_lists),
    }

    def summarise_page(page: PollHistory) -> DataFrame:
        tasks = {
            count_col: partial(
                _summarise_slots,
                count_col,
                partial(get_intervals, page),
                *ranking_args,
                n,
            )
            for count_col, (get_intervals, *ranking_args) in analyses.items()
        }
        page_summary = page.slots.select("slot")
        for result in run_concurrently(comments.sparkSession, tasks).values():
            page_summary = page_summary.join(result, "slot", "left")
        return page_summary

    first_seen = comments.select(F.col("first_polled_at").alias("computed_at"))
    summary = with_counts_per_key(
        history.slots, "poll_id", {"snapshot_rows": history.snapshots}
    )
    summary = with_counts_per_key(summary, "computed_at", {"comment_rows": first_seen})
    summary = summary.join(history.per_page(summarise_page), "slot", "left")
    list_cols = keyword_lists | story_lists | domain_lists
    return summary.fillna(0, list(analyses)).select(
        "poll_id",
        "computed_at",
        "snapshot_rows",
        "comment_rows",
        *analyses,
        *(F.coalesce(name, F.array()).alias(name) for name in list_cols),
    )


def domain_trend_changes(history: PollHistory) -> DataFrame:
    """Return every change in a domain's trend label; `absent` means it has no recent stories."""
    window = Window.partitionBy("domain").orderBy("slot")
    label = F.col("trend_direction")
    absent = F.lit(ABSENT)
    is_contiguous = F.lag("end_slot").over(window) == F.col("slot")
    intervals = history.domains().withColumns(
        {
            "before": F.when(is_contiguous, F.lag(label).over(window)).otherwise(
                absent
            ),
            "is_followed": F.lead("slot").over(window).eqNullSafe(F.col("end_slot")),
        }
    )

    def build_change(
        slot_col: str, old_label: Column, new_label: Column, story_count: Column
    ) -> Column:
        labels = old_label.alias("old_label"), new_label.alias("new_label")
        return F.struct(
            F.col(slot_col).alias("slot"), *labels, story_count.alias("story_count")
        )

    start_change = build_change("slot", F.col("before"), label, F.col("story_count"))
    end_change = F.when(
        ~F.col("is_followed"), build_change("end_slot", label, absent, F.lit(0))
    )
    changes = intervals.select(
        "domain", F.inline(F.array_compact(F.array(start_change, end_change)))
    )
    poll_changes = changes.filter(F.col("old_label") != F.col("new_label")).join(
        history.slots, "slot"
    )
    changed_at = F.col("computed_at").alias("changed_at")
    return poll_changes.select(
        "domain", "poll_id", changed_at, "old_label", "new_label", "story_count"
    )


def top_keyword_tenure(
    history: PollHistory, comments: DataFrame, stopwords: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the poll count and longest streak in the top `n` for each keyword that ranked there."""
    top_keywords = _top_n_per_slot(
        history.keywords(comments, stopwords), "spike_score", "keyword", n
    )
    row_number = F.row_number().over(Window.partitionBy("keyword").orderBy("slot"))
    streaks = (
        top_keywords.join(history.slots, "slot")
        .withColumn("streak", F.col("slot") - row_number)
        .groupBy("keyword", "streak")
        .agg(
            F.count("*").alias("polls"),
            F.min("rank").alias("rank"),
            F.min("computed_at").alias("first_at"),
            F.max("computed_at").alias("last_at"),
        )
    )
    return streaks.groupBy("keyword").agg(
        F.sum("polls").alias("polls_in_top"),
        F.min("rank").alias("best_rank"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("polls").alias("longest_streak"),
    )


def keyword_surges(
    history: PollHistory,
    comments: DataFrame,
    stopwords: DataFrame,
    factor: Fraction = SURGE_FACTOR,
) -> DataFrame:
    """Find runs of consecutive polls where a keyword's recent rate exceeded `factor` times baseline.

    `peak_count` is the run's maximum recent count. `short_baseline` flags runs that started
    before a full lookback of history was available, when even steady usage looks like a surge.
    """
    rules = history.rules
    window = Window.partitionBy("keyword").orderBy("slot")
    is_surging = rules.lead(F.col("recent_count"), F.col("baseline_count"), factor) > 0
    peak = F.min(F.struct(-F.col("spike_score"), "slot"))
    surges = (
        history.keywords(comments, stopwords)
        .filter(is_surging)
        .withColumn("opens", ~F.lag("end_slot").over(window).eqNullSafe(F.col("slot")))
        .withColumn("surge", F.count_if("opens").over(window))
        .groupBy("keyword", "surge")
        .agg(
            F.min("slot").alias("started"),
            (F.max("end_slot") - 1).alias("last"),
            peak["slot"].alias("peak"),
            F.max("spike_score").alias("peak_score"),
            F.max("recent_count").alias("peak_count"),
        )
    )
    for slot_col in ("started", "last", "peak"):
        surges = surges.join(
            history.slots.select("slot", "computed_at").toDF(
                slot_col, f"{slot_col}_at"
            ),
            slot_col,
        )
    history_start, _ = get_time_range(history.slots, "computed_at") or (
        NO_POLL.at,
        None,
    )
    elapsed_lookbacks = elapsed(F.lit(history_start), "started_at", rules.lookback)
    return surges.select(
        "keyword",
        "started_at",
        "last_at",
        (F.col("last") - F.col("started") + 1).cast("bigint").alias("polls"),
        "peak_score",
        "peak_at",
        "peak_count",
        (F.col("last") == history.slots.count() - 1).alias("is_ongoing"),
        (elapsed_lookbacks < 1).alias("short_baseline"),
    )


def run_poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every stored poll's row counts and its three top-five lists.

    Returns one row per poll loaded into silver, as of that poll's timestamp. This summarises the
    full history without building the gold tables.
    """
    data = Dataset(spark, data_dir)
    return poll_summary(
        PollHistory(data.polls, data.snapshots), data.comments, data.stopwords
    )


def run_domain_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every poll at which a domain's trend label changed, appeared or disappeared.

    Returns one row per domain and change, with the old and new labels, for alerting on state
    transitions.
    """
    data = Dataset(spark, data_dir)
    return domain_trend_changes(PollHistory(data.polls, data.snapshots))


def run_top_keyword_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which keywords ever reached the top five, and for how long.

    Returns one row per keyword, with its top-five poll count, best rank and longest streak, to
    distinguish brief spikes from sustained trends. Outages do not break a streak.
    """
    data = Dataset(spark, data_dir)
    history = PollHistory(data.polls, data.snapshots)
    return top_keyword_tenure(history, data.comments, data.stopwords)


def run_keyword_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a keyword's usage rate exceeded three times its baseline.

    Returns one row per keyword and run of consecutive polls, with its peak and whether it is
    ongoing. Even a single occurrence of a new word counts as a surge, so filter on `peak_count`
    and `short_baseline` to reduce noise.
    """
    data = Dataset(spark, data_dir)
    return keyword_surges(
        PollHistory(data.polls, data.snapshots), data.comments, data.stopwords
    )
