"""Schemas, keys and partitioning for the tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

# A feed's listings, in crawl order.
LISTINGS = ("top", "new", "ask", "show")

# Poll ids are random, so they only break ties between polls with the same start time.
POLL_ORDER = ("polled_at", "poll_id")

# Bronze ingestion order. Imported rows have `bronze_id`; captured rows have `feed_id` and `seq`.
ARRIVAL_ORDER = ("bronze_id", "feed_id", "seq")

DATE_COLUMNS = {
    "polled_at": "poll_date",
    "first_polled_at": "poll_date",
    "fetched_at": "fetched_date",
    "submitted_at": "submitted_date",
    "computed_at": "computed_date",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and partitioning.

    `key` uniquely identifies a row, and `nullable_key` enables null-safe key comparison. If
    `dated_by` is set, files are partitioned by the UTC date of that timestamp column.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    dated_by: str | None = None
    nullable_key: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    def extended(self, ddl: str) -> TableSpec:
        """Return a copy of this spec with the columns in `ddl` appended."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def only(self, *columns: str) -> TableSpec:
        """Return a copy of this spec with its schema pruned to the given columns."""
        return replace(
            self, ddl=", ".join(f"{name} {self.types[name]}" for name in columns)
        )


POLLS = TableSpec("polls", "poll_id string, polled_at timestamp", key=("poll_id",))

POLL_COMPLETIONS = TableSpec(
    "poll_completions",
    "poll_id string, finished_at timestamp",
    key=("poll_id", "finished_at"),
)

STOPWORDS = TableSpec("stopwords", "word string", key=("word",))

LISTING_RESPONSES = TableSpec(
    "listing_responses",
    "response_id bigint, poll_id string, polled_at timestamp, feed_id bigint, listing string, "
    "status int, body string",
    key=("response_id",),
)

ITEM_RESPONSES = TableSpec(
    "item_responses",
    "response_id bigint, poll_id string, fetched_at timestamp, item_id bigint, status int, "
    "body string",
    key=("response_id",),
)

FAILED_REQUESTS = TableSpec(
    "failed_requests",
    "poll_id string, feed_id bigint, step bigint, listing string, item_id bigint, status int, "
    "reason string, body string, polled_at timestamp",
    key=("poll_id", "feed_id", "step"),
    dated_by="polled_at",
)

BRONZE = TableSpec(
    "bronze",
    "bronze_id bigint, feed_id bigint, seq bigint, entity_type string, entity_id bigint, "
    "source_listing string, poll_id string, polled_at timestamp, raw_json string",
    key=("poll_id", *ARRIVAL_ORDER),
    dated_by="polled_at",
    nullable_key=True,
)

# Sequence numbers cannot be assigned until a crawl is complete, so rows store their crawl position.
STREAMED_BRONZE = BRONZE.extended("listing string, rank int, kid_position int")

QUARANTINE = replace(BRONZE.extended("reasons string"), name="quarantine")

SNAPSHOTS = TableSpec(
    "story_snapshots",
    "story_id bigint, poll_id string, polled_at timestamp, title string, url string, "
    "domain string, author string, score int, comment_count int, story_type string, "
    "submitted_at timestamp",
    key=("story_id", "poll_id"),
    dated_by="polled_at",
)

COMMENTS = TableSpec(
    "story_comments",
    "comment_id bigint, story_id bigint, author string, text string, submitted_at timestamp, "
    "first_polled_at timestamp",
    key=("comment_id",),
    dated_by="submitted_at",
)

# Stored comments record the poll that inserted them, so per-poll counts survive a restart.
STORED_COMMENTS = COMMENTS.extended("poll_id string")

TRENDING_KEYWORDS = TableSpec(
    "trending_keywords",
    "keyword string, poll_id string, recent_count int, baseline_count int, spike_score double, "
    "computed_at timestamp",
    key=("keyword", "poll_id"),
    dated_by="computed_at",
)

STORY_VELOCITY = TableSpec(
    "story_velocity",
    "story_id bigint, poll_id string, points_per_hour double, comments_per_hour double, "
    "computed_at timestamp",
    key=("story_id", "poll_id"),
    dated_by="computed_at",
)

DOMAIN_STATS = TableSpec(
    "domain_stats",
    "domain string, poll_id string, window_start timestamp, window_end timestamp, "
    "story_count int, avg_score double, trend_direction string, computed_at timestamp",
    key=("domain", "poll_id"),
    dated_by="computed_at",
)

POLL_OUTCOMES = TableSpec(
    "poll_outcomes",
    "poll_id string, polled_at timestamp, status string, bad_stories bigint, bad_comments bigint",
    key=("poll_id",),
)

FAILED_STEPS = TableSpec(
    "failed_steps", "poll_id string, step string, cause string", key=("poll_id", "step")
)

REFRESH_LOG = TableSpec(
    "refresh_log",
    "poll_id string, computed_at timestamp, rejected bigint, snapshots_added bigint, "
    "comments_added bigint, keyword_rows bigint, velocity_rows bigint, domain_rows bigint",
    key=("poll_id",),
)
