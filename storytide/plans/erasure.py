"""Erasure jobs that remove the author and text of deleted comments from stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.functions.json_values import (
    is_valid_json,
    once,
    parse_text_fields,
    cast_variant,
    parse_variant_fields,
    without_fields,
)
from storytide.operators.relational import with_counts_per_key
from storytide.operators.silver import is_comment
from storytide.operators.skew import broadcast_or_salted_join
from storytide.schemas import STREAMED_BRONZE, TableSpec
from storytide.session import materialize_with_metric
from storytide.sources.dataset import Dataset
from storytide.sources.tables import Table
from storytide.sources.warehouse import Warehouse

ERASURES = TableSpec(
    "erasures",
    "comment_id bigint, deleted_at timestamp, raw_rows_erased bigint, stored_erased boolean",
    key=("comment_id",),
)

PERSONAL_FIELDS = ("by", "text")


@dataclass(frozen=True)
class _ErasureSpec:
    """Column expressions for identifying and erasing comments in a table.

    `comment_id` is null for non-comment rows, `erased` maps column names to replacement values, and
    `is_sound` is an integrity check that each row must pass after erasure.
    """

    comment_id: Column
    has_content: Column
    erased: dict[str, Column]
    is_sound: Column

    @classmethod
    def raw(cls) -> _ErasureSpec:
        body = F.col("raw_json")
        fields = parse_text_fields(body, PERSONAL_FIELDS)
        return cls(
            comment_id=F.when(is_comment(), F.col("entity_id")),
            has_content=F.coalesce(
                *(fields[name] for name in PERSONAL_FIELDS)
            ).isNotNull(),
            erased={"raw_json": without_fields(body, PERSONAL_FIELDS)},
            is_sound=is_valid_json(body),
        )

    @classmethod
    def stored(cls) -> _ErasureSpec:
        return cls(
            comment_id=F.col("comment_id"),
            has_content=F.coalesce("author", "text").isNotNull(),
            erased=dict.fromkeys(("author", "text"), F.lit(None).cast("string")),
            is_sound=F.lit(True),
        )


@dataclass(frozen=True)
class _Deletions:
    """The materialized result of `find_deleted_comments` and its row count."""

    comments: DataFrame
    count: int

    def _marked(self, df: DataFrame, spec: _ErasureSpec) -> DataFrame:
        """Add a `deleted_at` column that is non-null only for deleted comments."""
        keyed = df.withColumn("comment_id", spec.comment_id)
        return broadcast_or_salted_join(
            keyed, self.comments, self.count, ["comment_id"], "left"
        )

    def exposed(self, df: DataFrame, spec: _ErasureSpec) -> DataFrame:
        """Return deleted comments' rows with an author or text. Non-deleted rows are not parsed."""
        is_deleted = F.col("deleted_at").isNotNull()
        return self._marked(df, spec).filter(F.when(is_deleted, spec.has_content))

    def erase(self, warehouse: Warehouse, table: Table, spec: _ErasureSpec) -> None:
        """Rewrite a table if it has content to erase, validating the new copy before use."""
        is_deleted = F.col("deleted_at").isNotNull()
        needs_erasure = ~F.array(*spec.erased).eqNullSafe(
            F.array(*spec.erased.values())
        )

        def count_rows_and_violations(
            target: Table, is_violation: Column
        ) -> tuple[int, int]:
            violations = F.count_if(F.when(is_deleted, is_violation))
            return tuple(
                self._marked(target.read(), spec).agg(F.count("*"), violations).first()
            )

        def apply_erasure(df: DataFrame) -> DataFrame:
            replacements = {
                name: F.when(is_deleted, value).otherwise(F.col(name))
                for name, value in spec.erased.items()
            }
            return self._marked(df, spec).withColumns(replacements).select(*df.columns)

        def validate_copy(copy: Table) -> None:
            if count_rows_and_violations(copy, spec.has_content | ~spec.is_sound) != (
                row_count,
                0,
            ):
                raise RuntimeError(
                    f"the erased copy of {table.layout.name} is faulty and not used"
                )

        row_count, pending_count = count_rows_and_violations(table, needs_erasure)
        if pending_count:
            warehouse.rewrite(table, apply_erasure, validate_copy)


def find_deleted_comments(bronze: DataFrame) -> DataFrame:
    """Return comments with `deleted` as JSON true in any bronze row, and the earliest such time."""
    deleted_flag = parse_variant_fields(F.col("raw_json"), ["deleted"])["deleted"]
    comments = bronze.filter(is_comment()).withColumn("flag", once(deleted_flag))
    deleted = comments.filter(cast_variant(F.col("flag"), "boolean"))
    by_comment = deleted.groupBy(F.col("entity_id").alias("comment_id"))
    return by_comment.agg(F.min("polled_at").alias("deleted_at"))


def get_raw_log_table(warehouse: Warehouse) -> Table:
    """Return the bronze table with its full schema, including the seed rows."""
    return warehouse.table(STREAMED_BRONZE, warehouse.seed_rows(STREAMED_BRONZE))


def erase_deleted_comments(warehouse: Warehouse) -> DataFrame:
    """Erase deleted comments in bronze, quarantine, silver and archive; return the audit log.

    Rows are retained, so an erased comment is never reinserted. Each comment is logged once, before
    erasure, so a rerun after an interruption reports the same result as a clean run. The seed
    dataset and `Warehouse.superseded` files still contain the old rows; their owner must delete them.
    """
    bronze = get_raw_log_table(warehouse)
    raw_spec = _ErasureSpec.raw()
    stored_spec = _ErasureSpec.stored()
    deletions = _Deletions(
        *materialize_with_metric(find_deleted_comments(bronze.read()), F.count("*"))
    )
    comments = warehouse.comments
    archive = warehouse.comments.archive
    rows_to_erase = {
        "raw_rows_erased": deletions.exposed(bronze.read(), raw_spec),
        "stored_rows": deletions.exposed(
            comments.read().unionByName(archive.read()), stored_spec
        ),
    }
    erasure_counts = with_counts_per_key(
        deletions.comments, "comment_id", rows_to_erase
    )
    audit_log = warehouse.table(ERASURES)
    audit_log.insert_new(
        erasure_counts.withColumn("stored_erased", F.col("stored_rows") > 0)
    )
    for table in (bronze, warehouse.quarantine):
        deletions.erase(warehouse, table, raw_spec)
    for table in (comments, archive):
        deletions.erase(warehouse, table, stored_spec)
    return audit_log.read()


def run_erase_deleted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze and silver comments without the author and text of comments deleted upstream.

    One row per deleted comment, with when it was first seen deleted, how many of its bronze rows
    had an author or text, and whether its stored row did. All rows and other values are preserved.
    """
    return erase_deleted_comments(Warehouse.scratch(spark, Dataset(spark, data_dir)))
