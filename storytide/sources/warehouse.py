"""The bronze, silver and gold tables under one root directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from storytide import schemas
from storytide.operators.corpus import default_stopwords
from storytide.rules import DEFAULT_RULES, TrendRules
from storytide.schemas import TableSpec
from storytide.session import limit_task_input, new_work_dir
from storytide.sources import files
from storytide.sources.calendar import POLL_DAYS, PollCalendar
from storytide.sources.dataset import Dataset
from storytide.sources.tables import CounterTable, Table, UpsertTable, VersionedTable


class Warehouse:
    """The jobs' output tables and the rules used to compute the gold layer.

    If a `seed` dataset is given, any silver tables and stopwords it contains provide the initial
    rows. Always open a warehouse with the same seed. The default stopwords are used when the seed
    provides none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Dataset | None = None,
        rules: TrendRules = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.root = root
        self.seed = seed
        self.rules = rules
        limit_task_input(spark)
        self._open_tables()

    def _open_tables(self) -> None:
        self._rewrites = files.list_committed_folders(
            self.spark, f"{self.root}/rewrites"
        )
        stopwords = self.seed_rows(schemas.STOPWORDS)
        if stopwords is None:
            stopwords = default_stopwords(self.spark)

        self.bronze = self.table(schemas.BRONZE)
        self.snapshots = self._silver_table(schemas.SNAPSHOTS)
        self.comments = self._silver_table(schemas.STORED_COMMENTS)
        self.stopwords = self.table(schemas.STOPWORDS, stopwords)
        self.keywords = self.table(schemas.TRENDING_KEYWORDS)
        self.velocity = self.table(schemas.STORY_VELOCITY)
        self.domains = self.table(schemas.DOMAIN_STATS)
        self.failed_requests = self.table(schemas.FAILED_REQUESTS)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.poll_outcomes = self.table(schemas.POLL_OUTCOMES)
        self.failed_steps = self.table(schemas.FAILED_STEPS)
        self.refresh_log = self.table(schemas.REFRESH_LOG)
        self.calendar = PollCalendar(self.table(POLL_DAYS))

    @classmethod
    def scratch(cls, spark: SparkSession, seed: Dataset | None = None) -> Warehouse:
        """Create a warehouse in the shared work directory, for runs with no output location."""
        return cls(spark, new_work_dir(spark, "warehouse"), seed)

    @property
    def derived_tables(self) -> tuple[Table, ...]:
        """The two silver and the three gold tables."""
        return self.snapshots, self.comments, self.keywords, self.velocity, self.domains

    def table(self, spec: TableSpec, seed: DataFrame | None = None) -> Table:
        """Open an append-only table in this warehouse."""
        return Table(self.spark, self._home(spec), spec, seed)

    def seed_rows(self, spec: TableSpec) -> DataFrame | None:
        """Return a table's seed rows as of its latest `rewrite`, or None if it has no seed."""
        table_root = self._home(spec)
        seed = self.seed if table_root == self.root else Dataset(self.spark, table_root)
        return seed.read(spec) if seed is not None and seed.has(spec) else None

    def _silver_table(self, spec: TableSpec) -> Table:
        archive = self.table(replace(spec, name=f"archived_{spec.name}"))
        return replace(self.table(spec, self.seed_rows(spec)), archive=archive)

    def _home(self, spec: TableSpec) -> str:
        """Return the directory of a table's latest rewrite, falling back to the warehouse root."""
        rewrites = [name for name in self._rewrites if name.startswith(f"{spec.name}-")]
        return f"{self.root}/rewrites/{rewrites[-1]}" if rewrites else self.root

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[Table], None] | None = None,
    ) -> None:
        """Atomically replace a table, including its seed, with a transformed copy.

        `validate` can read the copy and raise an error to abort the rewrite. The old files are left
        for their owner to delete; see `superseded`. Other clients with the warehouse open must
        reopen it.
        """
        spec = table.layout
        rewrite_id = (
            max((int(name.split("-")[1]) for name in self._rewrites), default=0) + 1
        )
        rewrite_dir = (
            f"{self.root}/rewrites/{spec.name}-{rewrite_id:09d}-{uuid.uuid4().hex}"
        )
        seed = None
        if table.seed is not None:
            transform(table.seed).write.parquet(f"{rewrite_dir}/{spec.name}.parquet")
            seed = Dataset(self.spark, rewrite_dir).read(spec)
        staged_table = Table(self.spark, rewrite_dir, spec, seed)
        if files.exists(self.spark, table.path):
            staged_table.append(transform(table.added()))
        if validate is not None:
            validate(staged_table)
        files.write_bytes(self.spark, f"{rewrite_dir}/_SUCCESS", b"")
        self._open_tables()

    def superseded(self) -> list[str]:
        """List the directories that are no longer read: replaced tables and aborted rewrites."""
        current = {name.split("-")[0]: name for name in self._rewrites}
        stale = set(files.list_names(self.spark, f"{self.root}/rewrites", "")) - {
            *current.values()
        }
        names = [*current, *(f"rewrites/{name}" for name in stale)]
        paths = (f"{self.root}/{name}" for name in sorted(names))
        return [path for path in paths if files.exists(self.spark, path)]

    def versioned_table(self, spec: TableSpec) -> VersionedTable:
        """Open a table in this warehouse that is fully replaced on each write."""
        return VersionedTable(self.spark, self.root, spec)

    def upsert_table(self, spec: TableSpec) -> UpsertTable:
        """Open a table in this warehouse that supports upserts by key."""
        return UpsertTable(self.spark, self.root, spec)

    def counter_table(self, spec: TableSpec) -> CounterTable:
        """Open a table of running counts in this warehouse."""
        return CounterTable(self.spark, self.root, spec)

    def rebuild(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Write `rows` as a table's next full snapshot and read it back."""
        table = self.versioned_table(spec)
        table.replace(rows, table.next_version())
        return table.read()
