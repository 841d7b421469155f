"""Registry of built-in jobs and the reference SQL that defines their results.

A job is a function `run_<name>(spark, data_dir)` that reads a directory of input tables and returns
a DataFrame. If its result can be specified exactly, `sql/<name>.sql` next to its module defines it
in DuckDB SQL, written for clarity rather than scale. Tests validate each job against its definition.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable, Iterator
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from storytide.streaming.job import StreamJob

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent


def _iter_module_members(*packages: str) -> Iterator[tuple[str, Any]]:
    for package in packages:
        for module_info in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"storytide.{package}."
        ):
            yield from vars(importlib.import_module(module_info.name)).items()


@cache
def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    members = _iter_module_members("plans", "streaming", "analytics", "models")
    return {
        name.removeprefix("run_"): job
        for name, job in members
        if name.startswith("run_")
    }


@cache
def discover_streams() -> dict[str, type[StreamJob]]:
    """Return all streaming job classes, keyed by name."""
    classes = (
        value
        for _, value in _iter_module_members("streaming")
        if isinstance(value, type)
    )
    return {
        job.name: job
        for job in classes
        if issubclass(job, StreamJob) and hasattr(job, "name")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a reference SQL definition."""
    return name in _load_sql_files()


def _parse_sql_header(sql: str, directive: str) -> str:
    return ",".join(re.findall(rf"^-- {directive}:(.*)$", sql, re.MULTILINE))


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement over the input tables. The connection time zone must be UTC.

    In a SQL file, `-- uses: a, b` includes other files as common table expressions, and
    `-- binds: a = b` redirects references to `a` to `b` in all of them.
    """
    sql_files = _load_sql_files()
    overrides = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql = overrides.get(current, sql_files[current])
        for alias, target in re.findall(
            r"(\w+) = (\w+)", _parse_sql_header(sql, "binds")
        ):
            overrides.setdefault(alias, f"-- uses: {target}\nSELECT * FROM {target}\n")
        dependencies[current] = re.findall(r"\w+", _parse_sql_header(sql, "uses"))
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = (f"{cte} AS (\n{overrides.get(cte, sql_files[cte])})" for cte in cte_names)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
