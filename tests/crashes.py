"""Fault injection helpers that crash a job after a write or fail its tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from storytide.sources.tables import Table, VersionedTable


@contextmanager
def crash_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure after a write to `table_name` and assert that the block raises it."""

    def wrap_write(write_fn):
        def write_and_crash(table, *args, **kwargs):
            result = write_fn(table, *args, **kwargs)
            if table.layout.name == table_name:
                raise InterruptedError("stopped for the test")
            return result

        return write_and_crash

    write_methods = ((Table, "append"), (VersionedTable, "_write"))
    with pytest.MonkeyPatch.context() as monkeypatch:
        for table_cls, method_name in write_methods:
            monkeypatch.setattr(
                table_cls, method_name, wrap_write(getattr(table_cls, method_name))
            )
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped for the"
        ):
            yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    return df.mapInArrow(yield_then_fail, df.schema)
