"""Helpers for building small test tables and comparing results with reference SQL."""

from __future__ import annotations

import io
import json
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from storytide import catalog, schemas
from storytide.schemas import TableSpec
from storytide.session import create_local_dataframe
from storytide.sources.tables import Table

NOW = datetime(2026, 8, 20, 12, tzinfo=timezone.utc)

INPUT_LAYOUTS = (
    schemas.POLLS,
    schemas.POLL_COMPLETIONS,
    schemas.STOPWORDS,
    schemas.LISTING_RESPONSES,
    schemas.ITEM_RESPONSES,
    schemas.BRONZE,
    schemas.SNAPSHOTS,
    schemas.COMMENTS,
)

CAPTURED_COLUMNS = "poll_id feed_id seq entity_type entity_id source_listing polled_at raw_json".split()

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_STDOUT_LOCK = threading.Lock()


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def snapshot(story_id: int, polled_at: datetime = NOW, **overrides) -> dict:
    return {
        "story_id": story_id,
        "poll_id": f"poll {polled_at.isoformat()}",
        "polled_at": polled_at,
        "title": "",
        "score": 0,
        "comment_count": 0,
        "story_type": "new",
        "submitted_at": polled_at,
        **overrides,
    }


def comment(
    comment_id: int, text: str | None = None, at: datetime = NOW, **overrides
) -> dict:
    timestamps = {"submitted_at": at, "first_polled_at": at}
    return {
        "comment_id": comment_id,
        "story_id": 1,
        "text": text,
        **timestamps,
        **overrides,
    }


def raw(
    bronze_id: int, entity_type: str, entity_id: int, body: object, **overrides
) -> dict:
    return {
        "bronze_id": bronze_id,
        "entity_type": entity_type,
        "entity_id": entity_id,
        "source_listing": "top" if entity_type == "story" else None,
        "poll_id": "p1",
        "polled_at": NOW,
        "raw_json": body if isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def _response(response_id: int, body: object) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"response_id": response_id, "poll_id": "p1", "status": 200, "body": text}


def listing_response(response_id: int, listing: str, body: object, **overrides) -> dict:
    listing_fields = {"polled_at": NOW, "feed_id": 1, "listing": listing}
    return {**_response(response_id, body), **listing_fields, **overrides}


def item_response(response_id: int, item_id: int, body: object, **overrides) -> dict:
    return {
        **_response(response_id, body),
        "fetched_at": NOW,
        "item_id": item_id,
        **overrides,
    }


def frame(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the spec's schema, filling missing columns with null."""
    columns = spec.columns
    return create_local_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], spec.ddl
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Plans(list[str]):
    """A list of formatted physical plans."""

    def mention(self, *names: str) -> bool:
        """Return whether any operator name in the plans contains one of `names`."""
        assert self, "no plan was recorded"
        operators = re.findall(r"^\(\d+\) (\w+)", "\n".join(self), re.MULTILINE)
        return any(name in operator for operator in operators for name in names)


@contextmanager
def capture_plans() -> Iterator[Plans]:
    """Capture the plan of each DataFrame written or collected, including intermediate tables."""
    plans, df_class = Plans(), ClassicDataFrame

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        for name in ("collect", "toArrow"):
            patch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
        yield plans


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls first."""
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    values = (tuple(record.values()) for record in records)
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def extract_expected_keywords(
    text: str | None, stopwords: Iterable[str] = ()
) -> list[str]:
    tokens = re.split(r"[\t-\r ]+", text or "")
    normalized = (re.sub("[^a-z0-9]", "", token.lower()) for token in tokens)
    return [word for word in normalized if len(word) >= 3 and word not in stopwords]


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_LAYOUTS:
        schema = pa.schema(
            (name, ARROW_TYPES[dtype]) for name, dtype in spec.types.items()
        )
        table = pa.Table.from_pylist(list(tables.get(spec.name, [])), schema)
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def corrupt_partition_files(table: Table, before: datetime) -> None:
    """Corrupt the files in date partitions earlier than `before` so that reading them fails."""
    for file in Path(table.path).glob("*/*.parquet"):
        if file.parent.name.partition("=")[2] < before.date().isoformat():
            file.write_bytes(b"not Parquet")


def evaluate_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_LAYOUTS:
            path = f"{data_dir}/{spec.name}.parquet"
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    return evaluate_sql(sql, data_dir).to_pylist()


def sql_definition_rows(name: str, data_dir: str) -> list[dict]:
    return sql_rows(catalog.build_sql_definition(name), data_dir)


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return ARROW_TYPES["timestamp"]
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use rtol=1e-12."""
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(
        result_df.toArrow(), evaluate_sql(catalog.build_sql_definition(name), data_dir)
    )
