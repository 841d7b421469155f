"""Helpers for running vectorised Python on the executors, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storytide.session import ship_package

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**21


def get_passthrough_columns(
    keep: Iterable[str], output_columns: Iterable[str]
) -> list[str]:
    """Return the distinct `keep` columns not in `output_columns`, ignoring case as Spark does."""
    output_names = {name.lower() for name in output_columns}
    return [name for name in dict.fromkeys(keep) if name.lower() not in output_names]


def quote_columns(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that `select` treats them literally, including dots."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `SLICE_BYTES` of text plus one row. Text must be the last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        _, offsets = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
        )
        for offset, length in zip(
            offsets, np.diff(offsets, append=len(sizes)), strict=True
        ):
            yield batch.slice(offset, length)
        # Python workers are reused across tasks, and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns of each row, plus the `ddl` columns computed from its `text`."""
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(ddl)
    passthrough_names = get_passthrough_columns(keep, result_schema.names)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            *passthrough_arrays, texts = batch.columns
            computed = compute(texts)
            results = [
                pa.array(computed[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                [*passthrough_arrays, *results],
                names=[*passthrough_names, *arrow_schema.names],
            )

    selected = docs.select(
        *quote_columns(passthrough_names), docs["text"].cast("string")
    )
    renamed = selected.toDF(
        *(f"c{position}" for position in range(len(passthrough_names) + 1))
    )
    return renamed.mapInArrow(
        process_batches,
        StructType([*selected.schema.fields[:-1], *result_schema.fields]),
    )
