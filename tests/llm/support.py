"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.session import create_local_dataframe

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka lo mi ren su ta vo ni".split(),
    "bb": "zur ph ög wyx qu ech ib str".split(),
    "cc": "да ло ми ре ну ст ва ик".split(),
}

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score label quality fingerprint component_id part shard row key group size source_size "
    "position offset spans kept n_words languages copies number name rank column_0 c0 _order"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "Two words", "😀 é ß \x00 İ x 𝒳"]


def generate_clean_text(chance: random.Random, words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, with one to four syllables per word."""
    tokens = (
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(tokens)


def generate_noisy_text(chance: random.Random, words: int, lang: str = "aa") -> str:
    """Generate synthetic text with noise symbols appended to every word."""
    tokens = generate_clean_text(chance, words, lang).split()
    return " ".join(token + chance.choice(["###", "$$$", " |"]) for token in tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (doc_id, text[, lang, source]) rows, adding `CONFLICTING_COLUMNS`."""
    padded_rows = ([*row, None, None][:4] for row in rows)
    docs = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_cols = (F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*", F.length("text").cast("bigint").alias("n_chars"), *extra_cols
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def write_corpus(
    output_dir: Path, doc_rows: Iterable[Sequence], label_rows: Iterable[Sequence] = ()
) -> str:
    """Write `documents`, `labels` and an empty `embeddings` table as Parquet."""

    def write_table(name: str, schema: pa.Schema, rows: Iterable[Sequence]) -> None:
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    write_table("documents", DOCUMENTS_SCHEMA, doc_rows)
    write_table(
        "labels", pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}), label_rows
    )
    write_table(
        "embeddings",
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}),
        [],
    )
    return str(output_dir)


def stored(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
