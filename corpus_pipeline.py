"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return the `documents` schema. Each result is materialized as Parquet before the next
stage reads it, so an executor failure only recomputes part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. Columns
outside the `documents` schema pass through to the last stage, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.llm import queries
from storytide.llm.mixing import mix_sources, resample_documents
from storytide.llm.packing import pack_pieces
from storytide.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from storytide.llm.secret_scan import mask_secrets
from storytide.llm.simhash import drop_near_duplicates
from storytide.llm.tokenization import tokenize_documents
from storytide.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. Documents
    scoring exactly 0.5 are kept. If there are no training labels, all documents are kept.
    """
    classifier = fit_quality_classifier(docs, queries.training_labels(spark, sf_dir))
    return drop_low_quality(docs, classifier, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last, and ties
    on id are broken by the smallest text.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute `n_chars`.

    All rows are preserved, including duplicates. Null and empty texts are unchanged, and
    overlapping secrets share one marker.
    """
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times.

    Upsampled copies keep the original id. A null source is treated as its own source. Null and
    empty texts have zero weight and are dropped, and duplicate rows are sampled together.
    """
    return resample_documents(docs, mix_sources(docs, queries.stepped_weights))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences; one row per chunk.

    Each chunk keeps its token `ids` and their CRC-32, so `assemble_sequences` can turn the result
    into training examples. Null or empty text yields only the end-of-document token.
    """
    chunks = tokenize_documents(
        docs, queries.tokenizer_path(), queries.END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(chunks).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", scrub_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
