"""Queries that run each operator with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `embeddings` (vec_id, embedding), each as `<name>.parquet`. Where an operator returns texts, ids
or spans, its query returns digests, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.llm import personal_data, secret_scan
from storytide.llm.language_id import fit_language_profiles, identify_languages
from storytide.llm.mixing import Source, mix_sources
from storytide.llm.neighbours import build_index, calibrate, search_index
from storytide.llm.packing import pack_pieces
from storytide.llm.quality_classifier import fit_quality_classifier, score_quality
from storytide.llm.quality_rules import apply_quality_rules
from storytide.llm.simhash import group_near_duplicates
from storytide.llm.spans import Detector
from storytide.llm.substring_dedup import remove_repeated_passages
from storytide.llm.tokenization import tokenize_documents

logger = logging.getLogger(__name__)

MIN_QUALITY = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# DuckDB reference implementation of `repeated_passages`. Not designed to scale.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), origins AS (
    SELECT passage, min(doc_id) AS origin FROM windows GROUP BY passage
), judged AS (
    SELECT doc_id, place, word,
        bool_or(coalesce(origin < doc_id, false))
            OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM windows LEFT JOIN origins USING (passage)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality classifier's training labels, holding out a third for testing."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label and `held_out` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_classifier(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(directory, TOKENIZER_FILE)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences and its token ids' CRC-32.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = tokenize_documents(docs, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID)
    digest = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces.select("doc_id", "start", "length", digest, "doc_tokens"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, with a quarter of documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash `fingerprint` in hex and the smallest id in its group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _build_span_report(findings: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Report counts and a digest of pattern-based spans, and list all spans as `kind:start:end`.

    Spans from other detection methods use the method name in place of the kind to distinguish them.
    """

    def is_pattern_match(span: Column) -> Column:
        return span["method"] == "pattern"

    def format_span(span: Column) -> Column:
        label = F.when(is_pattern_match(span), span["kind"]).otherwise(span["method"])
        return F.concat_ws(":", label, span["start"], span["end"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", is_pattern_match)
    return findings.select(
        "doc_id",
        *(
            count_matches(detector.kind).alias(f"n_{detector.kind}")
            for detector in detectors
        ),
        F.sha2(F.array_join(F.transform(pattern_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts per kind, a digest, and all spans."""
    result = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(result.documents, personal_data.DETECTORS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts per kind, a digest, and all spans."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.DETECTORS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text digest."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    index = build_index(vectors, NUM_NEIGHBOURS)
    calibration = calibrate(index, queries)
    logger.info(
        "distance ratio %.4f has a recall of %.3f",
        calibration.ratio,
        calibration.recall,
    )
    return search_index(index, queries, calibration.ratio)


def stepped_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights to the sources in order, cycling through 1, 2 and 3."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using `stepped_weights` and return the word count taken from each document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), stepped_weights)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(docs, labels).documents
    return results.select("doc_id", *metric_cols, "base_failed", "kept")
