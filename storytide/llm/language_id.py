"""Identify the languages in each document and estimate their proportions.

Each language is modelled as a distribution over hashed byte n-grams, fitted on all labelled
documents. A document is modelled as a mixture in which each short segment comes from one language.
Expectation-maximisation (EM) estimates the proportions from the segments' n-gram likelihoods.
Languages are then added greedily in descending order of proportion, and the set with the best
penalised likelihood is kept (following Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storytide.llm.tasks import map_texts, slice_text_batches
from storytide.llm.texts import (
    PAD,
    Chunks,
    lengths_to_bounds,
    build_byte_mask,
    flatten_to_bytes,
)
from storytide.session import ship_package

UNDETERMINED = "und"

ORDERS = (2, 3, 4)
SEGMENT_BYTES = 24
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
SMOOTHING = 0.02
EM_STEPS = 8

_SEGMENT_BATCH_SIZE = 4096

# Clip log-likelihoods so that a single segment cannot rule out a language.
_MIN_LOG_LIKELIHOOD = -30

_IS_WORD_BYTE = build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities by language and n-gram bucket, plus a final padding bucket set to 0."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_profiles(
    docs: DataFrame, max_languages: int = 200
) -> LanguageProfiles:
    """Fit n-gram profiles on the full `text` of every row with a non-null `lang`.

    Counts are pre-aggregated per task, so a dominant language does not become a hot key. Profiles
    take 0.5 MB per language; exceeding `max_languages` raises ValueError. Rows are not deduplicated.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        *(F.col(name).cast("string") for name in ("lang", "text"))
    ).dropna()
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
    languages = sorted(row.lang for row in language_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
        for batch in slice_text_batches(batches):
            for language in pc.unique(batch["lang"]).to_pylist():
                segments = _segment_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for buckets in _iter_ngram_buckets(segments):
                    totals[language] += np.bincount(
                        buckets.ravel(), minlength=BUCKETS + 1
                    )
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts[:BUCKETS])
            flat_indices = languages.index(language) * BUCKETS + nonzero_buckets
            yield pa.record_batch(
                {"cell": flat_indices, "uses": counts[nonzero_buckets]}
            )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, uses bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    ngram_counts = np.zeros((len(languages), BUCKETS), np.float32)
    ngram_counts.flat[total_counts["cell"].to_numpy()] = total_counts["uses"].to_numpy()
    observed = np.flatnonzero(ngram_counts.any(axis=1))
    smoothed = ngram_counts[observed] + SMOOTHING
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageProfiles(
        tuple(languages[i] for i in observed), np.pad(log_probs, [(0, 0), (0, 1)])
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 3.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of each row along with `languages`, `lang_pred` and `score`.

    `languages` lists the selected languages by descending `share` of the text, with ties broken
    alphabetically. Each additional language must improve the log-likelihood by `penalty` times the
    log of the text length. `lang_pred` is the top language. `score` is its share in a mixture of
    all languages, smoothed towards uniform by one pseudo-segment so short texts are less confident.

    Texts that are null or contain no letters get an empty list, `und` and 0, as do all texts when
    `profiles` is empty. Long texts are not truncated, and duplicate rows are preserved.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    ddl = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_texts(
        docs,
        lambda texts: _identify_batch(texts, profiles_bc.value, penalty),
        ddl,
        keep,
    )


def _segment_texts(texts: pa.Array) -> Chunks:
    """Lowercase and space-pad texts, collapse ASCII non-letter runs to a space, then segment."""
    space, separator = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    data, bounds = flatten_to_bytes(padded.fill_null(space))
    in_word = _IS_WORD_BYTE[data]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    normalised = np.where(in_word, data, np.uint8(ord(" ")))[keep_mask]
    lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
    overlap = max(ORDERS) - 1
    return Chunks.of(
        normalised, lengths_to_bounds(lengths), SEGMENT_BYTES + overlap, overlap
    )


def _iter_ngram_buckets(segments: Chunks) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the n-grams starting in each segment, one batch at a time."""
    for symbols in segments.groups(_SEGMENT_BATCH_SIZE):
        by_position = np.ascontiguousarray(symbols.T, np.uint32)
        ngrams, buckets = by_position[:SEGMENT_BYTES], []
        for order in range(2, max(ORDERS) + 1):
            last_bytes = by_position[order - 1 : order - 1 + SEGMENT_BYTES]
            ngrams = ngrams << 8 | last_bytes
            if order in ORDERS:
                hashed = ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
                buckets.append(np.where(last_bytes == PAD, BUCKETS, hashed))
        yield np.concatenate(buckets, dtype=np.intp)


@dataclass(frozen=True)
class _SegmentLikelihoods:
    """Per-language likelihoods of each segment, relative to its most likely language."""

    likelihoods: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, profiles: LanguageProfiles) -> _SegmentLikelihoods:
        segments = _segment_texts(texts)
        batch_scores = (
            [
                profile.take(buckets).sum(axis=0)
                for profile in profiles.log_probabilities
            ]
            for buckets in _iter_ngram_buckets(segments)
        )
        # All n-gram orders cover the same bytes, so average them to avoid double counting.
        log_likelihoods = np.concatenate(list(batch_scores), axis=1) / len(ORDERS)
        relative = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_LIKELIHOOD
        )
        return cls(np.exp(relative), np.diff(segments.bounds))

    def only(self, mask: np.ndarray) -> _SegmentLikelihoods:
        return _SegmentLikelihoods(
            self.likelihoods[:, np.repeat(mask, self.counts)], self.counts[mask]
        )

    def fit(
        self, allowed: np.ndarray, steps: int = EM_STEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return each text's shares and log-likelihood."""
        starts = lengths_to_bounds(self.counts)[:-1]
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(steps):
            joint = self.likelihoods * np.repeat(shares, self.counts, axis=1)
            expected_counts = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1)
            shares = expected_counts / expected_counts.sum(axis=0)
        marginal = (self.likelihoods * np.repeat(shares, self.counts, axis=1)).sum(
            axis=0
        )
        return shares, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)


def _select_languages(
    likelihoods: _SegmentLikelihoods, full_shares: np.ndarray, penalty: float
) -> np.ndarray:
    """Add languages greedily while the log-likelihood gain exceeds the penalty; return shares."""
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log(likelihoods.counts * SEGMENT_BYTES)
    shares, best_scores = likelihoods.fit(ranks == 0, steps=0)
    active = np.ones(len(best_scores), bool)
    for num_languages in range(2, len(ranks) + 1):
        candidate_shares, scores = likelihoods.only(active).fit(
            ranks[:, active] < num_languages
        )
        improved = scores - min_gain[active] > best_scores[active]
        active[active] = improved
        if not active.any():
            break
        shares[:, active], best_scores[active] = (
            candidate_shares[:, improved],
            scores[improved],
        )
    return shares


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> dict[str, Any]:
    languages = pa.array(profiles.languages, pa.string())
    num_texts = len(texts)
    if len(languages) == 0:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []}
        return {column: [value] * num_texts for column, value in defaults.items()}
    has_letters = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    likelihoods = _SegmentLikelihoods.of(texts, profiles)
    full_shares, _ = likelihoods.fit(np.ones((len(languages), num_texts), bool))
    shares = (
        _select_languages(likelihoods, full_shares, penalty).T * has_letters[:, None]
    )

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1).astype(np.float64)
    selected = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [languages.take(order[selected]), sorted_shares[selected]],
        names=["lang", "share"],
    )
    expected_counts = (
        full_shares[order[:, 0], np.arange(num_texts)] * likelihoods.counts
    )
    return {
        "lang_pred": pc.if_else(has_letters, languages.take(order[:, 0]), UNDETERMINED),
        "score": has_letters
        * (expected_counts + 1 / len(languages))
        / (likelihoods.counts + 1),
        "languages": pa.ListArray.from_arrays(
            lengths_to_bounds(selected.sum(axis=1)), entries
        ),
    }
