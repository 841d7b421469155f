"""Document filtering on text metrics, with a statistical bound on the false rejection rate.

Two fixed rules reject texts that are too short or mostly repetition. The other cutoffs are
calibrated per stratum by hypothesis testing (Angelopoulos et al., "Learn then Test", 2021):

1. A quarter of the good labelled documents are used to estimate each signal's mean and standard
   deviation. These define threshold levels, each of which limits all signals to the same z-score.
2. The remaining labelled documents form the holdout set. Levels are tested from most lenient to
   strictest while the exact binomial upper bound on the false rejection rate stays within the
   limit. Fixed-sequence testing needs no further correction, and the significance level is split
   equally across strata (Bonferroni).
3. The bound holds simultaneously for all certified levels, so selecting the one that performs best
   on the holdout set preserves the guarantee.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storytide.llm.labels import quality_labels
from storytide.llm.tasks import map_texts
from storytide.llm.texts import Words, build_byte_mask, flatten_to_bytes, sum_by_run
from storytide.operators.skew import broadcast_or_salted_join
from storytide.session import materialize, materialize_with_metric

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Level r rejects values more than 2^(r / 8) standard deviations above the mean, from 1 to 256.
LEVELS_PER_DOUBLING = 8
NUM_THRESHOLD_LEVELS = 8 * LEVELS_PER_DOUBLING + 1

# Standard deviation floor, so a signal that is constant in good documents tolerates small changes.
MIN_SPREAD = 0.005

_COUNTED_BYTES = {
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_punctuation": build_byte_mask(string.punctuation.encode()),
}
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each signal is a ratio of two metrics (numerator, denominator). High values suggest low quality.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}


@dataclass(frozen=True)
class QualityRuleResult:
    """Per-document filter decisions and the cutoffs used to make them.

    `documents` has `doc_id`, `stratum`, the `METRIC_COLUMNS`, `base_failed` and `kept`. `cutoffs`
    has one row per calibrated stratum: its threshold level (`rung`), the counts of good holdout
    documents `tested` and `rejected`, the resulting `risk_bound`, and each signal's maximum
    allowed value.
    """

    documents: DataFrame
    cutoffs: DataFrame


def compute_text_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and the `METRIC_COLUMNS` computed over its full text.

    All metrics are 0 for null text. Blank lines are ignored, and `n_dup_lines` counts lines that
    duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more
    than once in the text.
    """
    return map_texts(
        docs, _measure, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS), keep
    )


def _measure(texts: pa.Array) -> dict[str, Sequence[int]]:
    words, (data, bounds) = Words.of(texts), flatten_to_bytes(texts)
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    byte_counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), bounds))
        for name, byte_mask in _COUNTED_BYTES.items()
    }
    return byte_counts | {
        "n_words": words.counts,
        "word_chars": sum_by_run(pc.utf8_length(words.values).to_numpy(), words.bounds),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": sum_by_run(_flag_repeated_words(words), words.bounds),
    }


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, building exact n-gram ids word by word."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = words.window_starts(REPEAT_WINDOW)
    prefix_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        extended_ids = prefix_ids * len(word_ids) + word_ids[starts + offset]
        _, prefix_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    return words.covered(starts, REPEAT_WINDOW)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson (1934) upper bound on the failure rate at significance `alpha`."""
    if failures >= trials:
        return 1.0
    successes = trials - failures
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(failures + 1) - math.lgamma(successes + 1)
    )

    def binomial_cdf(p: float) -> float:
        term = math.exp(log_comb + failures * math.log(p) + successes * math.log1p(-p))
        total = 0.0
        for count in range(failures, -1, -1):
            if total + term == total:
                break
            total += term
            term *= count * (1 - p) / ((trials - count + 1) * p)
        return total

    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if binomial_cdf(mid) > alpha else (low, mid)
    return high


def choose_threshold_level(
    good: np.ndarray, bad: np.ndarray, max_risk: float, alpha: float
) -> int | None:
    """Return the best certified level, given holdout document counts by first passing level.

    The best level maximizes bad rejections minus good rejections, and ties go to the middle one.
    Returns None if no level is certified or none improves on keeping every document.
    """
    good_rejected, bad_rejected = (
        counts.sum() - np.cumsum(counts)[:NUM_THRESHOLD_LEVELS]
        for counts in (good, bad)
    )
    min_level = NUM_THRESHOLD_LEVELS
    while min_level > 0:
        if (
            binomial_upper_bound(
                int(good_rejected[min_level - 1]), int(good.sum()), alpha
            )
            > max_risk
        ):
            break
        min_level -= 1
    gains = (bad_rejected - good_rejected)[min_level:]
    if gains.max(initial=0) <= 0:
        return None
    best_indices = np.flatnonzero(gains == gains.max())
    return min_level + int(best_indices[len(best_indices) // 2])


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityRuleResult:
    """Calibrate the quality rules and evaluate them on every row.

    `labels` assigns a `quality` of 1 (good) or 0 to a subset of `doc_id` values. With the given
    `confidence`, simultaneously across all strata, the cutoffs reject at most `max_false_rejection`
    of each stratum's good documents that pass the fixed rules. This assumes the labelled documents
    are an independent sample. A stratum with too few labels to certify the bound gets no cutoffs,
    so only the fixed rules apply to it.

    Null is treated as its own stratum, and null or empty text fails the fixed rules. Values equal
    to a cutoff are kept, and tied labels count as good. Duplicate rows are each evaluated but are
    deduplicated for calibration. Empty input returns an empty result.
    """
    inputs = docs.select(
        "doc_id", "text", F.struct(F.col(stratum).alias("stratum")).alias("group")
    )
    metrics = materialize(compute_text_metrics(inputs, ["doc_id", "group"]))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )

    base_passed = metrics.filter(~F.col("base_failed"))
    labelled = materialize(
        base_passed.join(quality_labels(labels), "doc_id").distinct()
    )
    thresholds, num_strata = _calibrate_thresholds(
        labelled, max_false_rejection, 1 - confidence
    )

    joined = broadcast_or_salted_join(
        metrics, thresholds, num_strata, ["group"], "left"
    )
    within_cutoffs = F.coalesce(_first_passing_level() <= F.col("rung"), F.lit(True))
    is_kept = (~F.col("base_failed") & within_cutoffs).alias("kept")
    calibration_cols = ("rung", "tested", "rejected", "risk_bound")
    return QualityRuleResult(
        documents=joined.select(
            "doc_id", "group.stratum", *METRIC_COLUMNS, "base_failed", is_kept
        ),
        cutoffs=thresholds.select(
            "group.stratum", *calibration_cols, *map(_compute_cutoff, SIGNALS)
        ),
    )


def _compute_signal(name: str) -> Column:
    numerator, denominator = SIGNALS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _aggregate_signal_stats(name: str) -> Column:
    """Aggregate a signal's mean (`usual`) and standard deviation (`spread`).

    Both are rounded to suppress floating-point differences caused by summation order.
    """
    mean, stddev = (
        F.round(agg_fn(_compute_signal(name)), 6) for agg_fn in (F.avg, F.stddev_pop)
    )
    stddev = F.greatest(stddev, F.lit(MIN_SPREAD))
    return F.struct(mean.alias("usual"), stddev.alias("spread")).alias(name)


def _first_passing_level() -> Column:
    z_scores = (
        (_compute_signal(name) - F.col(name).usual) / F.col(name).spread
        for name in SIGNALS
    )
    level = F.ceil(LEVELS_PER_DOUBLING * F.log2(F.greatest(*z_scores, F.lit(1.0))))
    return F.least(level, F.lit(NUM_THRESHOLD_LEVELS))


def _compute_cutoff(name: str) -> Column:
    max_z_score = F.pow(F.lit(2.0), F.col("rung") / LEVELS_PER_DOUBLING)
    return (F.col(name).usual + F.col(name).spread * max_z_score).alias(name)


def _calibrate_thresholds(
    labelled: DataFrame, max_risk: float, alpha: float
) -> tuple[DataFrame, int]:
    """Return signal statistics and the threshold level per calibrated stratum, plus a row count."""
    is_good = F.col("label") >= 0.5
    is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    stats = (
        labelled.filter(is_good & ~is_holdout)
        .groupBy("group")
        .agg(*map(_aggregate_signal_stats, SIGNALS))
    )
    stats, num_strata = materialize_with_metric(stats, F.count("*"))
    histogram = (
        broadcast_or_salted_join(
            labelled.filter(is_holdout), stats, num_strata, ["group"]
        )
        .groupBy("group", _first_passing_level().alias("first"))
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    )
    levels = _certify_thresholds(histogram, max_risk, alpha / max(num_strata, 1))
    return materialize_with_metric(levels.join(stats, "group"), F.count("*"))


def _certify_thresholds(
    histogram: DataFrame, max_risk: float, alpha: float
) -> DataFrame:
    """Test each stratum's threshold levels. Expects at most one row per stratum and level."""

    def certify_stratum(rows: pa.Table) -> pa.Table:
        good, bad = np.zeros((2, NUM_THRESHOLD_LEVELS + 1), np.int64)
        good[rows["first"].to_numpy()], bad[rows["first"].to_numpy()] = (
            rows["good"],
            rows["bad"],
        )
        level = choose_threshold_level(good, bad, max_risk, alpha)
        tested = int(good.sum())
        rejected = 0 if level is None else int(good[level + 1 :].sum())
        return pa.table(
            {
                "group": rows["group"][:1],
                "rung": pa.array([level], pa.int32()),
                "tested": [tested],
                "rejected": [rejected],
                "risk_bound": [binomial_upper_bound(rejected, tested, alpha)],
            }
        )

    group_type = histogram.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, rung int, tested bigint, rejected bigint, risk_bound double"
    return (
        histogram.groupBy("group")
        .applyInArrow(certify_stratum, schema)
        .filter(F.col("rung").isNotNull())
    )
