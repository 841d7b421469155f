"""Tests for text metrics against a brute-force reference, and for the thresholds' risk bound."""

import math
import random

import numpy as np
import pytest

from storytide.llm import queries
from storytide.llm.quality_rules import (
    NUM_THRESHOLD_LEVELS,
    apply_quality_rules,
    binomial_upper_bound,
    choose_threshold_level,
    compute_text_metrics,
)
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_noisy_text,
    labels,
    generate_clean_text,
    collect_records,
    stored,
)
from tests.support import collect_sorted_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_brute_force_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_clean_text(rng, 200_000),
        "a a a a",
        "x\n \n \nx\r\nx\n",
    ]
    texts += ["".join(rng.choices("aé#<  \n", k=rng.randrange(90))) for _ in range(300)]
    actual = collect_sorted_tuples(
        compute_text_metrics(documents(spark, enumerate(texts))),
        "doc_id",
        *BASE_METRIC_COLUMNS,
    )
    assert actual == [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 59), (3, 100), (99, 100), (40, 900)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    probabilities = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials)
    )
    assert sum(list(probabilities)[: failures + 1]) == pytest.approx(0.01)


def test_binomial_upper_bound_edge_cases():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(7, 7, 0.05) == 1
    assert 0.01 < binomial_upper_bound(10**6, 10**8, 0.05) < 0.01002


def test_chosen_threshold_level_rarely_exceeds_risk_limit():
    rng = np.random.default_rng(2)
    probabilities = np.full(NUM_THRESHOLD_LEVELS + 1, 0.004)
    probabilities[0] += 1 - probabilities.sum()
    bad_counts = np.full(NUM_THRESHOLD_LEVELS + 1, 1000)
    holdouts = rng.multinomial(1000, probabilities, size=300)
    risks = [
        probabilities[
            choose_threshold_level(good_counts, bad_counts, 0.05, 0.1) + 1 :
        ].sum()
        for good_counts in holdouts
    ]
    assert np.mean(np.array(risks) > 0.05) <= 0.1 and np.mean(risks) > 0.03


def test_each_stratum_uses_only_thresholds_supported_by_its_labels(spark):
    rng = random.Random(3)
    strata = ["large"] * 250 + [None] * 250 + ["small"] * 40
    rows = [
        (n, (generate_clean_text if n % 5 else generate_noisy_text)(rng, 80), lang)
        for n, lang in enumerate(strata)
    ]
    rows += [(1000 + n, generate_noisy_text(rng, 80), "markup") for n in range(200)]
    label_rows = [(n, int(n % 5 > 0 or n >= 1000)) for n, _, _ in rows if n % 50]
    edge_case_labels = [(None, 1), (1, None), (2, 0), *label_rows]
    docs_df = documents(spark, rows + rows[500:540] * 5)
    result = apply_quality_rules(docs_df, labels(spark, label_rows + edge_case_labels))
    rejected = collect_sorted_tuples(result.documents.filter("NOT kept"), "doc_id")
    assert rejected == [(n,) for n in range(0, 500, 5)]
    assert result.documents.count() == len(rows) + 200
    thresholds = collect_records(result.cutoffs)
    assert {row["stratum"] for row in thresholds} == {"large", None}
    for row in thresholds:
        assert (
            row["risk_bound"]
            == binomial_upper_bound(0, row["tested"], (1 - 0.95) / 4)
            <= 0.05
        )


def test_base_rule_boundaries_without_labels(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        [],
        unique_words[:49],
        unique_words,
        [*unique_words, *"a" * 50],
        [*unique_words, *"a" * 51],
    ]
    docs_df = documents(spark, [*enumerate(map(" ".join, texts)), (5, None)])
    result_df = apply_quality_rules(docs_df, labels(spark, [])).documents
    expected_failures = [True, True, False, False, True, True]
    expected = [
        (doc_id, failed, not failed) for doc_id, failed in enumerate(expected_failures)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept") == expected


def test_quality_rules_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "text")
    true_labels = stored(sample_dir, "labels", "quality")
    rows = collect_records(queries.quality_rule_results(spark, sample_dir))
    actual = {
        row["doc_id"]: tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in rows
    }
    assert actual == {
        doc_id: compute_quality_metrics(text) for doc_id, text in texts.items()
    }
    rejected_labels = [
        true_labels.get(row["doc_id"])
        for row in rows
        if not row["base_failed"] | row["kept"]
    ]
    assert rejected_labels.count(0) >= 10 and rejected_labels.count(1) <= 2
