"""Tests for the byte network's gradients, held-out accuracy and edge-case handling."""

import random
import zlib

import numpy as np
import pytest

from storytide.llm import queries
from storytide.llm.byte_network import ByteNetwork
from storytide.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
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


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [
        (n, (generate_clean_text if n % 3 else generate_noisy_text)(rng, 60))
        for n in range(60)
    ]
    edge_case_rows = [(60, None), (61, ""), (None, "no id"), rows[0]]
    label_rows = [(n, int(n % 3 > 0)) for n in range(62)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (99, 0),
    ]
    return fit_quality_classifier(
        documents(spark, rows + edge_case_rows), labels(spark, label_rows), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    initial_network = ByteNetwork.untrained(rng)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in initial_network)
    )
    examples = rng.integers(257, size=(3, 2, 20))
    targets = np.array([0, 1, 0.5])
    weights = np.array([0.2, 0.5, 0.3])

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        logits = perturbed.logits(examples.reshape(6, 20)).reshape(3, 2).mean(axis=1)
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for name, gradient in (
        network.gradients(examples, targets, weights)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        finite_difference = (loss(name, step) - loss(name, -step)) / 2
        assert finite_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_held_out_accuracy(spark, sample_dir):
    true_labels, rows = stored(sample_dir, "labels", "quality"), queries.quality_scores(
        spark, sample_dir
    )
    rows = collect_records(rows)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        stored(sample_dir, "documents", "text")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )
    training_ids = {
        row["doc_id"]
        for row in collect_records(queries.training_labels(spark, sample_dir))
    }
    assert training_ids == {row["doc_id"] for row in rows if not row["held_out"]} & set(
        true_labels
    )


def test_long_text_score_reflects_entire_document(spark, network):
    rng = random.Random(3)
    generator_pairs = (
        (generate_clean_text, generate_noisy_text),
        (generate_noisy_text, generate_clean_text),
    )
    texts = [
        f"{generate_prefix(rng, 2000)} {generate_body(rng, 200_000)}"
        for generate_prefix, generate_body in generator_pairs
    ]
    scores = dict(
        collect_sorted_tuples(
            score_quality(documents(spark, enumerate(texts)), network)
        )
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_scores_edge_case_texts_and_duplicate_rows(spark, network):
    scores = collect_sorted_tuples(
        score_quality(documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), network)
    )
    assert [doc_id for doc_id, _ in scores] == sorted(
        [*range(len(EDGE_CASE_TEXTS))] * 2
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for _, score in scores[:4]] == pytest.approx([scores[0][1]] * 4)


def test_filter_preserves_columns_with_conflicting_names(spark, network):
    rng = random.Random(4)
    docs_df = documents(
        spark, [(1, generate_clean_text(rng, 80)), (2, generate_noisy_text(rng, 80))]
    )
    assert collect_records(drop_low_quality(docs_df, network)) == collect_records(
        docs_df.filter("doc_id = 1")
    )


def test_score_defaults_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, "text")])
    empty_df = documents(spark, [])
    network = fit_quality_classifier(empty_df, labels(spark, []))
    assert collect_sorted_tuples(score_quality(docs_df, network)) == [(1, 0.5)]
    assert collect_sorted_tuples(score_quality(empty_df, network)) == []
