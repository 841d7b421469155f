"""Tests for source mixing: capped targets, schedule balance and sampled word counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storytide.llm import queries
from storytide.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    build_source_schedule,
    resample_documents,
)
from tests.llm.brute_force import split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_records, stored
from tests.support import override_spark_conf, collect_sorted_tuples


def redistribute_capped_targets(sizes, weights):
    """Iteratively cap targets at three times the source size, redistributing the rest by weight."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[n] for n in capped)
        scale = remaining / sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            3 * sizes[n] if n in capped else scale * weight
            for n, weight in enumerate(weights)
        ]
        over_cap = {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        if not over_cap:
            return targets
        capped |= over_cap


def make_skewed_rows():
    rng = random.Random(1)
    sources = ["Z"] * 2 + ["a"] * 100 + ["é"] * 30 + ["😀"] * 9 + [None] * 20
    rows = [
        (n, "word " * rng.randrange(60), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [(200 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[5],
        (300, "w " * 20_000, None, "a"),
        (301, None, None, "empty"),
    ]


def test_capped_targets_match_iterative_redistribution():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [int(10 ** rng.uniform(-1, 5)) for _ in range(rng.randint(1, 9))]
        weights = [rng.randint(1, 3) for _ in sizes]
        assert compute_capped_targets(sizes, weights, 3) == pytest.approx(
            redistribute_capped_targets(sizes, weights)
        )


def test_schedule_approximates_weights_in_every_interval(spark):
    quotas = [7000, 0, 1, 2500, 499]
    schedule = collect_sorted_tuples(
        build_source_schedule(spark, quotas), "slot", "number", "block"
    )
    assert len({slot for slot, _, _ in schedule}) == sum(quotas)
    for source, quota in enumerate(quotas):
        assert [block for _, source_id, block in schedule if source_id == source] == [
            *range(quota)
        ]
        deviation = np.cumsum(
            [
                (source_id == source) - quota / sum(quotas)
                for _, source_id, _ in schedule
            ]
        )
        assert np.ptp(deviation) < math.log(sum(quotas))


def test_pieces_fill_fixed_size_blocks_and_sum_to_targets(spark):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sources = ["Z", "a", "empty", "é", "😀", None]
    targets = dict(
        zip(
            sources,
            redistribute_capped_targets(
                [sizes[name] for name in sources], [1, 2, 3, 1, 2, 3]
            ),
        )
    )
    mix = mix_sources(documents(spark, rows), queries.stepped_weights, block_words=64)

    block_sizes = Counter()
    words_read = Counter()
    words_sampled = Counter()
    for slot, offset, doc_id, source, epoch, start, length in collect_sorted_tuples(
        mix.pieces
    ):
        assert (offset, start) == (
            block_sizes[slot, source],
            words_read[doc_id, epoch],
        ) and length > 0
        block_sizes[slot, source] += length
        words_read[doc_id, epoch] += length
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    partial_blocks = Counter(
        source for (_, source), size in block_sizes.items() if size != 64
    )
    assert max(partial_blocks.values()) == 1

    doc_stats = collect_records(mix.documents)
    assert sorted(row["doc_id"] for row in doc_stats) == sorted(
        {row[0] for row in rows}
    )
    for row in doc_stats:
        words_per_epoch = [words_read[row["doc_id"], epoch] for epoch in range(3)]
        assert (
            row["taken"] == sum(words_per_epoch) and max(words_per_epoch) <= row["size"]
        )
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        words_sampled[row["source"]] += row["taken"]
    assert dict(words_sampled) == {
        source: round(target) for source, target in targets.items()
    }


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(rows, num_partitions, seed):
        with override_spark_conf(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            docs = documents(spark, rows)
            return collect_sorted_tuples(
                mix_sources(docs, {"a": 1, "é": 0.1}, block_words=64, seed=seed).pieces
            )

    rows = make_skewed_rows()
    assert (
        collect_pieces(rows, 1, 0)
        == collect_pieces(rows[::-1], 5, 0)
        != collect_pieces(rows, 1, 1)
    )


def test_resample_repeats_whole_documents_by_sample_count(spark):
    rows = [
        (1, "a b", None, None),
        (2, "c d e f", None, "unwanted"),
        (3, None, None, None),
    ]
    docs = documents(spark, rows)
    resampled = resample_documents(docs, mix_sources(docs, {None: 1}))
    assert collect_sorted_tuples(resampled) == collect_sorted_tuples(
        documents(spark, rows[:1] * 3)
    )


def test_raises_when_max_sources_exceeded(spark):
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(documents(spark, make_skewed_rows()), {}, max_sources=5)


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "text")
    counts_by_source = defaultdict(list)
    for row in collect_records(queries.source_mix(spark, sample_dir)):
        assert row["size"] == len(split_words(texts.pop(row["doc_id"])))
        assert 0 <= row["taken"] <= 3 * row["size"]
        counts_by_source[row["source"], row["target"]].append(row["taken"])
    assert not texts
    assert all(
        abs(sum(counts) - target) <= 0.5
        for (_, target), counts in counts_by_source.items()
    )
