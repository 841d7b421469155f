"""Tests for the cutting-stock solver and the text-to-sequence round trip."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storytide.llm import queries, tokenization
from storytide.llm.cutting_stock import find_best_pattern, plan_bins, solve_relaxation
from storytide.llm.packing import assemble_sequences, pack_pieces
from storytide.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_clean_text,
    collect_records,
    stored,
)
from tests.support import override_spark_conf, collect_sorted_tuples


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    sizes = np.array([2, 3, 7, 11])
    feasible_patterns = [
        counts
        for counts in itertools.product(range(12), repeat=4)
        if sizes @ counts <= 23
    ]
    for prices in rng.uniform(-0.3, 1, (30, 4)) * sizes:
        counts = find_best_pattern(sizes, prices, 23)
        assert sizes @ counts <= 23
        assert prices @ counts == pytest.approx(
            (np.array(feasible_patterns) @ prices).max()
        )


def test_lp_relaxation_matches_textbook_solution():
    """Chvátal, Linear Programming (1983), chapter 13."""
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211.0, 395, 610, 97])
    patterns, bins = solve_relaxation(sizes, demands, 100)
    assert bins.sum() == pytest.approx(452.25) and bins @ patterns == pytest.approx(
        demands
    )


def test_plan_is_near_optimal_on_first_fit_decreasing_worst_case():
    scale = 10**9
    plan = plan_bins({51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100)
    assert 9 * scale <= plan.total() <= 9 * scale + 4


def test_plan_assigns_every_item_exactly_once():
    rng = random.Random(2)
    for _ in range(40):
        sizes = rng.sample(range(1, 41), rng.randint(1, 20))
        histogram = {size: int(10 ** rng.uniform(0, 4)) for size in sizes}
        assigned_counts = Counter()
        for pattern, bins in plan_bins(histogram, 40).items():
            assert sum(pattern) <= 40
            assigned_counts.update(
                {size: count * bins for size, count in Counter(pattern).items()}
            )
        assert assigned_counts == histogram


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 50)
    rng = random.Random(3)
    fragments = [
        *"abJIΣßİé語😀'sdt.,!|<>7 \t\n\x0b\x1c\x85 ̸́̌",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts += [
        f"{chr(code)} a{chr(code)}{chr(code + 1)}b?! x{chr(code)}"
        for code in range(0x500)
    ]
    encoder = tokenization.TextEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert encoder.by_word == (name == queries.TOKENIZER_FILE)
    for batch in (texts[:2], texts[:300], texts):
        ids, bounds = encoder.encode(pa.array(batch, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == reference_token_ids(batch, name)


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_clean_text(rng, 30_000)]
    texts += [generate_clean_text(rng, rng.randrange(40)) for _ in range(200)]
    docs_df = documents(spark, enumerate(texts))
    packed_df = pack_pieces(
        tokenization.tokenize_documents(docs_df, tokenizer_path(), 1, 64), 64, 64
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, 0, 64))
    }
    restored = defaultdict(list)
    sequence_lengths = Counter()
    for doc_id, start, length, sequence_id, offset in collect_sorted_tuples(
        packed_df.drop("ids", "doc_tokens")
    ):
        assert (
            start == len(restored[doc_id])
            and offset in sequences[sequence_id]["offsets"]
        )
        ids = np.frombuffer(sequences[sequence_id]["ids"], "<u4")
        restored[doc_id] += ids[offset : offset + length].tolist()
        sequence_lengths[sequence_id] += length
    assert list(restored.values()) == [[*ids, 1] for ids in reference_token_ids(texts)]
    assert sorted(sequences) == [*range(len(sequences))]
    assert sequence_lengths.total() > 0.99 * 64 * len(sequences)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, length, b"\x07\0\0\0" * length) for length in (3, 4)]
    packed_df = create_local_dataframe(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = collect_sorted_tuples(
        assemble_sequences(packed_df, 9, 8), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in actual] == [
        [7] * 3 + [9] * 5,
        [7] * 4,
    ]


def test_packing_is_partition_independent_with_duplicate_rows_and_conflicting_columns(
    spark,
):
    rows = [(n // 4, 5 + n % 2 * 6, "own", "own") for n in range(80)]
    pieces_df = create_local_dataframe(
        spark, rows, "doc_id long, length long, size string, offset string"
    )
    actual = collect_sorted_tuples(
        pack_pieces(pieces_df, 16, 16),
        "sequence_id",
        "offset",
        "length",
        "size",
        "doc_id",
    )
    expected = [
        (n, *placement, "own") for n in range(40) for placement in ((0, 11), (11, 5))
    ]
    assert [row[:4] for row in actual] == expected
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "9"}):
        repacked_df = pack_pieces(pieces_df.repartition(5), 16, 16)
        assert (
            collect_sorted_tuples(
                repacked_df, "sequence_id", "offset", "length", "size", "doc_id"
            )
            == actual
        )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and"):
        pack_pieces(create_local_dataframe(spark, [(length,)], "length long"))


def test_packed_sequences_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "text")
    expected = {
        n: [*ids, 1]
        for n, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    }
    sequence_lengths = Counter()
    token_positions = defaultdict(list)
    rows = collect_records(queries.packed_sequences(spark, sample_dir))
    for row in sorted(rows, key=lambda row: row["offset"]):
        doc_token_ids = expected[row["doc_id"]]
        ids = np.array(doc_token_ids[row["start"] :][: row["length"]], "<u4")
        assert (row["ids_crc32"], row["doc_tokens"]) == (
            zlib.crc32(ids.tobytes()),
            len(doc_token_ids),
        )
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        token_positions[row["doc_id"]] += range(
            row["start"], row["start"] + row["length"]
        )
    assert all(
        sorted(token_positions[doc_id]) == [*range(len(ids))]
        for doc_id, ids in expected.items()
    )
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
