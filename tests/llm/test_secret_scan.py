"""Tests for pattern and entropy detection against brute force, the allow list, and masking.

All keys and passwords in this file are fake test data.
"""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storytide.llm import queries
from storytide.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_records, stored
from tests.support import capture_plans, collect_sorted_tuples

RANDOM_KEY = "q7Zk2LwX9rTb4NmV8cYh3JdP"
FRAGMENTS = [
    *" :='\"\n😀-",
    *(
        "Token",
        "API_KEY=",
        "paſsword=",
        "secret: ",
        "0123abcd",
        "deadbeef",
        "AKIA",
        "TEST000",
    ),
]


def detect_spans(spark, texts, method, **options):
    rows = collect_records(find_secrets(documents(spark, enumerate(texts)), **options))
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["method"] == method
        ]
        for row in sorted(rows, key=lambda row: row["doc_id"])
    ]


def test_pattern_detection_matches_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(600)),
    ]
    expected = [brute_force.find_secret_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert detect_spans(spark, texts, "pattern") == expected


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    window_size = characters.window
    runs = [
        "".join(
            rng.choices(characters.alphabet[-size:], k=window_size + rng.randrange(60))
        )
        for size in range(1, len(characters.alphabet) + 1)
    ]

    def entropy(window):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    expected = [
        max(
            entropy(run[start:][:window_size])
            for start in range(len(run) - window_size + 1)
        )
        for run in runs
    ]
    docs_df = documents(spark, enumerate(runs))
    actual = collect_sorted_tuples(
        docs_df.select(
            "doc_id", max_window_entropy(F.col("text"), characters).alias("peak")
        )
    )
    assert [peak for _, peak in actual] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_detects_nearly_all_random_keys(spark, characters):
    rng = random.Random(3)
    keys = ["".join(rng.choices(characters.alphabet, k=32)) for _ in range(200)]
    actual = detect_spans(spark, [f"😀 {key}." for key in keys], "entropy")
    assert sum(spans == [(characters.name, 2, 34)] for spans in actual) >= 194


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_entropy_uses_whole_run_when_shorter_than_window(spark, characters):
    rng = random.Random(4)
    runs = [
        "".join(rng.choices(characters.alphabet, k=n))
        for n in range(1, characters.window)
    ]
    distributions = [[n / len(run) for n in Counter(run).values()] for run in runs]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    docs_df = documents(spark, enumerate(runs))
    actual = collect_sorted_tuples(
        docs_df.select(
            "doc_id", max_window_entropy(F.col("text"), characters).alias("peak")
        )
    )
    assert [peak for _, peak in actual] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
    ids=["upper-case hex", "base32", "alphanumeric"],
)
def test_masks_nearly_all_keys_of_16_to_31_characters(spark, alphabet):
    rng, lengths = random.Random(5), range(16, 32)
    # The keys are fake test data.
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for _ in range(200)
    ]
    rows = collect_records(
        mask_secrets(documents(spark, enumerate(f"use {key}." for key in keys)))
    )
    masked_counts = Counter(
        len(keys[row["doc_id"]]) for row in rows if row["text"] == "use <SECRET>."
    )
    assert min(masked_counts[length] for length in lengths) >= 184
    assert masked_counts.total() >= 0.97 * len(keys)


def test_ignores_short_low_entropy_runs_and_words(spark):
    texts = [
        "A1" * 8,
        "FFFF0000FFFF0000AAAA",
        "internationalization",
        "getElementsByName",
    ]
    assert not any(detect_spans(spark, [*texts, RANDOM_KEY[:15]], "entropy"))


def test_detects_key_at_end_of_long_low_entropy_run(spark):
    text = "a1" * 20_000 + RANDOM_KEY
    assert detect_spans(spark, [text, text[:-20]], "entropy") == [
        [("base64", 0, len(text))],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    benign_texts = [
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/local/share/fonts/dejavu-2024",
        "THE_QUICK_BROWN_FOX_JUMPS",
        "3f2a9c1e-7b4d-4e60-a85f-c0d19b2e6734",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        f"Commit {RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}==",
    ]
    assert not any(detect_spans(spark, benign_texts, "entropy"))
    assert all(detect_spans(spark, benign_texts, "entropy", allowed=AllowList((), ())))
    assert detect_spans(spark, ["commit 0123456789abcdef"], "pattern") == [
        [("hex", 7, 23)]
    ]


def test_pattern_match_is_not_also_reported_as_entropy_match(spark):
    assert detect_spans(spark, ["3f2a9c1e7b4d4e60a85fc0d19b2e6734"], "entropy") == [[]]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    many_secrets = "é 00000000deadbeef " * 5000
    texts = [
        f"😀 token = '00000000deadbeef-x' and {RANDOM_KEY}",
        many_secrets,
        many_secrets,
        *EDGE_CASE_TEXTS,
    ]
    masked_texts = [
        "😀 <SECRET>' and <SECRET>",
        *["é <SECRET> " * 5000] * 2,
        *EDGE_CASE_TEXTS,
    ]
    result_df = mask_secrets(documents(spark, enumerate(texts)))
    expected = enumerate(masked_texts)
    assert collect_sorted_tuples(result_df.drop("n_chars")) == collect_sorted_tuples(
        documents(spark, expected).drop("n_chars")
    )


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, sample_dir):
    texts = stored(sample_dir, "documents", "text")
    with capture_plans() as plans:
        rows = collect_records(queries.secret_spans(spark, sample_dir))
    assert not plans.mention("Python", "Pandas", "Arrow", "Exchange")
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_secret_spans(texts[row["doc_id"]])
        pattern_spans = [
            entry
            for entry in row["spans"].split(",")
            if not entry.startswith("entropy")
        ]
        assert ",".join(pattern_spans) == brute_force.format_spans(spans)
        assert row["base_sha256"] == brute_force.sha256(brute_force.format_spans(spans))
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
