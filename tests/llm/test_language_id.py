"""Tests for language identification: mixed-language text, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pytest

from storytide.llm import queries
from storytide.llm.language_id import fit_language_profiles, identify_languages
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_clean_text,
    collect_records,
    stored,
    write_corpus,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_clean_text(rng, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    edge_cases = [
        (20, None, "no text"),
        (21, "unlabelled", None),
        (22, "", "no letters"),
        rows[0],
    ]
    return fit_language_profiles(documents(spark, rows + edge_cases))


def predict_languages(spark, profiles, texts):
    rows = collect_records(
        identify_languages(documents(spark, enumerate(texts)), profiles)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def test_fit_skips_languages_without_text(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_detects_languages_and_shares_in_mixed_text(spark, profiles):
    rng = random.Random(2)
    mixtures = [{"bb": 5}, {"aa": 300, "bb": 60}, {"aa": 100, "bb": 300, "cc": 100}]
    mixtures.append({"aa": 100_000, "cc": 200_000})
    doc_segments = [
        {lang: generate_clean_text(rng, count, lang) for lang, count in mix.items()}
        for mix in mixtures
    ]
    rows = predict_languages(
        spark, profiles, [" ".join(segments.values()) for segments in doc_segments]
    )
    for row, segments in zip(rows, doc_segments, strict=True):
        sizes = {lang: len(text.encode()) for lang, text in segments.items()}
        expected_shares = {
            lang: size / sum(sizes.values()) for lang, size in sizes.items()
        }
        actual_shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert actual_shares == pytest.approx(expected_shares, abs=0.02)
        assert list(actual_shares) == sorted(sizes, key=sizes.get, reverse=True)
        assert row["lang_pred"] == next(iter(actual_shares)) and 0 < row["score"] < 1


def test_penalty_controls_secondary_language_detection(spark, profiles):
    rng = random.Random(3)
    docs = documents(
        spark,
        [(1, f"{generate_clean_text(rng, 500)} {generate_clean_text(rng, 12, 'bb')}")],
    )
    for penalty, expected_count in ((1, 2), (100, 1)):
        assert (
            len(
                collect_records(identify_languages(docs, profiles, penalty))[0][
                    "languages"
                ]
            )
            == expected_count
        )


def test_text_without_letters_is_undetermined(spark, profiles):
    rows = predict_languages(
        spark, profiles, [None, "", " \n", "12 + 3 € 😀", "語", "k", "k"]
    )
    assert [tuple(row.values())[1:] for row in rows[:4]] == [("und", 0, [])] * 4
    assert all(
        row["lang_pred"] in SYLLABLES and 0 < row["score"] < 1 for row in rows[4:]
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (1, "same words", "yy")])
    predictions = identify_languages(docs, fit_language_profiles(docs))
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_profiles(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(20) if zlib.crc32(str(n).encode()) % 4 == 2]
    data_dir = write_corpus(tmp_path, [(n, "some words", "aa") for n in held_out_ids])
    predictions = queries.document_languages(spark, data_dir)
    assert collect_sorted_tuples(predictions, "doc_id", "held_out", "lang_pred") == [
        (n, True, "und") for n in held_out_ids
    ]


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = stored(sample_dir, "documents", "lang")
    rows = collect_records(queries.document_languages(spark, sample_dir))
    assert len(rows) == len(ground_truth)
    correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(correct) > 200 and np.mean(correct) >= 0.98
