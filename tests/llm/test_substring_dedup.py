"""Tests for anchor-based substring deduplication against a brute-force index of all windows."""

import random

import duckdb
import pytest

from storytide.llm import queries, substring_dedup
from storytide.llm.substring_dedup import remove_repeated_passages
from storytide.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_clean_text,
    collect_records,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    override_spark_conf,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def make_numbered_words(prefix, count):
    return [f"{prefix}{n}" for n in range(count)]


@pytest.mark.parametrize("window", [1, 2, 7, 8])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = (" \t".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(60))
    rows = [(rng.randrange(-20, 30), text) for text in texts]
    result_df = remove_repeated_passages(documents(spark, rows), window, part_bytes=500)
    assert collect_sorted_tuples(
        result_df, *RESULT_COLUMNS
    ) == remove_duplicate_substrings(rows, window)


def test_detects_window_length_passages_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    rows = []
    for shift in range(26):
        passage = make_numbered_words(f"p{shift}-", 50)
        prefix = make_numbered_words(f"l{shift}-", shift)
        variants = (prefix + passage, ["x", *passage], passage[1:])
        rows += [(100 * n + shift, words) for n, words in enumerate(variants)]
    docs_df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    removed_counts = collect_sorted_tuples(
        remove_repeated_passages(docs_df, part_bytes=2000), "doc_id", "n_removed"
    )
    assert removed_counts == sorted(
        (doc_id, 50 * (doc_id // 100 == 1)) for doc_id, _ in rows
    )


def test_duplicate_spans_are_maximal_and_stop_at_document_boundaries(spark):
    first = make_numbered_words("a", 70)
    second = make_numbered_words("b", 50)
    texts = [first, second, ["x", *first, *second, "y", *second], first]
    docs_df = documents(spark, enumerate(" ".join(words) for words in texts))
    repeats_by_doc = {
        row["doc_id"]: row["repeats"]
        for row in collect_records(remove_repeated_passages(docs_df))
    }
    spans = [
        [(span["start"], span["end"]) for span in repeats_by_doc[doc_id]]
        for doc_id in range(4)
    ]
    assert spans == [[], [], [(1, 121), (122, 172)], [(0, 70)]]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    long_text = generate_clean_text(rng, 100_000)
    shared_text = generate_clean_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {long_text}",
        long_text[-900:],
        *(f"{n} {shared_text}" for n in range(200)),
    ]
    rows = [*enumerate(texts), (8, texts[8])]
    result_df = remove_repeated_passages(documents(spark, [*rows, (None, shared_text)]))
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (None, 60, 60, ""),
        *remove_duplicate_substrings(rows, 50),
    ]


def test_duplicate_rows_that_would_skew_a_partition_are_searched_once(
    spark, monkeypatch
):
    input_counts = []
    original_cut_in_parts = substring_dedup._cut_in_parts

    def spy_cut_in_parts(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_cut_in_parts(texts_df, *args)

    monkeypatch.setattr(substring_dedup, "_cut_in_parts", spy_cut_in_parts)
    shared_text = generate_clean_text(random.Random(2), 60)
    rows = [(1, shared_text), (2, None), (2, ""), *[(2, f"own {shared_text}")] * 300]
    docs_df = documents(spark, [*rows, *[(None, shared_text)] * 9])
    with override_spark_conf(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        actual = collect_sorted_tuples(
            remove_repeated_passages(docs_df, part_bytes=5000), *RESULT_COLUMNS
        )
    assert actual == [(None, 60, 60, "")] * 9 + remove_duplicate_substrings(rows, 50)
    assert input_counts == [5]


def test_matches_sql_on_sample_data_and_shuffles_texts_once(spark, small_sample_dir):
    result_df = queries.repeated_passages(spark, small_sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(result_df.toArrow(), expected)
    assert physical_plan(result_df).count("ReusedExchange (") == 2
