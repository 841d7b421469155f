"""End-to-end tests for the pipeline stages, and empty-input tests for every query."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from storytide.llm import queries
from storytide.llm.packing import assemble_sequences
from storytide.llm.tokenization import TOKEN_ID_DTYPE
from storytide.session import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_noisy_text,
    generate_clean_text,
    collect_records,
    write_corpus,
)
from tests.support import capture_plans


def test_stage_outputs_propagate_downstream(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: (generate_clean_text if n % 4 else generate_noisy_text)(rng, 70)
        for n in range(80)
    }
    # The password is fake test data.
    texts |= {
        100: texts[1],
        101: f"{generate_clean_text(rng, 70)} password=correcthorsebattery",
    }
    texts |= {
        102: generate_clean_text(rng, 50_000),
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [(n, text, None, "rare" if n < 20 else None) for n, text in texts.items()]
    label_rows = [(n, int(n % 4 > 0 or n >= 100)) for n in texts]
    data_dir = write_corpus(tmp_path, [], label_rows)
    docs_df = documents(spark, [*rows, rows[2]])
    input_dtypes, results = docs_df.dtypes, []
    with capture_plans() as plans:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = materialize(stage(spark, docs_df, data_dir))
            results.append(collect_records(docs_df))
    assert not plans.mention("Cartesian", "NestedLoop")
    filtered, deduplicated, scrubbed, mixed = (
        Counter(r["doc_id"] for r in stage_rows) for stage_rows in results[:4]
    )

    assert [n for n in sorted(filtered) if n < 200] == [
        n for n in range(80) if n % 4
    ] + [100, 101, 102]
    assert filtered[2] == 2 and set(deduplicated.values()) == {1}
    assert {n for n in filtered if n not in deduplicated and n < 200} == {100}
    assert scrubbed == deduplicated
    for row in results[3]:
        expected = texts[row["doc_id"]].replace(
            "password=correcthorsebattery", "<SECRET>"
        )
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
        assert all(row[name] == f"own {name}" for name in CONFLICTING_COLUMNS)
    assert [row["text"][-8:] for row in results[2] if row["doc_id"] == 101] == [
        "<SECRET>"
    ]
    assert all(mixed[n] == 3 if n < 20 else mixed[n] <= 1 for n in deduplicated)
    assert Counter(row["doc_id"] for row in results[4] if row["start"] == 0) == mixed


def test_pack_stage_preserves_every_token(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "",
        *(generate_clean_text(rng, num_words) for num_words in (5, 70, 300, 5000)),
    ]
    docs_df = documents(spark, enumerate(texts))
    packed_df = materialize(corpus_pipeline.pack(spark, docs_df, str(tmp_path)))
    examples = collect_records(assemble_sequences(packed_df, pad_id=0))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
        for row in examples
    }
    restored = [[] for _ in texts]
    for row in sorted(collect_records(packed_df), key=lambda row: row["start"]):
        ids = sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        assert zlib.crc32(ids.tobytes()) == row["ids_crc32"]
        restored[row["doc_id"]] += ids.tolist()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoded = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    assert restored == [[*ids, queries.END_OF_DOCUMENT_ID] for ids in encoded]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, [None, 1, 1, 2]),
        (corpus_pipeline.deduplicate, [None, 1]),
        (corpus_pipeline.scrub_secrets, [None, 1, 1, 2]),
        (corpus_pipeline.mix, [None]),
        (corpus_pipeline.pack, [None, 1, 1, 2]),
    ],
)
def test_stage_handles_nulls_and_duplicates(spark, tmp_path, stage, ids):
    docs_df = documents(spark, [(None, "no id"), (1, None), (1, None), (2, "")])
    actual = collect_records(stage(spark, docs_df, write_corpus(tmp_path, [])))
    assert Counter(row["doc_id"] for row in actual) == Counter(ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.packed_sequences,
        queries.document_languages,
        queries.near_duplicates,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.nearest_neighbours,
        queries.source_mix,
        queries.secret_spans,
        queries.quality_rule_results,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert collect_records(query(spark, write_corpus(tmp_path, []))) == []
