"""Tests for flattened text representations against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storytide.llm import tasks
from storytide.llm.texts import PAD, Chunks, Words, flatten_to_bytes
from tests.llm.brute_force import split_words

text_batches = st.lists(
    st.none() | st.text("ab é😀\t\n\x0b\x1c ", max_size=30), max_size=6
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_sliced_array(texts):
    """Return the texts as a slice of a larger Arrow array, mimicking a sliced batch."""
    return pa.array(["before it", *texts, "after it"], pa.string())[1:-1]


@deterministic_settings
@given(text_batches)
def test_word_counts_and_windows_match_reference(texts):
    words = Words.of(make_sliced_array(texts))
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    starts = words.window_starts(2)
    bigrams = [
        f"{a} {b}".encode()
        for doc_words in expected
        for a, b in zip(doc_words, doc_words[1:])
    ]
    assert list(words.phrases(starts, starts + 2)) == bigrams


@deterministic_settings
@given(text_batches)
def test_chunks_overlap_and_cover_every_byte(texts):
    chunks = Chunks.of(*flatten_to_bytes(make_sliced_array(texts)), size=8, overlap=3)
    for text, start, end in zip(texts, chunks.bounds, chunks.bounds[1:]):
        rows = chunks.symbols(slice(start, end))
        assert (rows[1:, :3] == rows[:-1, 5:]).all()
        joined = np.concatenate([rows[0], *rows[1:, 3:]])
        assert bytes(joined[joined != PAD].tolist()) == (text or "").encode()


def test_batch_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["x" * 4, None, "x" * 7, "x" * 50, "", "x"]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in tasks.slice_text_batches([batch, batch[:0]])
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]
