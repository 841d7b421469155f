"""Tokenize documents into chunks of token ids that each fit in one sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storytide.llm.tasks import slice_text_batches
from storytide.llm.texts import (
    Words,
    lengths_to_bounds,
    flatten_to_bytes,
    expand_run_indices,
)
from storytide.session import ship_package

TOKEN_ID_DTYPE = np.dtype("<u4")

# Entry count and word size limits for each Python worker's token id cache (about 50 MB).
REMEMBERED_WORDS = 280_000
MAX_CACHED_WORD_BYTES = 32

# Latin and Cyrillic letters and trailing punctuation. None combines with an adjacent character.
_LETTERS = "".join(
    char
    for char in map(chr, [*range(0x250), *range(0x400, 0x460)])
    if char.lower().isalpha()
)
_PUNCTUATION = '!"#$%&)*,.:;?]'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

_PROBE_TEXT = (
    f" It's  one\ttest,\n\nOf 12 (odd) ́ ' s .\r\n x\x0b\x0cy {_LETTERS}{_PUNCTUATION} "
)


class TextEncoder:
    """A tokenizer wrapper with two fast paths, enabled if they give the same ids on a probe text.

    This holds for tokenizers that discard whitespace. First, each distinct word is encoded only
    once. Second, plain words (letters with optional trailing punctuation) are normalised with a
    per-character lookup table and passed directly to the tokenizer's model. Other tokenizers fall
    back to encoding the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(char): self._spell(char) for char in _LETTERS + _PUNCTUATION
        }
        self._known: dict[bytes, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_wordlike_added_token = any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        probe = _PROBE_TEXT.encode()
        probe_matches = self._text_ids(probe) == b"".join(
            map(self._word_ids, probe.split())
        )
        self.by_word = probe_matches and not has_wordlike_added_token

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's bounds."""
        if self.by_word:
            words = Words.of(texts)
            dict_encoded = words.values.cast(pa.large_binary()).dictionary_encode()
            unique_words = dict_encoded.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            ids_per_word = pa.array(self._recall(unique_words), pa.large_binary())
            data, word_bounds = flatten_to_bytes(
                ids_per_word.take(dict_encoded.indices)
            )
            bounds = word_bounds[words.bounds]
        else:
            raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            data, bounds = flatten_to_bytes(
                pa.array(map(self._text_ids, raw_texts), pa.large_binary())
            )
        return data.view(TOKEN_ID_DTYPE), bounds // TOKEN_ID_DTYPE.itemsize

    def _text_ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _spell(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = char if normalizer is None else normalizer.normalize_str(char)
        if pre_tokenizer is None:
            return normalized
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))

    def _word_ids(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if match is None:
            return self._text_ids(word)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        if match[2]:
            tokens += self._model.tokenize(match[2].translate(self._spelling))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _recall(self, words: list[bytes]) -> list[bytes]:
        # Frequent words are cached early, so evict the newest entries first (LIFO).
        while len(self._known) > REMEMBERED_WORDS:
            self._known.popitem()
        ids_per_word = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(ids_per_word) if ids is None]:
            word = words[index]
            ids_per_word[index] = ids = self._word_ids(word)
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._known[word] = ids
        return ids_per_word


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split into chunks of up to `max_length`.

    Returns one row per chunk with `doc_id`, `start` (its token offset in the document), `length`,
    `doc_tokens`, and `ids` as little-endian unsigned 32-bit integers. `tokenizer_path` points to a
    JSON file in the `tokenizers` library format, which only needs to be readable on the driver.

    A null or empty text gives one chunk containing only `eos_token_id`. Duplicate rows are each
    encoded, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, bounds = _get_encoder(definition.value).encode(batch["text"])
            token_counts = np.diff(bounds) + 1
            doc_indices, chunk_indices = expand_run_indices(
                -(-token_counts // max_length)
            )
            starts = chunk_indices * max_length
            lengths = np.minimum(max_length, token_counts[doc_indices] - starts)
            offsets = lengths_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize
            ids_with_eos = np.insert(ids, bounds[1:], eos_token_id)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids_with_eos)]
            chunks = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": chunks.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ddl = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, ddl)
