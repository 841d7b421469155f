"""Batches of texts as flat arrays of bytes or words, for vectorised processing within a task.

Throughout, `bounds` is an offsets array: text `i` spans the items `bounds[i]:bounds[i + 1]`. Null
texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Padding symbol, outside the range of byte values. Fills a chunk past the end of its text.
PAD = 256

_PHRASE_BATCH_SIZE = 2**16


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_bounds(lengths)[run_indices],
    )


def sum_by_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each run, or 0 for an empty run."""
    return np.diff(lengths_to_bounds(values)[bounds])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their bounds."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for each of `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


@dataclass(frozen=True)
class Chunks:
    """Overlapping chunks of `size` bytes that fully cover each text, with at least one per text."""

    data: np.ndarray
    size: int
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, bounds: np.ndarray, size: int, overlap: int
    ) -> Chunks:
        """Split the output of `flatten_to_bytes` into chunks."""
        stride = size - overlap
        chunk_counts = np.maximum(1, -((overlap - np.diff(bounds)) // stride))
        text_indices, chunk_indices = expand_run_indices(chunk_counts)
        starts = bounds[text_indices] + stride * chunk_indices
        lengths = np.minimum(size, bounds[text_indices + 1] - starts)
        return cls(
            np.pad(data, (0, size)),
            size,
            lengths_to_bounds(chunk_counts),
            starts,
            lengths,
        )

    def symbols(self, selection: slice | np.ndarray) -> np.ndarray:
        """Return the selected chunks, one per row, right-padded with `PAD`."""
        rows = np.lib.stride_tricks.sliding_window_view(self.data, self.size)[
            self.starts[selection]
        ]
        return np.where(
            np.arange(self.size) < self.lengths[selection, None], rows, np.int16(PAD)
        )

    def groups(self, batch_size: int) -> Iterator[np.ndarray]:
        """Yield all padded chunks in order, in batches of up to `batch_size`."""
        for offset in range(0, len(self.starts), batch_size):
            yield self.symbols(slice(offset, offset + batch_size))


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array. A word is a match of `WORD_PATTERN`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_nonempty),
            lengths_to_bounds(is_nonempty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self.values)) + width <= self.bounds[self.owners + 1]
        )

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows that begin at `starts`."""
        size = len(self.values) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + width, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each `[start, end)` range, joined by single spaces."""
        space, empty = (pa.scalar(text, self.values.type) for text in (" ", ""))
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(self.values, empty, space)
        )
        buffer = data.tobytes()
        for batch_start in range(0, len(starts), _PHRASE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PHRASE_BATCH_SIZE)
            spans = map(
                slice,
                offsets[starts[batch]].tolist(),
                (offsets[ends[batch]] - 1).tolist(),
            )
            yield from map(buffer.__getitem__, spans)
