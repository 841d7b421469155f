"""Substring deduplication: remove long passages that already occur in an earlier document.

Every document is split into non-overlapping blocks of half a window, so any of its windows contains
a whole block. The blocks form an index, which is probed with a rolling window of block length at
every word. Each hit is then extended left and right, one word at a time, to the full windows around
it, and the windows that occur in an earlier document are merged into maximal duplicate spans.

Hits are extended by fingerprint rather than pairwise, so the cost is linear, not quadratic, in the
number of documents that share a passage. The texts are shuffled once, into logical partitions of
bounded size (`part`). Only hashes are shuffled between those partitions and the index shards
(`shard`). They are packed into arrays and deduplicated within each partition first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from storytide.llm.texts import Words, lengths_to_bounds, sum_by_run
from storytide.operators.skew import salted_join, get_shuffle_partitions
from storytide.session import materialize, ship_package

# A shard receives 4 bytes per word of about 6 bytes, and needs less memory than a text partition.
PARTS_PER_SHARD = 2

_MAX_DOC_ID = np.iinfo(np.int64).max

_PROBES_SCHEMA = "shard int, part int, anchor array<int>, is_block array<boolean>"
_HITS_SCHEMA = "part int, shard int, anchor array<int>"
_WINDOWS_SCHEMA = (
    "shard int, part int, fingerprint array<bigint>, doc array<bigint>, start array<int>,"
    " settled array<boolean>"
)
_REPEATED_SCHEMA = "part int, shard int, start array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " repeats array<struct<start: bigint, end: bigint>>, text string, input_hash bigint"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, part_bytes: int = 6 * 2**20
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the maximal removed spans
    as `repeats` (zero-based word positions, end exclusive) and the remaining words, joined by
    spaces, as `text`. Windows are matched on the original input by 128-bit hash: 64 bits are
    compared and the rest select the shard.

    A null text has no words, and a text shorter than a window loses none. Duplicates within a
    document, or between rows with the same id, are kept. Null ids sort last. A long text is
    partitioned like any other, without being split. Every duplicate input row gets its own output
    row, and empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total_bytes, max_duplicate_bytes = _measure(texts)
    parts = max(
        get_shuffle_partitions(docs.sparkSession), -(-total_bytes // part_bytes)
    )
    hashed = texts.withColumn("input_hash", F.xxhash64("text"))
    if max_duplicate_bytes <= part_bytes:
        return _cut_in_parts(hashed, window_words, parts).drop("input_hash")
    # Duplicate rows would skew their partition, so process distinct rows and join the results back.
    join_key = F.struct("doc_id", "input_hash").alias("row")
    cleaned = _cut_in_parts(materialize(hashed.distinct()), window_words, parts).select(
        "*", join_key
    )
    return salted_join(materialize(hashed.select(join_key)), cleaned, ["row"]).drop(
        "row", "input_hash"
    )


def _measure(texts: DataFrame) -> tuple[int, int]:
    """Return the total bytes, and the maximum bytes per `doc_id` excluding its largest row."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    duplicate_bytes = (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats")
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("size"), duplicate_bytes
    )
    total_bytes, max_duplicate_bytes = sizes_by_id.agg(
        F.sum("size"), F.max("repeats")
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _cut_in_parts(texts: DataFrame, window_words: int, parts: int) -> DataFrame:
    spark = texts.sparkSession
    ship_package(spark)
    search = _RepeatedPassageSearch(
        window_words, max(get_shuffle_partitions(spark), parts // PARTS_PER_SHARD)
    )

    def group_by_partition() -> GroupedData:
        """Group a new DataFrame on each call. The plans are equal, so Spark reuses one shuffle."""
        partition_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
        return texts.withColumn("part", partition_id).groupBy("part")

    probes = group_by_partition().applyInArrow(
        lambda key, rows: search.probes(key, rows), _PROBES_SCHEMA
    )
    hits = probes.groupBy("shard").applyInArrow(_find_shared_anchors, _HITS_SCHEMA)
    with_hits = group_by_partition().cogroup(hits.groupBy("part"))
    windows = with_hits.applyInArrow(
        lambda key, rows, matches: search.extend(key, rows, matches), _WINDOWS_SCHEMA
    )
    duplicates = windows.groupBy("shard").applyInArrow(
        _find_repeated_windows, _REPEATED_SCHEMA
    )
    with_duplicates = group_by_partition().cogroup(duplicates.groupBy("part"))
    return with_duplicates.applyInArrow(
        lambda rows, matches: search.cut(rows, matches), _RESULT_SCHEMA
    )


def _pack_messages(
    to: str,
    destinations: np.ndarray,
    sender: Mapping[str, pa.Scalar],
    **columns: np.ndarray,
) -> pa.Table:
    """Pack values into arrays, with one row per destination (column `to`) tagged with `sender`."""
    order = np.argsort(destinations, kind="stable")
    unique_destinations, counts = np.unique(destinations, return_counts=True)
    key_columns = {to: unique_destinations.astype(np.int32)}
    key_columns |= {
        name: pa.repeat(value, len(unique_destinations))
        for name, value in sender.items()
    }
    bounds = lengths_to_bounds(counts)
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, data[order])
        for name, data in columns.items()
    }
    return pa.table(key_columns | list_columns)


def _unpack_messages(
    rows: pa.Table, sender_column: str, *columns: str
) -> list[np.ndarray]:
    """Flatten packed rows into the sender of each value, followed by one array per column."""
    senders = np.repeat(
        np.array(rows[sender_column]), pc.list_value_length(rows[columns[0]])
    )
    return [senders, *(np.array(pc.list_flatten(rows[name])) for name in columns)]


def _sort_and_tokenize(rows: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a partition and split it into words, so that word positions are stable across passes."""
    sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_rows, Words.of(sorted_rows["text"].combine_chunks())


def _occurs_in_earlier_doc(doc: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs with a smaller `doc`."""
    order = np.lexsort((doc, *key))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any([np.diff(column[order]) != 0 for column in key], axis=0)
    sorted_doc_ids = doc[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        sorted_doc_ids > sorted_doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    )
    return is_duplicate


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The three passes over a partition: build probes, extend hits and remove duplicate spans."""

    window_words: int
    shards: int

    @property
    def block_words(self) -> int:
        return (self.window_words + 1) // 2

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and anchor hash of each rolling window of block length.

        An anchor holds the shard id in its high bits and a hash in its low 32 bits. A false
        positive only costs an unnecessary extension, so a short hash is sufficient.
        """
        starts = words.window_starts(self.block_words)
        phrases = words.phrases(starts, starts + self.block_words)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(starts)
        )
        return starts, (hashes % np.uint64(self.shards << 32)).view(np.int64)

    def probes(self, key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        """Return the distinct hashes of the blocks and of all other windows, packed by shard."""
        _, words = _sort_and_tokenize(rows)
        starts, anchors = self._anchors(words)
        positions = starts - words.bounds[words.owners[starts]]
        block_indices = np.flatnonzero(positions % self.block_words == 0)
        block_hashes, first_indices = np.unique(
            anchors[block_indices], return_index=True
        )
        other_hashes, _ = np.unique(
            np.delete(anchors, block_indices[first_indices]), return_counts=True
        )
        hashes = np.concatenate([block_hashes, other_hashes])
        columns = {
            "anchor": hashes.astype(np.int32),
            "is_block": np.arange(len(hashes)) < len(block_hashes),
        }
        return _pack_messages("shard", hashes >> 32, {"part": key[0]}, **columns)

    def extend(self, key: tuple[pa.Scalar], rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Fingerprint every full window in which a hit could be the first whole block."""
        sorted_rows, words = _sort_and_tokenize(rows)
        shard, anchor = _unpack_messages(hits, "shard", "anchor")
        shared_anchors = pa.array(shard.astype(np.int64) << 32 | anchor.view(np.uint32))
        anchor_starts, anchors = self._anchors(words)
        hit_starts = anchor_starts[np.array(pc.is_in(anchors, shared_anchors))]
        hits_before = lengths_to_bounds(
            np.bincount(hit_starts, minlength=len(words.values))
        )
        start = words.window_starts(self.window_words)
        start = start[hits_before[start + self.block_words] > hits_before[start]]

        digests = map(
            xxhash.xxh3_128_digest, words.phrases(start, start + self.window_words)
        )
        fingerprint, shard_hash = (
            np.fromiter(digests, "S16", len(start)).view("<i8").reshape(-1, 2).T
        )
        doc = np.array(sorted_rows["doc_id"].fill_null(_MAX_DOC_ID))[
            words.owners[start]
        ]
        # Local duplicates need no global check. Route them by partition id to avoid hot shards.
        is_local_duplicate = _occurs_in_earlier_doc(doc, fingerprint, shard_hash)
        return _pack_messages(
            "shard",
            np.where(is_local_duplicate, key[0].as_py(), shard_hash) % self.shards,
            {"part": key[0]},
            fingerprint=np.where(is_local_duplicate, 0, fingerprint),
            doc=doc,
            start=start.astype(np.int32),
            settled=is_local_duplicate,
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove them from the texts."""
        sorted_rows, words = _sort_and_tokenize(rows)
        _, start = _unpack_messages(duplicates, "shard", "start")
        is_removed = words.covered(start, self.window_words)
        continues_span = np.zeros(len(is_removed) + 1, bool)
        continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
        continues_span[words.bounds] = False
        span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        span_ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
        doc_offsets = words.bounds[words.owners[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
        )
        remaining_bounds = lengths_to_bounds(~is_removed)[words.bounds]
        remaining_words = pa.ListArray.from_arrays(
            remaining_bounds, words.values.filter(~is_removed)
        )
        return pa.table(
            {
                "doc_id": sorted_rows["doc_id"],
                "n_words": words.counts,
                "n_removed": sum_by_run(is_removed, words.bounds),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, words.bounds), spans
                ),
                "text": pc.binary_join(
                    remaining_words, pa.scalar(" ", words.values.type)
                ),
                "input_hash": sorted_rows["input_hash"],
            }
        )


def _find_shared_anchors(key: tuple[pa.Scalar], probes: pa.Table) -> pa.Table:
    """Return each partition's anchors that match a block and occur more than once."""
    part, anchor, is_block = _unpack_messages(probes, "part", "anchor", "is_block")
    matched_indices = np.flatnonzero(pc.is_in(anchor, pa.array(anchor[is_block])))
    _, inverse, counts = np.unique(
        anchor[matched_indices], return_inverse=True, return_counts=True
    )
    shared_indices = matched_indices[counts[inverse] > 1]
    return _pack_messages(
        "part", part[shared_indices], {"shard": key[0]}, anchor=anchor[shared_indices]
    )


def _find_repeated_windows(key: tuple[pa.Scalar], windows: pa.Table) -> pa.Table:
    """Return each partition's windows that also occur in a document with a smaller id."""
    columns = _unpack_messages(
        windows, "part", "fingerprint", "doc", "start", "settled"
    )
    part, fingerprint, doc, start, is_duplicate = columns
    needs_check = ~is_duplicate
    is_duplicate[needs_check] = _occurs_in_earlier_doc(
        doc[needs_check], fingerprint[needs_check]
    )
    return _pack_messages(
        "part", part[is_duplicate], {"shard": key[0]}, start=start[is_duplicate]
    )
