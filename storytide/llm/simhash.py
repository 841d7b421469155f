"""Near-duplicate grouping by SimHash fingerprint, with no false negatives.

Fingerprints are matched using covering locality-sensitive hashing (Pagh, 2016): a family of bit
masks is built so that any two fingerprints within the Hamming distance limit collide under at least
one mask. Fingerprints are deduplicated first, and oversized buckets are split recursively on the
bits that their mask excludes. This bounds the number of fingerprints a task compares at once
without missing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storytide.functions.json_values import array_literal
from storytide.llm.tasks import map_texts, quote_columns
from storytide.llm.texts import Words, expand_run_indices
from storytide.operators.graphs import connected_components
from storytide.operators.relational import first_per_key, top_per_key, union_all
from storytide.operators.skew import salted_join, broadcast_or_salted_join
from storytide.session import materialize, materialize_with_metric, ship_package

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Up to this distance, repeated mask refinement leaves at most 7 bits excluded. A bucket then cannot
# exceed the limit, so splitting terminates after a few levels for any input.
MAX_HAMMING_DISTANCE = 3
BUCKET_LIMIT = 2**7

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and its 64-bit SimHash `fingerprint` as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text with fewer than `shingle_words` words forms a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_indices, offsets = expand_run_indices(shingle_counts)
        starts = words.bounds[text_indices] + offsets
        shingles = words.phrases(starts, starts + widths[text_indices])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = [
            np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}

    return map_texts(docs, compute_fingerprints, "fingerprint bigint", keep)


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that extend `base_mask`.

    For any `max_distance` bits outside `base_mask`, at least one mask excludes them all. The unset
    bits are labelled round-robin with the non-zero vectors of GF(2)^(max_distance + 1), and the
    mask for a vector v includes the bits whose label has an odd dot product with v. Any
    `max_distance` labels span a proper subspace, so some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    bit_values = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    unset_bits = [value for value in bit_values if not base_mask & value]
    labelled_bits = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(unset_bits)
    ]
    return [
        base_mask
        + sum(
            value for value, label in labelled_bits if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return near-duplicate edges (`source`, `target`) between distinct `fingerprint` values.

    Two fingerprints share a connected component if and only if they are linked by a path whose
    steps each have a Hamming distance of at most `max_distance`.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    ship_package(fingerprints.sparkSession)
    pending, masks, final_buckets = (
        fingerprints.select("fingerprint", F.lit(0).alias("mask")),
        [0],
        [],
    )
    bucket_keys = ["mask", "shown"]
    is_oversized = F.size("members") > BUCKET_LIMIT
    fanout = len(build_covering_masks(max_distance))
    while True:
        # Masks are identified by list index. Each mask's children are contiguous in the next list.
        masks = [
            child
            for mask in masks
            for child in build_covering_masks(max_distance, mask)
        ]
        child_ids = F.sequence(F.col("mask") * fanout, (F.col("mask") + 1) * fanout - 1)
        masked = F.col("fingerprint").bitwiseAND(
            array_literal(masks, "bigint")[F.col("mask")]
        )
        hashed = pending.withColumn("mask", F.explode(child_ids)).withColumn(
            "shown", masked
        )
        # One member over the limit is enough to detect an oversized bucket.
        capped = top_per_key(
            hashed, bucket_keys, ["fingerprint"], BUCKET_LIMIT + 1, dense=True
        )
        grouped = capped.groupBy(*bucket_keys).agg(
            F.collect_set("fingerprint").alias("members")
        )
        collisions = grouped.filter(F.size("members") > 1)
        buckets, num_oversized = materialize_with_metric(
            collisions, F.count_if(is_oversized)
        )
        final_buckets.append(buckets.filter(~is_oversized).select("members"))
        if num_oversized == 0:
            break
        pending = broadcast_or_salted_join(
            hashed,
            buckets.filter(is_oversized).select(*bucket_keys),
            num_oversized,
            bucket_keys,
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch["members"], max_distance) for batch in batches
        )

    return union_all(final_buckets).mapInArrow(
        build_edges, "source bigint, target bigint"
    )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, to the minimum of its component in these buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    values, nodes = np.unique(members, return_inverse=True)
    bucket_indices, offsets = expand_run_indices(sizes)
    num_following = sizes[bucket_indices] - offsets - 1
    roots = np.arange(len(values))
    for gap in range(1, sizes.max(initial=0)):
        left = np.flatnonzero(num_following >= gap)
        distances = np.bitwise_count(
            (members[left] ^ members[left + gap]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        roots = _union_sets(roots, nodes[matches], nodes[matches + gap])
    non_root = values != values[roots]
    return pa.record_batch(
        {"source": values[non_root], "target": values[roots[non_root]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find). `roots` maps nodes to their set's minimum."""
    while (roots[left] != roots[right]).any():
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are connected components, where two documents are linked if their fingerprints differ in
    at most `max_distance` bits. Null texts and texts without words are linked like any others.
    Duplicate rows are preserved, and `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words))
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    labels = connected_components(find_near_duplicate_edges(deduped, max_distance))
    labelled = deduped.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(
        labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    component_ids = nodes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    groups = salted_join(nodes.drop("doc_id"), component_ids, ["label"]).drop("label")
    doc_groups = salted_join(fingerprints, groups, ["fingerprint"])
    return doc_groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept, with ties broken by ascending text.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("component_id")
    nested = docs.select("doc_id", F.struct(*quote_columns(docs.columns)).alias("row"))
    canonical_docs = nested.join(
        canonical_ids, F.col("doc_id").eqNullSafe(F.col("component_id")), "left_semi"
    )
    # A null-safe join partitions by these two expressions, so reusing them avoids a second shuffle.
    partition_keys = [F.coalesce("doc_id", F.lit(0)), F.isnull("doc_id")]
    return first_per_key(canonical_docs, partition_keys, ["row.text"]).select("row.*")
