"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The design follows Chen et al. (2021). Centroids are fitted by balanced clustering on a sample. They
are the only part of the index held in memory and are searched through a graph. Each vector is
assigned to its nearest centroid's posting list, and boundary vectors are replicated to several. A
query probes only the lists whose centroids are within a distance ratio of its nearest centroid.
That ratio is calibrated against an exact search.

Posting lists and their queries are cogrouped into tiles of bounded size, so dense regions and
frequently probed lists do not cause straggler tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storytide.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from storytide.llm.ordering import bounded_sample
from storytide.llm.texts import lengths_to_bounds, expand_run_indices
from storytide.operators.relational import top_per_key
from storytide.session import materialize, materialize_with_metric, ship_package

TILE_ROWS = 1024

_POINT_BATCH_SIZE = 64
_HITS_SCHEMA = (
    StructType().add("query_id", "long").add("vec_id", "long").add("score", "double")
)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows, truncated or zero-padded to `dimensions`."""
    rows, columns = expand_run_indices(np.array(pc.list_value_length(vectors)))
    matrix = np.zeros((len(vectors), dimensions))
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = np.array(pc.list_flatten(vectors))[
        in_bounds
    ]
    return matrix


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors to a unit sphere with one extra axis, reducing inner product search to L2."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries to posting lists. `residents` counts the vectors nearest to each centroid."""

    graph: CentroidGraph
    dimensions: int
    residents: np.ndarray

    def lists_to_read(self, queries: pa.Array, ratio: float, k: int) -> np.ndarray:
        """Return a mask of lists to probe per query, or all lists if nearby ones are too small."""
        if math.isinf(ratio):
            return np.ones((len(queries), len(self.residents)), bool)
        points = np.pad(
            _l2_normalise(_to_matrix(queries, self.dimensions)), [(0, 0), (0, 1)]
        )
        probe_mask = self.graph.within_ratio(points, ratio)
        probe_mask[probe_mask @ self.residents <= k] = True
        return probe_mask


@dataclass(frozen=True)
class VectorIndex:
    """A `k`-nearest-neighbour index. `entries` has columns `vec_id`, `embedding` and `lists`."""

    router: QueryRouter
    entries: DataFrame
    k: int


@dataclass(frozen=True)
class Calibration:
    """A distance ratio and the recall it achieved on the calibration queries."""

    ratio: float
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(is_valid)


def build_index(
    vectors: DataFrame,
    k: int,
    max_lists: int = 4096,
    sample_rows: int = 65_536,
    boundary_ratio: float = 1.1,
    max_replicas: int = 4,
    seed: int = 0,
) -> VectorIndex:
    """Index the n vectors that pass `filter_valid_vectors` into about sqrt(n) posting lists.

    Fits at most `max_lists` centroids on at most `sample_rows` vectors. Rows are deduplicated.
    Ties are broken by the smaller id, so keeping only the `k + 1` smallest ids of identical vectors
    does not change the results. Shorter vectors are zero-padded.
    """
    ranked = top_per_key(
        filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1, dense=True
    )
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    stats = F.struct(F.count("*"), F.max(F.size("embedding")), F.max(norm))
    deduplicated = materialize(ranked.drop("rank").distinct())
    count, dimensions, max_norm = deduplicated.agg(stats).first()[0]
    dimensions, max_norm = dimensions or 1, max_norm or 1.0

    sample = bounded_sample(deduplicated, "vec_id", count, sample_rows).toArrow()[
        "embedding"
    ]
    points = _lift_to_unit_sphere(_to_matrix(sample, dimensions), max_norm)
    if len(points) == 0:
        points = np.zeros((1, dimensions + 1))
    num_lists = max(1, min(math.isqrt(count), max_lists, len(points)))
    graph = CentroidGraph.of(
        _l2_normalise(
            fit_balanced_centroids(points, num_lists, np.random.default_rng(seed))
        )
    )
    graph_bc = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_centroids(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lifted = _lift_to_unit_sphere(_to_matrix(embeddings, dimensions), max_norm)
        nearest, selected = graph_bc.value.assign(lifted, boundary_ratio, max_replicas)
        return selected.sum(axis=1), nearest[selected]

    entries = materialize(_assign_lists(deduplicated, assign_centroids))
    cluster_sizes = np.zeros(num_lists, np.int64)
    for list_id, size in entries.groupBy(F.col("lists")[0]).count().collect():
        cluster_sizes[list_id] = size
    return VectorIndex(QueryRouter(graph, dimensions, cluster_sizes), entries, k)


def _assign_lists(
    vectors: DataFrame, assign_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Add a `lists` column. `assign_fn` returns per-vector list counts and flattened list ids."""
    ship_package(vectors.sparkSession)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                chunk = batch.slice(start, _POINT_BATCH_SIZE)
                counts, list_ids = assign_fn(chunk["embedding"])
                lists = pa.ListArray.from_arrays(
                    lengths_to_bounds(counts), list_ids.astype(np.int32)
                )
                yield chunk.append_column("lists", lists)

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, lists array<int>"
    )


def search_index(index: VectorIndex, queries: DataFrame, ratio: float) -> DataFrame:
    """Find up to `k` approximate neighbours for each query that passes `filter_valid_vectors`.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the double-precision inner product.
    Ties are broken by the smaller id, and a query never matches its own id. Queries with the same
    id share one ranking. The result is empty if there are no queries or no entries.
    """
    router_bc = queries.sparkSession.sparkContext.broadcast(index.router)
    k, dimensions = index.k, index.router.dimensions

    def route_queries(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probe_mask = router_bc.value.lists_to_read(embeddings, ratio, k)
        return probe_mask.sum(axis=1), np.nonzero(probe_mask)[1]

    routed = materialize(
        _assign_lists(filter_valid_vectors(queries).distinct(), route_queries)
    )
    probes, postings = (
        df.select("vec_id", "embedding", F.explode("lists").alias("list"))
        for df in (routed, index.entries)
    )
    num_buckets = F.ceil(F.count("*") / TILE_ROWS)
    grid_rows = probes.groupBy("list").agg(num_buckets.alias("rows"))
    grid = F.broadcast(
        grid_rows.join(
            postings.groupBy("list").agg(num_buckets.alias("columns")), "list"
        )
    )

    def hash_to_bucket(count_col: str) -> Column:
        return F.pmod(F.hash("vec_id", "embedding"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def group_by_tile(df: DataFrame, row: Column, column: Column) -> GroupedData:
        tile_keys = ["list", row.alias("row"), column.alias("column")]
        tiled = df.join(grid, "list").select(*tile_keys, "vec_id", "embedding")
        return tiled.groupBy("list", "row", "column")

    query_tiles = group_by_tile(
        probes, hash_to_bucket("rows"), explode_buckets("columns")
    )
    tiles = query_tiles.cogroup(
        group_by_tile(postings, explode_buckets("rows"), hash_to_bucket("columns"))
    )
    hits = tiles.applyInArrow(
        lambda left, right: _find_top_k(left, right, k, dimensions), _HITS_SCHEMA
    )
    return _rank_hits(hits, k)


def _find_top_k(
    queries: pa.Table, entries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the `k` highest-scoring entries for each query."""
    results = [to_arrow_schema(_HITS_SCHEMA).empty_table()]
    ids = np.array(entries["vec_id"])
    vectors = _to_matrix(entries["embedding"], dimensions)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    for start in range(0, len(queries) if len(entries) else 0, _POINT_BATCH_SIZE):
        chunk = queries.slice(start, _POINT_BATCH_SIZE)
        query_ids = np.array(chunk["vec_id"])
        points = _to_matrix(chunk["embedding"], dimensions)
        eligible = query_ids[:, None] != ids
        approx_scores = np.where(eligible, points @ vectors.T, -np.inf)
        # Matmul rounding depends on position, so rescore candidates near the top k pairwise.
        kth_index = max(len(ids) - k, 0)
        tolerance = 1e-12 * max_norm * np.linalg.norm(points, axis=1)
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
        )
        rows, columns = np.nonzero(eligible & (approx_scores >= threshold[:, None]))
        scores = (points[rows] * vectors[columns]).sum(axis=1)
        top_k = np.lexsort((ids[columns], -scores, rows))[
            expand_run_indices(np.bincount(rows))[1] < k
        ]
        results.append(
            pa.table([query_ids[rows], ids[columns], scores], _HITS_SCHEMA.names).take(
                top_k
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` hits per query by dense rank, then deduplicate replicated entries."""
    top_hits = top_per_key(
        hits, ["query_id"], [F.desc("score"), "vec_id"], k, dense=True
    )
    return top_hits.select("query_id", "rank", "vec_id", "score").distinct()


def find_exact_neighbours(index: VectorIndex, queries: pa.Table) -> DataFrame:
    """Compute ground truth for `search_index` on a small query set with one brute-force scan."""
    k, dimensions = index.k, index.router.dimensions

    def scan_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                chunk = pa.table(batch.slice(start, TILE_ROWS))
                yield from _find_top_k(queries, chunk, k, dimensions).to_batches()

    return _rank_hits(
        index.entries.drop("lists").mapInArrow(scan_entries, _HITS_SCHEMA), k
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float = 0.95,
    sample_rows: int = 256,
) -> Calibration:
    """Find the smallest distance ratio that reaches `target_recall` on a sample of the queries."""
    valid_queries = filter_valid_vectors(queries).dropDuplicates(["vec_id"])
    valid_queries, count = materialize_with_metric(valid_queries, F.count("*"))
    sample = (
        bounded_sample(valid_queries, "vec_id", count, sample_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    exact_hits = F.broadcast(
        find_exact_neighbours(index, sample).select("query_id", "vec_id")
    )
    ground_truth = index.entries.drop("embedding").join(exact_hits, "vec_id")
    ground_truth = ground_truth.dropDuplicates(["query_id", "vec_id"]).toArrow()
    if len(ground_truth) == 0:
        return Calibration(math.inf, 1.0)
    replica_counts = np.array(pc.list_value_length(ground_truth["lists"]))
    query_indices = np.repeat(
        np.searchsorted(sample["vec_id"], ground_truth["query_id"]), replica_counts
    )
    list_ids = np.array(pc.list_flatten(ground_truth["lists"]))

    def evaluate_ratio(ratio: float) -> Calibration:
        probed = index.router.lists_to_read(sample["embedding"], ratio, index.k)[
            query_indices, list_ids
        ]
        return Calibration(
            ratio,
            float(
                np.maximum.reduceat(
                    probed, lengths_to_bounds(replica_counts)[:-1]
                ).mean()
            ),
        )

    # Binary search on x, where the ratio is 1 + 2^x.
    best = Calibration(math.inf, 1.0)
    low = -40.0
    high = 24.0
    while high - low > 0.02:
        mid = (low + high) / 2
        candidate = evaluate_ratio(1 + 2**mid)
        if candidate.recall >= target_recall:
            best, high = candidate, mid
        else:
            low = mid
    return best
