"""Tests comparing the vector index with brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storytide.llm import neighbours, queries
from storytide.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from storytide.llm.neighbours import build_index, calibrate, search_index
from storytide.session import create_local_dataframe
from tests.llm.brute_force import find_nearest_neighbors
from tests.support import collect_sorted_tuples


def embeddings(spark, rows):
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    conflicting_cols = ("rank", "score", "lists", "list", "query_id", "row")
    return vectors_df.withColumns(dict.fromkeys(conflicting_cols, F.lit("own")))


def search(vectors_df, k):
    query_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, k)
    return collect_sorted_tuples(
        search_index(index, query_df, calibrate(index, query_df).ratio)
    )


def recall(results, vectors, k):
    """Assert that the results are correctly ranked and scored, then return recall@k."""
    ground_truth = find_nearest_neighbors(np.arange(len(vectors)), vectors, k)
    assert [row[:2] for row in results] == [
        (n, rank + 1) for n in ground_truth for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        vectors[query_id].astype(np.float64) @ vectors[vec_id]
        for query_id, _, vec_id, _ in results
    ]
    assert [row[3] for row in results] == pytest.approx(exact_scores, rel=1e-12)
    return np.mean(
        [vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in results]
    )


def test_graph_search_finds_nearest_centroid_visiting_few_nodes():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20_000, 4)) * [5, 3, 1, 1]
    graph = CentroidGraph.of(fit_balanced_centroids(points, 1000, rng))
    distances = graph.search(points[:300], 1.0)
    exact_distances = np.linalg.norm(points[:300, None] - graph.centroids, axis=2)
    assert np.mean(distances.argmin(axis=1) == exact_distances.argmin(axis=1)) >= 0.99
    assert np.isfinite(distances).mean() < 0.3
    assert np.allclose(
        distances[np.isfinite(distances)], exact_distances[np.isfinite(distances)]
    )
    assert graph.within_ratio(points[:5], 1e9).all()


def test_dense_region_gets_proportional_share_of_centroids():
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(50, 0.01, (900, 3)), rng.normal(0, 5, (300, 3))])
    assert (fit_balanced_centroids(points, 12, rng)[:, 0] > 49).sum() == 9


def test_replicates_only_boundary_points():
    graph = CentroidGraph.of(np.array([[-1.0, 0], [1, 0], [1.01, 0]]))
    candidates, selected = graph.assign(np.array([[-0.9, 0], [0.01, 0]]), 1.1, 3)
    assert [row[mask].tolist() for row, mask in zip(candidates, selected)] == [
        [0],
        [1, 0],
    ]


def test_high_recall_with_few_probes_on_unnormalized_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    vectors = (centres + rng.normal(0, 0.2, (3000, 16))) * rng.uniform(
        0.5, 1, (3000, 1)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, 10, sample_rows=1000)
    calibration = calibrate(index, query_df, sample_rows=75)
    assert (
        recall(
            collect_sorted_tuples(search_index(index, query_df, calibration.ratio)),
            vectors,
            10,
        )
        >= 0.9
    )
    assert index.entries.count() == 3000
    assert (
        index.router.lists_to_read(
            query_df.toArrow()["embedding"], calibration.ratio, 10
        ).mean()
        < 0.3
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [(n, [1.0, 2.0] if n % 3 else [-1.0, 0.5]) for n in range(300)]
    vectors = np.array([vector for _, vector in rows], np.float32)
    assert recall(search(embeddings(spark, rows * 2), 5), vectors, 5) == 1


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (1, [3.0]), (-20, [0.0, -1.0, 9.0]), (None, [1.0, 1.0])]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    expected = [(-20, 1, 1, 0.0), (-20, 2, 0, -2.0), (0, 1, 1, 3.0), (0, 2, -20, -2.0)]
    assert search(embeddings(spark, rows), 20) == expected


def test_single_vector_has_no_neighbours(spark):
    assert search(embeddings(spark, [(0, [1.0])]), 20) == []


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist(), np.float32)
    assert (
        recall(
            collect_sorted_tuples(queries.nearest_neighbours(spark, sample_dir)),
            vectors,
            20,
        )
        >= 0.9
    )
