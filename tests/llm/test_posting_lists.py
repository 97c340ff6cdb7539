"""Tests for recall and exact scoring in the approximate nearest neighbour index."""

import math

import numpy as np
from pyspark.sql import functions as F

from meterline.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from meterline.llm.jobs import nearest_neighbours
from meterline.llm.posting_lists import PostingListIndex
from tests.helpers import assert_rows, collect_sorted_rows, table
from tests.llm.samples import (
    INVALID_VECTORS,
    is_finite,
    brute_force_top_k,
    read_sample_rows,
    create_vector_df,
)


def cosine(left, right):
    dot_product = math.fsum(a * b for a, b in zip(left, right, strict=False))
    return dot_product / (math.hypot(*left) * math.hypot(*right))


def recall(actual, expected):
    retrieved_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean(
        [(query_id, vec_id) in retrieved_pairs for query_id, _, vec_id, _ in expected]
    )


def generate_clustered_vectors(count, width=16):
    """Generate unit vectors in 30 clusters, skewed so that one cluster has about a third."""
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(30, size=count) * (np.arange(count) % 3 > 0)
    points = rng.normal(size=(30, width))[cluster_ids] + rng.normal(
        0, 0.4, (count, width)
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_job_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], cosine, 5
    )
    actual = collect_sorted_rows(nearest_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.96
    assert all(abs(s - cosine(vectors[q], vectors[v])) < 1e-12 for q, _, v, s in actual)


def test_calibrated_recall_generalizes_to_held_out_queries(spark):
    vectors = dict(enumerate(generate_clustered_vectors(3000).tolist()))
    df = create_vector_df(spark, vectors.values())
    index = PostingListIndex(df, list_rows=20, max_sample=1500)
    calibration = index.calibrate(df.filter("vec_id % 20 = 1"))
    actual = collect_sorted_rows(
        index.search(df.filter("vec_id % 20 = 0"), slack=calibration.slack)
    )
    assert calibration.recall >= 0.96 and calibration.slack < 2
    assert (
        recall(actual, brute_force_top_k(vectors, range(0, 3000, 20), cosine, 5)) >= 0.9
    )
    assert index.rows.filter(F.size("lists").between(1, 4)).count() == 3000


def test_unpruned_tiled_search_matches_brute_force_on_edge_case_vectors(spark):
    vectors = generate_clustered_vectors(90, width=5).tolist()
    vectors += [vectors[4]] * 50 + [
        [],
        [0.0] * 5,
        [2.0],
        [1e150, 3e150],
        *INVALID_VECTORS,
    ]
    df = create_vector_df(spark, vectors).withColumns(
        {"lists": F.lit(1), "vector": F.lit("x")}
    )
    result_df = PostingListIndex(df, list_rows=16).search(
        df, slack=math.inf, tile_rows=30
    )
    valid_vectors = {
        n: vector
        for n, vector in enumerate(vectors)
        if is_finite(vector) and any(vector)
    }
    assert_rows(result_df, brute_force_top_k(valid_vectors, valid_vectors, cosine, 5))


def test_small_index_returns_all_neighbours_without_duplicates(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0]),
    ]
    df = table(spark, "vec_id long, embedding array<double>", rows)
    result_df = PostingListIndex(df, list_rows=1).search(
        df.filter("vec_id = 1"), slack=0
    )
    assert_rows(result_df, [(1, 1, 3, 0.0), (1, 2, 2, -1.0)])


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_vector_df(spark, [])
    single_row_df = create_vector_df(spark, [[1.0]])
    assert PostingListIndex(empty_df).search(single_row_df).count() == 0
    index = PostingListIndex(single_row_df)
    assert index.search(empty_df).count() == index.search(single_row_df).count() == 0


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated():
    points = generate_clustered_vectors(6000)
    centroids = fit_balanced_centroids(points, 60, seed=0)
    primary_list_ids, _ = assign_posting_lists(
        points, centroids, replicas=1, slack=0.25
    )
    _, replica_counts = assign_posting_lists(points, centroids, replicas=4, slack=0.25)
    assert np.bincount(primary_list_ids).max() < 3 * 100
    assert replica_counts.min() == 1 < replica_counts.max() <= 4


def test_graph_selects_centroids_within_distance_ratio():
    centroids, queries = np.split(generate_clustered_vectors(1100), [1000])
    distances = 2 - 2 * queries @ centroids.T
    expected_mask = distances <= 1.5 * distances.min(axis=1, keepdims=True)
    selected_mask = np.zeros_like(expected_mask)
    selected_mask[CentroidGraph(centroids).select(queries, slack=0.5, beam=6)] = True
    assert selected_mask[expected_mask].mean() > 0.95
    assert selected_mask.sum(axis=1).min() >= 6 and selected_mask.mean() < 0.05
