"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from flightlake.llm.kmeans_tree import KMeansTree
from flightlake.llm.neighbours import (
    build_index,
    calibrate_probes,
    assign_search_blocks,
    nearest_neighbours,
)
from flightlake.llm.queries import nearest_embeddings
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    ids = np.array(list(unit_vectors))
    matrix = np.array(list(unit_vectors.values()))
    for query_id in query_ids:
        scores = (matrix * unit_vectors[query_id]).sum(axis=1)
        top_indices = [
            i for i in np.lexsort([ids, -scores])[: k + 1] if ids[i] != query_id
        ][:k]
        for rank, i in enumerate(top_indices, start=1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def recall(actual, ground_truth):
    true_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(true_pairs & {(row[0], row[2]) for row in actual}) / len(true_pairs)


def test_recall_and_scores_on_realistic_embeddings(spark, medium_dir):
    rows = read_rows(medium_dir, "embeddings", "vec_id", "embedding")
    query_ids = sorted(vec_id for vec_id, _ in rows if vec_id % 50 == 0)
    actual = collect_sorted_rows(nearest_embeddings(spark, medium_dir))
    assert [row[:2] for row in actual] == list(product(query_ids, range(1, 6)))
    assert recall(actual, brute_force_knn(rows, query_ids, 5)) >= 0.9
    cosine_by_pair = {
        (row[0], row[2]): row[3] for row in brute_force_knn(rows, query_ids, len(rows))
    }
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(cosine_by_pair[query_id, neighbour_id], abs=1e-14)


def test_clustered_vectors_need_few_probes_and_calibration_generalizes(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12))
    points = centroids[rng.integers(0, 40, 4000)] + rng.normal(0, 0.4, (4000, 12))
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(
        vectors_df, sample_size=2000, branching=6, leaf_size=16, shard_rows=500
    )
    assert index.sizes.sum() == len(rows)
    sample_df = index.rows.filter("vec_id < 100")
    assert (
        calibrate_probes(index, sample_df, 5, 0.95) < np.count_nonzero(index.sizes) / 5
    )
    actual = nearest_neighbours(index, vectors_df.filter("vec_id % 3 = 0"), 5).collect()
    assert recall(actual, brute_force_knn(rows, range(0, 4000, 3), 5)) >= 0.9


def test_duplicate_vectors_span_shards_and_ties_break_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(600, 7))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(vectors_df, shard_rows=50)
    assert max(size for _, size in index.rows.groupBy("shard").count().collect()) < 100
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter("vec_id < 20"), 5, recall=1.0
    )
    assert_same_rows(neighbours_df.collect(), brute_force_knn(rows, range(20), 5))


def test_shard_is_replicated_once_per_query_block(spark):
    rows = [(vec_id, np.eye(4)[vec_id % 4].tolist()) for vec_id in range(400)]
    index = build_index(
        spark.createDataFrame(rows, SCHEMA), leaf_size=1, shard_rows=100
    )
    queries_df = index.rows.filter("vec_id % 4 = 0 OR vec_id = 1")
    probes_df, shards_df = assign_search_blocks(
        index, queries_df, k=5, visits=1, block_queries=25
    )
    assert probes_df.count() == 101
    replicated_counts_df = (
        shards_df.selectExpr("vec_id % 4 AS axis").groupBy("axis").count()
    )
    assert collect_sorted_rows(replicated_counts_df) == [(0, 4 * 100), (1, 100)]


def test_float32_search_is_exact_across_multiple_query_blocks(spark):
    points = np.random.default_rng(3).normal(size=(2500, 3)).astype(np.float32)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, leaf_size=len(rows)), vectors_df, 3
    )
    assert_same_rows(
        neighbours_df.collect(), brute_force_knn(rows, range(len(rows)), 3)
    )


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [3e200, 4e200]),
        (2, [1e-200, 0.0]),
        (2, [1e-200, 0.0]),
        (3, [0.0, -2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS vector", "0 AS leaf", "0 AS score")
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -0.8), (2, 1, 1, 0.6), (2, 2, 3, 0.0)]
    expected += [(3, 1, 2, 0.0), (3, 2, 1, -0.8)]
    assert_same_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect(), expected
    )


def test_empty_table_has_no_neighbours(spark):
    vectors_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect() == []


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(2).normal(size=(300, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(points, tree.leaves_of(points), strict=True):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves
