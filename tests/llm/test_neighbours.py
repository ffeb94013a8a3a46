"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from sunloom.llm import neighbours
from sunloom.llm.forest import Forest
from sunloom.llm.neighbours import SearchSettings, tune_search, nearest_neighbours
from sunloom.session import create_small_dataframe
from tests.llm.corpora import sample_rows, with_conflicting_columns
from tests.support import tuples

SCHEMA = "vec_id long, embedding array<float>"


def recall(rows: list[tuple], vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate every rank and score, then return recall@k. IDs are row indices into ``vectors``."""
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    n_found = 0
    for i, query_id in enumerate(query_ids):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        retrieved = [
            (-score, vec_id) for *_, vec_id, score in rows[i * k : (i + 1) * k]
        ]
        assert retrieved == sorted(
            {(-scores[vec_id], vec_id) for _, vec_id in retrieved if vec_id != query_id}
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        n_found += len({vec_id for _, vec_id in retrieved} & set(ground_truth))
    return n_found / len(rows)


def test_unprobed_queries_meet_target_recall_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 60)
    monkeypatch.setattr(neighbours, "MERGED_LISTS", 4)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3_000, 12)) * rng.uniform(0.2, 3, (3_000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[np.linalg.norm(vectors, axis=1).argmax()]
    vectors_df = create_small_dataframe(spark, list(enumerate(vectors)), SCHEMA)
    settings = SearchSettings(
        n_trees=4, leaf_rows=100, sample_rows=500, probe_queries=150
    )
    rows = tuples(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10, settings
        )
    )
    assert recall(rows, vectors, range(0, 3_000, 5), 10) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in rows if query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
        18,
        21,
        24,
        27,
        30,
    ]


def test_search_visits_each_leaf_once_starting_with_query_leaves():
    points = np.random.default_rng(1).normal(size=(512, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, 1.0, n_trees=3, depth=4, seed=0)
    leaf_ids = forest.leaves_of(points)
    visited = list(forest.search(points[0]))
    assert set(np.bincount(leaf_ids.ravel())) == {32}
    assert visited[:3] == list(leaf_ids[0]) and sorted(visited) == list(range(48))


def test_low_query_load_uses_fewer_trees_and_more_leaves_for_same_recall():
    points = np.random.default_rng(2).normal(size=(4_096, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, 1.0, n_trees=8, depth=7, seed=0)
    ground_truth = [
        (query, points[np.argsort(points @ query)[-6:-1]]) for query in points[:60]
    ]
    (low_load_forest, low_load_leaves), (high_load_forest, high_load_leaves) = plans = [
        tune_search(forest, ground_truth, 0.9, load) for load in (0.001, 100)
    ]
    assert (
        2 == low_load_forest.n_trees < high_load_forest.n_trees
        and high_load_leaves < low_load_leaves
    )
    for tuned_forest, n_leaves in plans:
        hits = [
            np.isin(
                tuned_forest.leaves_of(nearest),
                list(tuned_forest.search(query))[:n_leaves],
            )
            for query, nearest in ground_truth
        ]
        assert np.any(hits, axis=2).mean() >= 0.9
    assert tune_search(forest.first(1), ground_truth, 0.9, 1)[0].n_trees == 1


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2]),
        (4, [0, 1]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "leaf", "score", "place"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert tuples(result_df) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, 0)]
    for subset_df in (
        vectors_df.filter("vec_id = 1"),
        vectors_df.filter("vec_id >= 10"),
        vectors_df.limit(0),
    ):
        empty_df = nearest_neighbours(subset_df, subset_df, 20)
        assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    with pytest.raises(ValueError, match="k must be"):
        nearest_neighbours(vectors_df, vectors_df, 0)
