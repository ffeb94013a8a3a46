"""Approximate nearest-neighbour search by inner product, using a forest of random-projection trees.

The forest is built on a bounded sample and broadcast. Each vector is assigned to one leaf per tree, and
each query is routed to the first leaves in its priority queue. Spark cogroups vectors and queries by
leaf, and the candidates are reranked by exact inner product.

The number of leaves to visit depends on the data, so it is tuned: a sample of probe queries is answered
by brute force, and every query then visits as many leaves as the probes needed to reach the target recall.
Each extra tree reduces leaf visits but shuffles every vector once more. The same ground truth is used to
choose the number of trees that shuffles the fewest rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.llm.forest import Forest
from sunloom.llm.frames import bounded_sample, broadcast_by_value
from sunloom.llm.words import expand_counts
from sunloom.session import create_small_dataframe
from sunloom.storage.workspace import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

# Leaves with more vectors or queries than this are split into tiles that are scored in parallel.
TILE_ROWS = 1536
# Merge fan-in: the number of top-k candidate lists merged at once for a query.
MERGED_LISTS = 512

_MIN_DEPTH = 3
_SAMPLES_PER_LEAF = 8
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# The cost is the negated score, so an ascending sort puts the nearest first and breaks ties by id.
_CANDIDATES_SCHEMA = "query_id long, nearest array<struct<cost: double, vec_id: long>>"

# A query vector and the matrix of its exact nearest neighbours.
GroundTruth = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Forest size and target recall for the search.

    Tree depth targets ``leaf_rows`` vectors per leaf, as far as ``sample_rows`` allows. Only that
    sample and the ``probe_queries`` used to measure recall are collected to the driver.
    The search uses all ``n_trees``, or a repeatedly halved subset of them, down to two.
    """

    n_trees: int = 8
    leaf_rows: int = 1024
    sample_rows: int = 32_768
    probe_queries: int = 256
    recall: float = 0.95
    seed: int = DEFAULT_SEED


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the vector with the query's id.

    Both inputs have columns (``vec_id``, ``embedding``). The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``. Ties are broken by the smaller id. A query returns
    fewer than ``k`` rows only if there are fewer than ``k`` candidates.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite
    value. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the lexicographically
    smallest vector. Other columns are ignored.
    """
    if k < 1 or not 0 < settings.recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    size_metrics = {"n": F.count("*"), "width": F.max(size("embedding"))}
    corpus, corpus_stats = checkpoint_and_measure(
        _limit_duplicate_vectors(_clean_vectors(vectors), k),
        radius=F.max(norm),
        **size_metrics,
    )
    queries, query_stats = checkpoint_and_measure(
        _clean_vectors(queries), **size_metrics
    )
    if not corpus_stats["n"] or not query_stats["n"]:
        return create_small_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)

    width = max(corpus_stats["width"], query_stats["width"])
    sample = bounded_sample(
        corpus, "vec_id", corpus_stats["n"], settings.sample_rows, settings.seed
    ).toArrow()
    n_leaves = min(
        corpus_stats["n"] / settings.leaf_rows, settings.sample_rows / _SAMPLES_PER_LEAF
    )
    depth = max(_MIN_DEPTH, math.ceil(math.log2(n_leaves)))
    forest = Forest.grow(
        _to_matrix(sample["embedding"], width),
        corpus_stats["radius"],
        settings.n_trees,
        depth,
        settings.seed,
    )

    probes = bounded_sample(
        queries, "vec_id", query_stats["n"], settings.probe_queries, settings.seed
    ).toArrow()
    ground_truth = _brute_force_neighbours(corpus, corpus_stats["n"], probes, width, k)
    forest, n_leaves = tune_search(
        forest, ground_truth, settings.recall, query_stats["n"] / corpus_stats["n"]
    )
    top_k = _VectorIndex(corpus, corpus_stats["n"], forest, width, k).search(
        queries, n_leaves
    )
    ranked = top_k.select("query_id", posexplode("nearest").alias("place", "found"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "0D - found.cost AS score"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Ties are broken by id, so no other can reach the top k.

    Spark applies the rank filter in each task before the shuffle, so a frequent vector does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _brute_force_neighbours(
    corpus: DataFrame, n_vectors: int, probes: pa.Table, width: int, k: int
) -> list[GroundTruth]:
    """Compute exact neighbours for the probe queries in a single brute-force pass over the vectors."""
    broadcast_probes = broadcast_by_value(corpus.sparkSession, probes)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_rerank(broadcast_probes.value, batch, width, k) for batch in batches)

    candidate_lists = corpus.mapInArrow(score_batches, _CANDIDATES_SCHEMA)
    exact_top_k = _merge_top_k(candidate_lists, k, n_vectors / TILE_ROWS, 1).select(
        "query_id", inline("nearest")
    )
    matches = (
        corpus.join(broadcast(exact_top_k), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    neighbours = _to_matrix(matches["embedding"], width)
    query_ids = matches["query_id"].to_numpy()
    probe_queries = zip(
        probes["vec_id"].to_numpy(), _to_matrix(probes["embedding"], width)
    )
    return [
        (query, neighbours[query_ids == query_id]) for query_id, query in probe_queries
    ]


def tune_search(
    forest: Forest,
    ground_truth: list[GroundTruth],
    recall: float,
    queries_per_vector: float,
) -> tuple[Forest, int]:
    """Choose the trees and the number of leaf visits that reach the target recall with the smallest shuffle."""
    tree_counts = (
        forest.n_trees >> shift
        for shift in range(max(1, forest.n_trees.bit_length() - 1))
    )
    leaf_visits = {
        n_trees: _leaves_for_recall(forest.first(n_trees), ground_truth, recall)
        for n_trees in tree_counts
    }
    # Each leaf visit shuffles two rows: the query and its resulting candidate list.
    n_trees = min(
        leaf_visits, key=lambda n: n + 2 * queries_per_vector * leaf_visits[n]
    )
    log.info(
        "%d trees and %d leaves reach a recall of %g on the probes",
        n_trees,
        leaf_visits[n_trees],
        recall,
    )
    return forest.first(n_trees), leaf_visits[n_trees]


def _leaves_for_recall(
    forest: Forest, ground_truth: list[GroundTruth], recall: float
) -> int:
    """Return the number of leaves each query must visit to reach the target recall on the ground truth."""
    visits_needed = []
    for query, neighbours in ground_truth:
        remaining = forest.leaves_of(neighbours)
        for n_visited, leaf in enumerate(forest.search(query), 1):
            in_leaf = (remaining == leaf).any(axis=1)
            visits_needed += [n_visited] * in_leaf.sum()
            if not len(remaining := remaining[~in_leaf]):
                break
    return int(np.quantile(visits_needed or [1], recall, method="higher"))


class _VectorIndex:
    """A searchable set of vectors, indexed by a random-projection forest."""

    def __init__(
        self, entries: DataFrame, n_entries: int, forest: Forest, width: int, k: int
    ):
        self.entries = entries
        self.n_entries = n_entries
        self.forest = forest
        self.width = width
        self.k = k
        self.spark = entries.sparkSession
        self._shared_forest = broadcast_by_value(self.spark, forest)

    def search(self, queries: DataFrame, n_leaves: int) -> DataFrame:
        """Return each query's top-k candidates from its first ``n_leaves`` leaves."""
        indexed_vectors = checkpoint(
            self.entries.withColumn("leaves", self._home_leaves())
        )
        leaf_sizes = self._count_per_leaf(indexed_vectors)
        routed_queries = checkpoint(
            queries.withColumn("leaves", self._leaves_to_visit(n_leaves, leaf_sizes))
        )
        row_blocks, query_blocks = (
            -(-counts // TILE_ROWS)
            for counts in (leaf_sizes, self._count_per_leaf(routed_queries))
        )
        active_leaves = np.flatnonzero(row_blocks * query_blocks)
        rows = list(
            zip(
                active_leaves.tolist(),
                row_blocks[active_leaves].tolist(),
                query_blocks[active_leaves].tolist(),
            )
        )
        # Safe to broadcast: one row per leaf, and the sample size bounds the number of leaves.
        block_counts = broadcast(
            create_small_dataframe(
                self.spark, rows, "leaf int, row_block long, query_block long"
            )
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            tiled = df.select(
                "vec_id", "embedding", explode("leaves").alias("leaf")
            ).join(block_counts, "leaf")
            tiled = tiled.withColumn(salt_col, pmod(xxhash64("vec_id"), salt_col))
            tiled = tiled.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )
            return tiled.groupBy("leaf", "row_block", "query_block")

        k, width = self.k, self.width

        def rerank_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return pa.table(_rerank(query_table, vector_table, width, k))

        cogrouped = group_by_tile(routed_queries, "query_block", "row_block").cogroup(
            group_by_tile(indexed_vectors, "row_block", "query_block")
        )
        candidate_lists = cogrouped.applyInArrow(rerank_tile, _CANDIDATES_SCHEMA)
        return _merge_top_k(
            candidate_lists, k, n_leaves * row_blocks.max(), self.forest.n_trees
        )

    def _home_leaves(self) -> Column:
        broadcast_forest = self._shared_forest
        width = self.width

        @arrow_udf("array<int>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                list(broadcast_forest.value.leaves_of(_to_matrix(embeddings, width))),
                pa.list_(pa.int32()),
            )

        return assign_leaves("embedding")

    def _leaves_to_visit(self, n_leaves: int, leaf_sizes: np.ndarray) -> Column:
        """Select each query's first ``n_leaves`` leaves, plus any needed to guarantee ``k`` other vectors."""
        broadcast_forest = self._shared_forest
        width = self.width
        min_candidates = min(self.k + 1, self.n_entries)

        def route_query(forest: Forest, query: np.ndarray) -> list[int]:
            leaves = []
            candidates_per_tree = [0] * forest.n_trees
            for leaf in forest.search(query):
                leaves.append(leaf)
                candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
                if (
                    len(leaves) >= n_leaves
                    and max(candidates_per_tree) >= min_candidates
                ):
                    break
            return leaves

        @arrow_udf("array<int>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                [
                    route_query(broadcast_forest.value, query)
                    for query in _to_matrix(embeddings, width)
                ],
                pa.list_(pa.int32()),
            )

        return route_queries("embedding")

    def _count_per_leaf(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros(self.forest.n_trees * self.forest.leaves_per_tree, np.int64)
        for leaf, count in (
            df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().collect()
        ):
            counts[leaf] = count
        return counts


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _rerank(
    query_table: pa.Table, vector_table: pa.Table | pa.RecordBatch, width: int, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` vectors in ``vector_table`` for each query.

    Matrix multiplication rounds differently depending on position, so it is only used to shortlist candidates,
    with a tolerance for that error. Scores are then summed in coordinate order, so a pair always gets the same score.
    """
    queries, vectors = (
        _to_matrix(table["embedding"], width) for table in (query_table, vector_table)
    )
    query_ids, vector_ids = (
        table["vec_id"].to_numpy() for table in (query_table, vector_table)
    )
    approx_scores = queries @ vectors.T
    thresholds = (
        np.partition(approx_scores, -k - 1)[:, -k - 1]
        if len(vector_ids) > k
        else np.full(len(queries), -np.inf)
    )
    tolerances = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max(initial=0)
    )
    rows, columns = np.divmod(
        np.flatnonzero(approx_scores >= (thresholds - tolerances)[:, None]),
        max(1, len(vector_ids)),
    )
    not_self_match = query_ids[rows] != vector_ids[columns]
    rows = rows[not_self_match]
    columns = columns[not_self_match]
    costs = np.zeros(not_self_match.sum())
    for query_coords, vector_coords in zip(queries.T.copy(), vectors.T.copy()):
        costs -= query_coords[rows] * vector_coords[columns]

    counts = np.bincount(rows, minlength=len(queries))
    top_k = np.lexsort((vector_ids[columns], costs, rows))[expand_counts(counts)[1] < k]
    nearest = pa.StructArray.from_arrays(
        [costs[top_k], vector_ids[columns[top_k]]], ["cost", "vec_id"]
    )
    offsets = np.concatenate(([0], np.cumsum(np.minimum(counts, k)))).astype(np.int32)
    return pa.record_batch(
        [query_ids, pa.ListArray.from_arrays(offsets, nearest)], ["query_id", "nearest"]
    )


def _merge_top_k(
    candidate_lists: DataFrame, k: int, n_lists: float, max_repeats: int
) -> DataFrame:
    """Tree-aggregate about ``n_lists`` top-k lists per query, where a candidate appears up to ``max_repeats`` times."""
    sorted_candidates = sort_array(flatten(collect_list("nearest")))
    top_k = F.slice(
        array_distinct(F.slice(sorted_candidates, 1, k * max_repeats)), 1, k
    ).alias("nearest")
    while (n_lists := math.ceil(n_lists / MERGED_LISTS)) > 1:
        candidate_lists = candidate_lists.groupBy(
            "query_id", pmod(xxhash64("nearest"), n_lists).alias("part")
        ).agg(top_k)
    return candidate_lists.groupBy("query_id").agg(top_k)
