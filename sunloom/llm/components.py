"""Distributed connected components for graphs that do not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, when

from sunloom.operators.skew import salted_join
from sunloom.storage.workspace import checkpoint, checkpoint_and_measure

EDGE_SCHEMA = "node long, parent long"
# Number of edges a task buffers in memory before contracting them.
HELD_LINKS = 500_000
# Broadcast threshold for hooks (about 32 MB as a hash table). Larger tables use a salted shuffle join.
MAX_BROADCAST_HOOKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges, return one row per node with its component's smallest node as parent.

    Component roots get no row. Each iteration hooks every node onto its smallest neighbour, applies path
    halving and relabels the remaining edges with the hooks (Liu and Tarjan, 2019). The edge count never
    grows, and a chain of n nodes takes about log n iterations. Adjacency lists are never materialized.
    """
    while True:
        edges = checkpoint(
            edges.select("node", "parent")
            .distinct()
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        endpoints = edges.unionByName(
            edges.select(col("parent").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("hook"), count("*").alias("degree")
        )
        hooks, metrics = checkpoint_and_measure(
            nodes.filter("hook IS NOT NULL"),
            n_hooks=count("*"),
            n_open=count_if(col("degree") > 1),
        )
        if not metrics["n_open"]:
            return edges
        edges = _relabel_edges(edges, hooks.select("node", "hook"), metrics["n_hooks"])


def _relabel_edges(edges: DataFrame, hooks: DataFrame, n_hooks: int) -> DataFrame:
    parent_hooks = hooks.toDF("parent", "parents_hook")
    if n_hooks <= MAX_BROADCAST_HOOKS:
        joined = edges.join(broadcast(hooks), "node").join(
            broadcast(parent_hooks), "parent", "left"
        )
    else:
        joined = salted_join(
            checkpoint(salted_join(edges, hooks, ["node"])),
            parent_hooks,
            ["parent"],
            "left",
        )
    return joined.select(
        when(col("hook") == col("parent"), col("node"))
        .otherwise(col("hook"))
        .alias("node"),
        coalesce("parents_hook", "parent").alias("parent"),
    )


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges, given as arrays of shape (2, n), into fewer edges with the same connectivity."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered >= HELD_LINKS:
            star_edges = _to_star_edges(np.hstack(buffer))
            buffer = [star_edges]
            n_buffered = star_edges.shape[1]
            if 2 * n_buffered >= HELD_LINKS:
                yield pa.record_batch(list(star_edges), ["node", "parent"])
                buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parents]
    return np.stack([nodes[is_non_root], nodes[parents[is_non_root]]])
