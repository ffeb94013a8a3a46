"""Quantile binning of features, and aggregation of rows with identical bins into weighted cells.

MLlib's trees only split between bins, so the rows of a cell always reach the same leaf. Under squared loss, their
count and mean label give the same gains and leaf values as the original rows. Training makes its hundreds of
passes over these cells, whose count is bounded by the bin combinations regardless of the size of the history.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, var_pop

from sunloom.learning.examples import LABEL
from sunloom.operators.ranking import add_running_totals
from sunloom.storage.workspace import checkpoint

# Split points are quantiles of the training rows, so binning is independent of feature scale and range.
MAX_BINS = 256
WEIGHT_COLUMN = "n_rows"

# Number of equal-width rank buckets per feature from which bin edges are selected.
_RANK_STEPS = MAX_BINS**2

BinEdges = Sequence[Sequence[float]]


def quantile_edges(rows: DataFrame, features: Sequence[str]) -> BinEdges:
    """Compute each feature's interior bin edges from exact value counts. Empty input yields an empty list."""
    return quantile_edges_from_counts(count_values(rows, features))


def count_values(
    rows: DataFrame, features: Sequence[str], blocks: Sequence[str] = ()
) -> DataFrame:
    """Count each feature's values, grouped by the ``blocks`` columns (e.g. fold or week) that define training sets."""
    values = rows.select(
        *blocks,
        posexplode(array(*features).cast("array<double>")).alias("feature", "value"),
    )
    return values.groupBy(*blocks, "feature", "value").agg(count("*").alias("n"))


def quantile_edges_from_counts(value_counts: DataFrame) -> BinEdges:
    """Compute ``quantile_edges`` from selected blocks of ``count_values`` output, without rescanning the source."""
    counts = checkpoint(
        value_counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    )
    bucket_bounds = [
        expr(f"{rank} * {_RANK_STEPS} DIV total")
        for rank in ("(running - n)", "(running - 1)")
    ]
    rank_buckets = (
        add_running_totals(counts, ["feature"], "value", "n")
        .groupBy("feature", *bucket_bounds)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
        )
        .select("feature", "low", "high", "n")
    )
    return [
        _edges(group.sort_values("low"))
        for _, group in rank_buckets.toArrow().to_pandas().groupby("feature")
    ]


def _edges(rank_buckets: pd.DataFrame) -> list[float]:
    """Select edges from the midpoints between buckets. Quantiles tied on a frequent value shift to later buckets."""
    low, high, counts = (rank_buckets[name].to_numpy() for name in ("low", "high", "n"))
    midpoints = (high[:-1] / 2 + low[1:] / 2).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    edges = []
    for midpoint, target_n_edges in zip(
        midpoints,
        np.ceil((counts.cumsum() - counts / 2)[1:] * MAX_BINS / counts.sum()) - 1,
    ):
        if len(edges) < target_n_edges:
            edges.append(midpoint)
    return edges


def bin_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns added by ``with_bins``."""
    return [f"_bin_{feature}" for feature in features]


def with_bins(rows: DataFrame, features: Sequence[str], edges: BinEdges) -> DataFrame:
    """Add a bin index column per feature. A value on an edge goes to the lower bin, as in a tree split."""
    # Bucketizer uses left-closed intervals and requires at least two bins, even for a constant feature.
    lower_bounds = [
        {math.nextafter(edge, math.inf) for edge in feature_edges or [0.0]}
        for feature_edges in edges
    ]
    splits = [
        sorted({-math.inf, *feature_bounds, math.inf})
        for feature_bounds in lower_bounds
    ]
    bin_cols = bin_column_names(features)
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(features),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    return bucketizer.transform(rows)


def aggregate_label_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, mean label and sum of squared label deviations (``scatter``), grouped by ``keys``."""
    # Summing the label's high- and low-order parts separately is nearly exact, so row order doesn't affect tied splits.
    remainder = col(LABEL) % 2**-10
    n_rows = count("*")
    mean = (F.sum(col(LABEL) - remainder) + F.sum(remainder)) / n_rows
    sum_of_squares = var_pop(LABEL) * n_rows
    return rows.groupBy(*keys).agg(
        n_rows.alias(WEIGHT_COLUMN), mean.alias(LABEL), sum_of_squares.alias("scatter")
    )
