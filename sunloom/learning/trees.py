"""Histogram-based regression trees in NumPy for small per-grid datasets."""

import math

import numpy as np


def fit_predict_trees(
    bin_indices: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Fit one least-squares regression tree per group and return each sample's leaf value.

    ``bin_indices`` has one column per feature, and ``group_ids`` are zero-based. Groups are
    independent; they are batched only to reduce NumPy's overhead on small arrays.
    """
    n_samples, n_features = bin_indices.shape
    n_trees = group_ids.max() + 1
    n_bins = bin_indices.max() + 1
    weighted_targets = weights * targets
    bin_offsets = bin_indices + np.arange(n_features) * n_bins
    node_ids = group_ids
    for level in range(max_depth):
        shape = (n_trees * 2**level, n_features, n_bins)
        flat_indices = (node_ids[:, None] * (n_features * n_bins) + bin_offsets).ravel()
        histograms = [
            np.bincount(
                flat_indices, values.repeat(n_features), math.prod(shape)
            ).reshape(shape)
            for values in (weights, weighted_targets)
        ]
        features, thresholds = _best_splits(*histograms)
        node_ids = 2 * node_ids + (
            bin_indices[np.arange(n_samples), features[node_ids]] > thresholds[node_ids]
        )
    return (
        np.bincount(node_ids, weighted_targets)
        / np.maximum(np.bincount(node_ids, weights), 1)
    )[node_ids]


def _best_splits(
    weight_hist: np.ndarray, target_hist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and threshold from histograms indexed by (node, feature, bin)."""
    n_nodes, _, n_bins = weight_hist.shape
    left_weights = weight_hist.cumsum(axis=2)
    left_sums = target_hist.cumsum(axis=2)
    total_weights = left_weights[:, :, -1:]
    total_sums = left_sums[:, :, -1:]
    denominator = left_weights * (total_weights - left_weights) * total_weights
    scaled_mean_diff = left_sums * total_weights - total_sums * left_weights
    gains = np.divide(
        scaled_mean_diff**2,
        denominator,
        out=np.zeros_like(denominator),
        where=denominator > 0,
    )

    node_ids = np.arange(n_nodes)
    features, last_left_bin = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), n_bins
    )
    cumulative_weights = left_weights[node_ids, features]
    first_right_bin = (
        cumulative_weights <= cumulative_weights[node_ids, last_left_bin, None]
    ).sum(axis=1)
    # Place the threshold midway across any empty bins. Nodes with no positive gain route all samples left.
    return features, np.where(
        gains[node_ids, features, last_left_bin] > 0,
        (last_left_bin + first_right_bin) / 2,
        np.inf,
    )
