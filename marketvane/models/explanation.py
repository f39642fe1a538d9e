"""Exact Shapley values of a forest's predictions, against a baseline with every feature at its center.

Only the paths on which the row and the baseline diverge matter. Suppose a leaf is reached when `a`
features take the row's values and `b` others take the baseline's. Each of the former is credited
(a - 1)! b! / (a + b)! of the leaf's probability, and each of the latter loses a! (b - 1)! / (a + b)!
(Lundberg et al., 2020). The cost therefore scales with tree size, not the number of feature subsets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marketvane.models.forest import Forest, Trees, to_feature_matrix

# Feature sets are stored as 64-bit bitmasks.
MAX_FEATURES = 64
PATH_BATCH_SIZE = 4096


def base_probability(forest: Forest) -> float:
    """Return the forest's prediction for the baseline row, with every feature at its center."""
    return float(forest.predict(forest.scaling.center[:, None])[0])


def shapley_values(forest: Forest, features: Column) -> Column:
    """Return an array column of each feature's Shapley value, followed by the predicted probability."""
    if len(forest.names) > MAX_FEATURES:
        raise ValueError(
            f"Only models of up to {MAX_FEATURES} features can be explained"
        )

    @arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        matrix = to_feature_matrix(batch, len(forest.names))
        scaled = forest.scaling.of_matrix(matrix).T.copy()
        chunk_size = max(1, PATH_BATCH_SIZE // len(forest.trees.roots))
        weights = _shapley_weights(len(forest.names))
        chunk_starts = range(0, len(batch), chunk_size)
        attributions = [
            _compute_attributions(forest.trees, scaled[i : i + chunk_size], weights)
            for i in chunk_starts
        ]
        rows = np.column_stack([np.vstack(attributions), forest.predict(matrix)])
        return pa.ListArray.from_arrays(
            range(0, rows.size + 1, rows.shape[1]), rows.ravel()
        )

    return explain(features)


def _shapley_weights(num_features: int) -> np.ndarray:
    """Return, at [a, b], the fraction of permutations with a feature last of `a` and before `b` others."""
    sizes = range(num_features + 1)
    return np.array(
        [[a and 1 / (a * math.comb(a + b, a)) for b in sizes] for a in sizes], float
    )


def _compute_attributions(
    trees: Trees, scaled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Traverse all paths level by level, then propagate leaf contributions back to the forks."""
    row_offset = np.tile(np.arange(len(scaled)) * scaled.shape[1], len(trees.roots))
    node = trees.roots.repeat(len(scaled))
    row_mask, base_mask = np.zeros((2, len(node)), np.uint64)
    forks = []
    while True:
        feature = trees.feature.take(node)
        threshold = trees.threshold.take(node)
        row_child = trees.children.take(
            2 * node + (scaled.take(row_offset + feature) > threshold)
        )
        if (row_child == node).all():
            break
        base_child = trees.children.take(2 * node + (threshold < 0))
        feature_bit = np.uint64(1) << feature.astype(np.uint64)
        fork_idx = np.flatnonzero(
            (row_child != base_child) & ((row_mask | base_mask) & feature_bit == 0)
        )
        forks.append(
            (
                fork_idx,
                slice(len(node), len(node) + len(fork_idx)),
                row_offset[fork_idx] + feature[fork_idx],
            )
        )
        node = np.append(
            np.where(base_mask & feature_bit, base_child, row_child),
            base_child[fork_idx],
        )
        row_offset = np.append(row_offset, row_offset[fork_idx])
        row_mask = np.append(row_mask, row_mask[fork_idx])
        base_mask = np.append(base_mask, base_mask[fork_idx] | feature_bit[fork_idx])
        row_mask[fork_idx] |= feature_bit[fork_idx]

    a = np.bitwise_count(row_mask)
    b = np.bitwise_count(base_mask)
    probability = trees.probability[node]
    pos_contrib = probability * weights[a, b]
    neg_contrib = probability * weights[b, a]
    attributions = np.zeros(scaled.size)
    for row_paths, base_paths, flat_idx in reversed(forks):
        attributions += np.bincount(
            flat_idx, pos_contrib[row_paths] - neg_contrib[base_paths], scaled.size
        )
        pos_contrib[row_paths] += pos_contrib[base_paths]
        neg_contrib[row_paths] += neg_contrib[base_paths]
    return attributions.reshape(scaled.shape) / len(trees.roots)
