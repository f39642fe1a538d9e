"""A forest model and its preprocessing, evaluated on Arrow batches inside Spark tasks."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from marketvane.operators.scaling import FeatureScaler

# Maximum nodes per forest. This many take about 150 MB on every executor.
MAX_NODES = 5_000_000

# Approximate maximum number of nodes that a task holds at once while training trees.
MAX_NODES_PER_CHUNK = 400_000

# Trees are traversed in batches of about this many (tree, row) pairs, which fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 16_384


@dataclass(frozen=True, eq=False)
class Trees:
    """Binary decision trees stored as flat arrays indexed by node.

    A row goes to `children[node, 0]` if its value of `feature[node]` is at most `threshold[node]`
    and to `children[node, 1]` otherwise. Both children of a leaf point to the leaf itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    probability: np.ndarray

    @classmethod
    def joined(cls, groups: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all groups, preserving their order."""
        offsets = list(accumulate((len(trees.feature) for trees in groups), initial=0))
        return cls(
            roots=np.concatenate(
                [trees.roots + offset for trees, offset in zip(groups, offsets)]
            ),
            feature=np.concatenate([trees.feature for trees in groups]),
            threshold=np.concatenate([trees.threshold for trees in groups]),
            children=np.concatenate(
                [trees.children + offset for trees, offset in zip(groups, offsets)]
            ),
            probability=np.concatenate([trees.probability for trees in groups]),
        )

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes at each depth and their tree indices, breadth-first from the roots."""
        nodes = self.roots
        tree_ids = np.arange(len(self.roots))
        while len(nodes):
            yield nodes, tree_ids
            is_internal = self.children[nodes, 0] != nodes
            nodes = self.children[nodes[is_internal]].ravel()
            tree_ids = tree_ids[is_internal].repeat(2)

    def compacted(self) -> "Trees":
        """Return a copy without unreachable nodes, with each tree stored contiguously, root first."""
        nodes, tree_ids = map(np.concatenate, zip(*self.levels()))
        reachable = nodes[np.argsort(tree_ids, kind="stable")]
        new_index = np.zeros(len(self.feature), np.int32)
        new_index[reachable] = np.arange(len(reachable))
        return Trees(
            roots=new_index[self.roots],
            feature=self.feature[reachable],
            threshold=self.threshold[reachable],
            children=new_index[self.children[reachable]],
            probability=self.probability[reachable],
        )

    def walk(
        self, scaled: np.ndarray
    ) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
        """Traverse every tree for each data row of a matrix of shape (num_features, num_rows).

        Yields batches of trees, with the row and leaf index of each (tree, row) pair in the batch.
        """
        num_rows = scaled.shape[1]
        max_depth = sum(1 for _ in self.levels()) - 1
        feature_offset = self.feature.astype(np.intp) * num_rows
        children = self.children.astype(np.intp)
        trees_per_batch = max(1, TRAVERSAL_BATCH_SIZE // max(num_rows, 1))
        for start in range(0, len(self.roots), trees_per_batch):
            tree_ids = range(start, min(start + trees_per_batch, len(self.roots)))
            row_idx = np.tile(np.arange(num_rows), len(tree_ids))
            node = self.roots[start : tree_ids.stop].repeat(num_rows)
            for _ in range(max_depth):
                go_right = gather(
                    scaled, gather(feature_offset, node) + row_idx
                ) > gather(self.threshold, node)
                node = gather(children, 2 * node + go_right)
            yield tree_ids, row_idx, node

    def add_votes(self, scaled: np.ndarray, total: np.ndarray) -> None:
        """Add each row's leaf probability from every tree to `total`, in place."""
        for tree_ids, _, leaves in self.walk(scaled):
            # Add one tree at a time so that identical rows get identical sums regardless of batching.
            for votes in self.probability.take(leaves).reshape(
                len(tree_ids), len(total)
            ):
                total += votes


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble that scales its input features and averages the leaf probabilities."""

    scaling: FeatureScaler
    trees: Trees

    @property
    def names(self) -> tuple[str, ...]:
        """The feature names, in the order the forest expects."""
        return self.scaling.names

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for a matrix of shape (num_features, num_rows)."""
        total = np.zeros(features.shape[1])
        self.trees.add_votes(self.scaling.of_matrix(features), total)
        return total / len(self.trees.roots)

    def probability(self, features: Column | str) -> Column:
        """Return the probability of class 1 for an array column whose missing values are null or NaN."""

        @arrow_udf("double")
        def forest_probability(batch: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_feature_matrix(batch, len(self.names))))

        return forest_probability(features)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of class 1 to a DataFrame with a `features` array column."""
        return df.withColumn(output_col, self.probability("features"))


def count_node_chunks(num_nodes: int) -> int:
    """Return the number of chunks to split `num_nodes` into so that each fits in a task."""
    return math.ceil(num_nodes / MAX_NODES_PER_CHUNK)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values` at flat `indices`, which must be in range; bounds checking doubles the runtime."""
    return values.take(indices, mode="wrap")


def to_feature_matrix(arrays: pa.Array, num_features: int) -> np.ndarray:
    """Convert a batch of feature arrays to a (num_features, num_rows) matrix with NaN for null."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(-1, num_features).T)
