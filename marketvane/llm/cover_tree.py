"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014).

Vectors are rows of 64-bit integers. Distances and bounds are floats with a margin for rounding
error; scores are exact.
"""

from dataclasses import dataclass

import numpy as np

BASE = 1.3
LEAF_SIZE = 48
MAX_CHILDREN = 32
ROUNDING_MARGIN = 1e-9
NO_SCORE = np.iinfo(np.int64).min


def lengths(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each point."""
    return np.sqrt(np.einsum("...i,...i", points, points))


def build_covering_net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal from point 0 until all points are within `radius`.

    Returns the centre indices and each point's nearest centre. Stopping at `max_centres` gives a
    net with a larger radius, whose centres are still farther apart than any point is from its
    nearest centre.
    """
    centres = [0]
    assignments = np.zeros(len(points), int)
    min_distances = lengths(points - points[0])
    while len(centres) < max_centres and min_distances.max() > radius:
        centres.append(int(min_distances.argmax()))
        distances = lengths(points - points[centres[-1]])
        assignments[distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, distances)
    return centres, assignments


def score_upper_bounds(
    query: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product between points in the query ball and each ball."""
    query_norm = lengths(query)[..., None]
    centre_norms = lengths(centres)
    max_norm_product = (query_norm + query_radius) * (centre_norms + radii)
    return (
        query @ centres.T
        + max_norm_product * (1 + ROUNDING_MARGIN)
        - query_norm * centre_norms
    )


class CoverTree:
    """A hierarchy of covering nets in which the radius shrinks by a factor of `BASE` per level.

    Node 0 is the root. A node's first member is its centre and also the centre of its first child.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.members = [np.arange(len(ids))]
        self.children: list[np.ndarray] = []
        radii = []
        for members in self.members:
            points = vectors[members].astype(float)
            radii.append(lengths(points - points[0]).max())
            groups = (
                []
                if len(members) <= LEAF_SIZE
                else _partition_points(points, radii[-1])
            )
            self.children.append(len(self.members) + np.arange(len(groups)))
            self.members.extend(members[group] for group in groups)
        self.radii = np.array(radii)
        self.centres = vectors[[members[0] for members in self.members]].astype(float)
        self.is_leaf = np.array([not len(children) for children in self.children])


def _partition_points(points: np.ndarray, radius: float) -> list[np.ndarray]:
    if radius == 0:
        return np.array_split(np.arange(len(points)), MAX_CHILDREN)
    centres, assignments = build_covering_net(points, radius / BASE, MAX_CHILDREN)
    assignments[centres] = -1
    return [
        np.append(c, np.flatnonzero(assignments == child))
        for child, c in enumerate(centres)
    ]


@dataclass
class TopKResults:
    """The top-k `scores` and their `ids` for each query, padded with `NO_SCORE`."""

    scores: np.ndarray
    ids: np.ndarray
    comparisons: int = 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge a queries-by-`ids` score matrix into the top k, breaking ties by smaller id."""
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[query_indices], scores])
        row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        current_ids = self.ids[query_indices[row], np.minimum(column, k - 1)]
        scores = scores[row, column]
        ids = np.where(column < k, current_ids, ids[np.maximum(column - k, 0)])
        row_starts = np.searchsorted(row, np.arange(len(query_indices)))
        top_k = np.lexsort((ids, ~scores, row))[row_starts[:, None] + np.arange(k)]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]


def dual_tree_search(
    query_tree: CoverTree, data_tree: CoverTree, k: int, min_scores: np.ndarray
) -> TopKResults:
    """Find each query's top `k` matches, excluding its own id and scores below its minimum.

    Both trees are traversed together. A node pair is pruned when its upper bound is below the
    lowest k-th score among the query node's members. In a query leaf, bounds are per member.
    """
    top_k = TopKResults(
        np.full((len(min_scores), k), NO_SCORE),
        np.zeros((len(min_scores), k), np.int64),
    )
    max_abs_score = np.prod(
        [lengths(tree.vectors.astype(float)).max() for tree in (query_tree, data_tree)]
    )
    # Matrix multiplication is much faster on doubles than integers, and exact for sums below 2^53.
    dtype = float if max_abs_score < 2**52 else np.int64
    stack = [(0, np.array([0]))]
    while stack:
        query_node, data_nodes = stack.pop()
        query_rows = query_tree.members[query_node]
        thresholds = np.maximum(top_k.scores[query_rows, -1], min_scores[query_rows])
        balls = data_tree.centres[data_nodes], data_tree.radii[data_nodes]
        if query_tree.is_leaf[query_node]:
            bounds = score_upper_bounds(
                query_tree.vectors[query_rows].astype(float), 0.0, *balls
            )
            slack = (bounds - thresholds[:, None]).max(axis=0)
        else:
            bounds = score_upper_bounds(
                query_tree.centres[[query_node]], query_tree.radii[query_node], *balls
            )
            slack = bounds[0] - thresholds.min()
        data_nodes = data_nodes[slack >= 0][np.argsort(bounds[0, slack >= 0])]
        leaves, internal = (
            data_nodes[data_tree.is_leaf[data_nodes]],
            data_nodes[~data_tree.is_leaf[data_nodes]],
        )

        if len(internal) and len(data_nodes) > 1:
            stack += [
                (query_node, leaves),
                *((query_node, data_node) for data_node in internal[:, None]),
            ]
        elif len(internal) and (
            query_tree.is_leaf[query_node]
            or data_tree.radii[internal[0]] > query_tree.radii[query_node]
        ):
            stack.append((query_node, data_tree.children[internal[0]]))
        elif len(data_nodes) and not query_tree.is_leaf[query_node]:
            stack += [(child, data_nodes) for child in query_tree.children[query_node]]
        elif len(data_nodes):
            data_rows = np.concatenate([data_tree.members[leaf] for leaf in leaves])
            products = (
                query_tree.vectors[query_rows].astype(dtype)
                @ data_tree.vectors[data_rows].astype(dtype).T
            )
            scores = products.astype(np.int64)
            is_candidate = (scores >= thresholds[:, None]) & (
                query_tree.ids[query_rows, None] != data_tree.ids[data_rows]
            )
            top_k.comparisons += scores.size
            if (column_mask := is_candidate.any(axis=0)).any():
                scores[~is_candidate] = NO_SCORE
                top_k.offer(
                    query_rows,
                    scores[:, column_mask],
                    data_tree.ids[data_rows[column_mask]],
                )
    return top_k
