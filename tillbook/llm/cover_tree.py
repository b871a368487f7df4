"""Cover trees over unit vectors (Beygelzimer et al., 2006), with a dual-tree traversal to find all close pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances come from dot products and are accurate to about 1e-8. This tolerance applies to bounds, never to results.
EPSILON = 1e-6
_BLOCK_SIZE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, which, unlike cosine, is a metric."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A cover tree stored as parallel arrays. Node 0 is the root, and each node's children are contiguous.

    - Nesting: a node's first child shares its centre, so every point appears in exactly one leaf.
    - Covering: all points under a child are within half the parent's scale of its centre. Scales are powers of two.
    - Separation: siblings are more than half the parent's scale apart.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    """The distance from the centre to the furthest point in the node's subtree."""
    first_child: np.ndarray
    children: np.ndarray

    def expand(self, nodes: np.ndarray) -> np.ndarray:
        """Replace each internal node in `nodes` with its children, keeping leaves unchanged."""
        counts = np.maximum(self.children[nodes], 1)
        starts = np.where(self.children[nodes] > 0, self.first_child[nodes], nodes)
        return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )


def build(points: np.ndarray) -> CoverTree:
    """Build a cover tree breadth-first, skipping levels at which a node would have a single child."""
    queue, nodes = [np.arange(len(points))], []
    for members in queue:
        radius = (
            float(chord_distance((points[members] @ points[members[0]]).min()))
            if len(members) > 1
            else 0.0
        )
        if radius > EPSILON:
            clusters = _build_greedy_cover(
                points, members, 2.0 ** np.floor(np.log2(radius - EPSILON / 2))
            )
        else:
            clusters = list(members[:, None]) if len(members) > 1 else []
        nodes.append((members[0], radius, len(queue), len(clusters)))
        queue.extend(clusters)
    return CoverTree(points, *map(np.array, zip(*nodes)))


def _build_greedy_cover(
    points: np.ndarray, members: np.ndarray, scale: float
) -> list[np.ndarray]:
    """Greedily partition `members` into clusters of radius `scale`, each listed with its centre first."""
    clusters, min_cosine = [], 1 - scale**2 / 2
    while len(members):
        is_near = points[members[:_BLOCK_SIZE]] @ points[members].T >= min_cosine
        np.fill_diagonal(is_near, True)
        is_unassigned = np.ones(len(members), bool)
        for index, neighbours in enumerate(is_near):
            if is_unassigned[index]:
                clusters.append(members[neighbours & is_unassigned])
                is_unassigned &= ~neighbours
        members = members[is_unassigned]
    return clusters


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all (left, right) point index pairs with cosine similarity >= `min_cosine`, each pair once.

    Both trees are traversed together. A pair of subtrees is pruned if the distance between their centres exceeds the
    sum of their covering radii and the distance threshold. Siblings are tested in one matrix multiplication.
    """
    max_distance = chord_distance(min_cosine) + EPSILON
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        right_points = right.points[right.centre[right_nodes]]
        right_is_leaf = right.children[right_nodes] == 0
        for start in range(0, len(left_nodes), _BLOCK_SIZE):
            left_batch = left_nodes[start : start + _BLOCK_SIZE]
            cosines = left.points[left.centre[left_batch]] @ right_points.T
            is_candidate = (
                chord_distance(cosines)
                <= left.radius[left_batch, None]
                + right.radius[right_nodes]
                + max_distance
            )
            left_is_leaf = left.children[left_batch] == 0
            rows, columns = np.nonzero(
                (cosines >= min_cosine) & left_is_leaf[:, None] & right_is_leaf
            )
            yield left.centre[left_batch[rows]], right.centre[right_nodes[columns]]
            for row in np.flatnonzero(~left_is_leaf & is_candidate.any(axis=1)):
                stack.append(
                    (
                        left.expand(left_batch[[row]]),
                        right.expand(right_nodes[is_candidate[row]]),
                    )
                )
            expand_right_only = is_candidate & left_is_leaf[:, None] & ~right_is_leaf
            for column in np.flatnonzero(expand_right_only.any(axis=0)):
                stack.append(
                    (
                        left_batch[expand_right_only[:, column]],
                        right.expand(right_nodes[[column]]),
                    )
                )
