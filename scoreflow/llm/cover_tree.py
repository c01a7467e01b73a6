"""Cover trees over unit vectors, with a dual-tree search for all pairs meeting a cosine threshold.

The metric is chord distance on the unit sphere, which satisfies the triangle inequality.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from scoreflow.llm.arrays import concat_ranges

# Chord distances derived from cosines are accurate to about 1e-8, so bounds need a wider margin.
ROUNDING_TOLERANCE = 1e-6
# Number of candidate centres evaluated per matrix multiplication.
_CANDIDATES = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class VectorSet:
    """A matrix of finite, non-zero vectors, one per row."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        self._vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self._norms = np.linalg.norm(self._vectors, axis=1)

    @property
    def units(self) -> np.ndarray:
        return self._vectors / self._norms[:, None]

    def cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        return dot_products / np.outer(self._norms[rows], self._norms[columns])

    def cover(self, rows: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Greedily assign each row to the first centre within `radius`, or make it a new centre.

        Returns each row's centre, as an index into `rows`, and its distance to that centre.
        """
        min_cosine = 1 - radius**2 / 2
        assignments = np.arange(len(rows))
        distances = np.zeros(len(rows))
        uncovered = np.arange(len(rows))
        while len(uncovered):
            candidates = rows[uncovered[:_CANDIDATES]]
            covers_later = np.triu(
                self.cosines(candidates, candidates) >= min_cosine, 1
            )
            is_centre = np.ones(len(candidates), bool)
            for i in np.flatnonzero(covers_later.any(axis=1)):
                if is_centre[i]:
                    is_centre &= ~covers_later[i]
            selected = np.flatnonzero(is_centre)
            centres = uncovered[selected]
            remaining = np.delete(uncovered, selected)
            cosines = self.cosines(rows[remaining], rows[centres])
            in_radius = (cosines >= min_cosine) & (centres < remaining[:, None])
            covered = np.flatnonzero(in_radius.any(axis=1))
            first_match = in_radius[covered].argmax(axis=1)
            assignments[remaining[covered]] = centres[first_match]
            distances[remaining[covered]] = chord_distance(
                cosines[covered, first_match]
            )
            uncovered = np.delete(remaining, covered)
        return assignments, distances


@dataclass(frozen=True)
class Level:
    """A tree level. Node `i` spans positions `bounds[i]:bounds[i + 1]`; the first is its centre."""

    bounds: np.ndarray
    radii: np.ndarray
    """The distance from each centre to the farthest point that it covers."""

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.bounds[nodes + 1] - self.bounds[nodes]


class CoverTree:
    """A cover tree over the given `rows` of `points`.

    At level `k`, every point is within 2 / 2**k of a centre, and sibling centres are farther apart
    than that. A centre remains a centre at all deeper levels. The leaf level has one node per
    point. `rows` is reordered so that every node is a contiguous range.
    """

    def __init__(self, points: VectorSet, rows: np.ndarray):
        self.points = points
        self.rows = rows.copy()
        self.levels = [
            Level(np.array([0, len(rows)]), np.array([2.0 if len(rows) > 1 else 0.0]))
        ]
        radius = 2.0
        while len(self.levels[-1].radii) < len(rows):
            radius /= 2
            leaves = Level(np.arange(len(rows) + 1), np.zeros(len(rows)))
            self.levels.append(
                self._refine(self.levels[-1], radius)
                if radius > ROUNDING_TOLERANCE
                else leaves
            )

    def pairs_within(
        self, other: CoverTree, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all row pairs, one from each tree, with cosine similarity >= `min_cosine`.

        A node pair is pruned if the lower bound on its distances exceeds the threshold, and
        accepted in full if the upper bound is within it. Otherwise its children are compared.
        A self-join returns each pair of distinct rows once.
        """
        max_distance = chord_distance(min_cosine)
        adjacency = np.zeros((len(self.rows), len(other.rows)), bool)
        root = np.zeros(1, np.int64)
        stack = [(1, root, root)]
        while stack:
            depth, node, candidates = stack.pop()
            left_level, left_nodes = self._children(depth, node)
            right_level, right_nodes = other._children(depth, candidates)
            left_sizes = left_level.sizes(left_nodes)
            right_sizes = right_level.sizes(right_nodes)
            centres = (
                self.rows[left_level.bounds[left_nodes]],
                other.rows[right_level.bounds[right_nodes]],
            )
            cosines = self.points.cosines(*centres)
            excess = chord_distance(cosines) - max_distance
            margin = np.add.outer(
                left_level.radii[left_nodes] + ROUNDING_TOLERANCE,
                right_level.radii[right_nodes],
            )
            undecided = np.logical_or.outer(left_sizes > 1, right_sizes > 1) & (
                abs(excess) <= margin
            )

            is_match = (cosines >= min_cosine) & ~undecided
            if is_match.any():
                left_span = slice(
                    left_level.bounds[left_nodes[0]],
                    left_level.bounds[left_nodes[-1] + 1],
                )
                is_match = is_match.repeat(left_sizes, axis=0).repeat(
                    right_sizes, axis=1
                )
                adjacency[
                    left_span,
                    concat_ranges(right_level.bounds[right_nodes], right_sizes),
                ] = is_match
            for row in np.flatnonzero(undecided.any(axis=1)):
                stack.append(
                    (depth + 1, left_nodes[row : row + 1], right_nodes[undecided[row]])
                )
        left, right = np.nonzero(np.triu(adjacency, 1) if other is self else adjacency)
        return self.rows[left], other.rows[right]

    def _children(self, depth: int, parents: np.ndarray) -> tuple[Level, np.ndarray]:
        """Return level `depth`, clamped to the leaf level, and the children of `parents` in it."""
        parent_level, level = (
            self.levels[min(d, len(self.levels) - 1)] for d in (depth - 1, depth)
        )
        starts, ends = np.searchsorted(
            level.bounds, parent_level.bounds[[parents, parents + 1]]
        )
        return level, concat_ranges(starts, ends - starts)

    def _refine(self, parent_level: Level, radius: float) -> Level:
        """Split each node into children whose radius is at most `radius`."""
        assignments = np.arange(len(self.rows))
        distances = np.zeros(len(self.rows))
        for start, end in pairwise(parent_level.bounds.tolist()):
            if end - start > 1:
                centre_offsets, distances[start:end] = self.points.cover(
                    self.rows[start:end], radius
                )
                assignments[start:end] = start + centre_offsets
        order = np.argsort(assignments, kind="stable")
        self.rows = self.rows[order]
        starts = np.flatnonzero(assignments[order] == order)
        return Level(
            np.append(starts, len(order)), np.maximum.reduceat(distances[order], starts)
        )
