"""Signature trees for set similarity joins: generate candidate pairs without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from scoreflow.llm.arrays import RaggedArray, is_run_start, mix_hash

FAN_OUT = 4
BITS_PER_TOKEN = 8
# Number of 64-bit bitmap words compared per traversal batch.
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level. The children of node `i` start at index `FAN_OUT * i`."""

    bitmaps: np.ndarray
    """Bitwise OR of the token bitmaps of all sets in each node's subtree."""
    hidden: np.ndarray
    """Maximum number of tokens lost to bit collisions by any set in the subtree."""
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.hidden)

    def parents(self) -> Level:
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.maximum.reduceat(self.hidden, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


class SetCollection:
    """Sets filtered to tokens that occur in at least two sets, with token ids reindexed from 0."""

    def __init__(self, sets: RaggedArray):
        _, token_ids, token_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = token_counts > 1
        self.sizes = sets.lengths
        self.tokens = RaggedArray(
            np.cumsum(is_shared)[token_ids] - 1, sets.offsets
        ).where(is_shared[token_ids])
        self.vocabulary = int(is_shared.sum())

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of sets. Self-pairs are not supported."""
        overlaps = np.zeros(len(left), np.int64)
        if not self.vocabulary or not len(left):
            return overlaps
        token_mask = np.zeros(self.vocabulary, bool)
        order = np.argsort(left)
        for pair_indices in np.split(
            order, np.flatnonzero(is_run_start(left[order]))[1:]
        ):
            left_tokens = self.tokens[left[pair_indices[0]]]
            right_tokens = self.tokens.take(right[pair_indices])
            token_mask[left_tokens] = True
            overlaps[pair_indices] = right_tokens.sums(token_mask[right_tokens.values])
            token_mask[left_tokens] = False
        return overlaps


class SignatureTree:
    """An index over selected `rows` of a collection. All trees of a collection have equal height."""

    def __init__(self, sets: SetCollection, rows: np.ndarray):
        # Sets with the same MinHash tend to be similar, so grouping them keeps parent bitmaps sparse.
        tokens = sets.tokens.take(rows)
        min_hashes = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, tokens.owners, mix_hash(tokens.values))
        self.rows = rows[np.lexsort([tokens.lengths, sets.sizes[rows], min_hashes])]

        tokens = sets.tokens.take(self.rows)
        sizes = sets.sizes[self.rows]
        num_words = (
            min(sets.vocabulary, BITS_PER_TOKEN * int(sets.sizes.max())) // 64 + 1
        )
        bits = np.zeros((len(rows), 64 * num_words), bool)
        bits[tokens.owners, tokens.values % (64 * num_words)] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [
            Level(bitmaps, tokens.lengths - _bit_counts(bitmaps), sizes, sizes)
        ]
        while FAN_OUT ** (len(self.levels) - 1) < len(sets.sizes):
            self.levels.append(self.levels[-1].parents())

    def candidates(
        self, other: SignatureTree, similarity: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs, one row from each tree: a superset of those meeting `similarity`."""
        batches = [np.empty((2, 0), np.int64), *self._traverse(other, similarity)]
        left_indices, right_indices = np.concatenate(batches, axis=1)
        return self.rows[left_indices], other.rows[right_indices]

    def _traverse(
        self, other: SignatureTree, similarity: Fraction
    ) -> Iterator[np.ndarray]:
        batch_size = max(1, _WORDS_PER_BATCH // self.levels[0].bitmaps.shape[1])
        child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
        stack = [(len(self.levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            is_candidate = _may_link(
                self.levels[height], other.levels[height], pairs, similarity
            )
            pairs = pairs[:, is_candidate]
            if height == 0:
                yield pairs[:, pairs[0] != pairs[1]] if other is self else pairs
                continue
            pairs = (FAN_OUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
            child_height = height - 1
            in_bounds = (pairs[0] < len(self.levels[child_height])) & (
                pairs[1] < len(other.levels[child_height])
            )
            pairs = pairs[
                :, in_bounds & (pairs[0] <= pairs[1]) if other is self else in_bounds
            ]
            stack += [
                (child_height, pairs[:, i : i + batch_size])
                for i in range(0, pairs.shape[1], batch_size)
            ]


def reaches(
    overlap: np.ndarray, size_sum: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Check whether the Jaccard index is at least `similarity`, using integer arithmetic."""
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _may_link(
    left: Level, right: Level, pairs: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Check whether the Jaccard upper bound for each pair of subtrees is at least `similarity`."""
    i, j = pairs
    max_overlap = _bit_counts(left.bitmaps[i] & right.bitmaps[j])
    max_overlap += np.minimum(left.hidden[i], right.hidden[j])
    max_overlap = np.minimum(max_overlap, np.minimum(left.largest[i], right.largest[j]))
    min_size_sum = np.maximum(left.smallest[i], max_overlap) + np.maximum(
        right.smallest[j], max_overlap
    )
    return reaches(max_overlap, min_size_sum, similarity)


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
