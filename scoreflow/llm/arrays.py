"""NumPy building blocks for the work that tasks do on whole batches of rows."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers in which every bit depends on every other."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of hashes."""
    return mix_hash(first * GOLDEN_RATIO_64.view(np.int64) + second)


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal hashes evenly into `buckets` by their high bits, which is faster than dividing."""
    return (hashes >> 42 & 0x3FFFFF) * buckets >> 22


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists begins when they lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(ordered: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    first = np.ones(len(ordered), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """A stable `argsort` of numbers from 0 up. NumPy sorts those under 2**16 in linear time."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable"
    )


class KeyIndex:
    """A hash table from distinct integers to their positions."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys, dtype=np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        return self._index.get_indexer(keys)


class HashIndex:
    """A `KeyIndex` for keys that are hashes. It finds most of them by their low bits alone."""

    _SHARED = -2

    def __init__(self, keys: np.ndarray):
        self._slots = np.full(8 << len(keys).bit_length(), -1, np.int32)
        slots = keys & len(self._slots) - 1
        places = np.arange(len(keys))
        self._slots[slots] = places
        self._slots[slots[self._slots[slots] != places]] = self._SHARED
        crowded = np.flatnonzero(self._slots[slots] == self._SHARED)
        self._crowded = KeyIndex(keys[crowded])
        self._crowded_places = np.append(crowded, -1)
        self._keys = np.append(keys, [0, 0])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        places = self._slots.take(keys & len(self._slots) - 1).astype(np.int64)
        unsure = np.flatnonzero(places == self._SHARED)
        places = (places + 1) * (self._keys.take(places) == keys) - 1
        places[unsure] = self._crowded_places[self._crowded.find(keys[unsure])]
        return places


@dataclass(frozen=True)
class RaggedArray:
    """Lists of different lengths: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up one integer or flag per value, list by list. Sums wrap around at 64 bits."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same lists with only the marked values."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Each list's distinct values in ascending order, and how often each one occurs in it."""
        ordered = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            ordered[start:end].sort()
        first = np.append(is_run_start(ordered), True)
        first[self.offsets] = True
        starts = np.flatnonzero(first)
        return RaggedArray(
            ordered[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)
