"""Convert texts to byte arrays and 64-bit word hashes, in blocks of whole texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreflow.llm.arrays import (
    RaggedArray,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    mix_hash,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into similarly sized blocks to bound memory usage."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // block_bytes + 2)[:-1]
    starts = np.unique(
        np.searchsorted(offsets, target_offsets).clip(max=max(len(texts) - 1, 0))
    )
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to `text` block by block as an Arrow UDF, passing nulls as empty strings."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block.fill_null("")) for block in split_text_blocks(texts)]
        )

    return F.arrow_udf(map_blocks, return_type)(F.make_valid_utf8(text))


def fold_case(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization and Unicode case folding."""
    folded = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    return pa.array(folded, pa.string())


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline, so no word spans two texts."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` integer starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def hash_runs(
    text_bytes: RaggedArray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Hash the given byte runs in 8-byte chunks and group the hashes by text."""
    windows = byte_windows(text_bytes.values, "<i8")

    def hash_at(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix_hash(windows[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])

    hashes = hash_at(starts, lengths)
    long_runs = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_runs] - 1) // 8
    run = np.repeat(long_runs, n_extra_chunks)
    offset = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        run,
        combine_hashes(offset, hash_at(starts[run] + offset, lengths[run] - offset)),
    )
    return RaggedArray(
        combine_hashes(lengths, hashes), np.searchsorted(starts, text_bytes.offsets)
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text after ASCII lowercasing."""
    text_bytes = utf8_bytes(pc.ascii_lower(texts))
    return hash_runs(text_bytes, *find_runs(is_word_byte(text_bytes.values)))


def ngram_hashes(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash word n-grams in order. A text with 1 to `ngram_size` words yields a single hash."""
    lengths = words.lengths
    words_left = np.repeat(words.offsets[1:], lengths) - np.arange(len(words.values))
    hashes = words.values
    for step in range(1, ngram_size):
        hashes = combine_hashes(
            hashes, np.roll(words.values, -step) * (words_left > step)
        )
    is_ngram_start = words_left >= ngram_size
    is_ngram_start[words.offsets[:-1][lengths > 0]] = True
    return RaggedArray(hashes, words.offsets).where(is_ngram_start)
