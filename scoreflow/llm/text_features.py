"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from scoreflow.llm.words import (
    find_runs,
    hash_runs,
    ngram_hashes,
    translate,
    utf8_bytes,
)

FEATURES = (
    "log_words",
    "bytes_per_word",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "symbol_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "upper_case_share",
    "digit_share",
    "pause_share",
    "exclamation_share",
    "symbol_share",
    "non_ascii_share",
    "space_share",
    "words_per_line",
    "distinct_line_share",
    "ended_line_share",
)

# ASCII character classes. Any other ASCII character is classified as a symbol.
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.whitespace,
)
_LOWER, _UPPER, _DIGIT, _PAUSE, _EXCLAMATION, _SPACE, _SYMBOL, _NON_ASCII = _KINDS = (
    range(8)
)
_KIND_OF_BYTE = bytes(
    next(
        (
            char_class
            for char_class, alphabet in enumerate(_ALPHABETS)
            if chr(byte) in alphabet
        ),
        _SYMBOL,
    )
    for byte in range(128)
) + bytes([_NON_ASCII] * 128)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    encoded = utf8_bytes(texts)
    byte_classes = translate(encoded.values, _KIND_OF_BYTE)
    bin_indices = (
        np.repeat(np.arange(len(encoded)) * len(_KINDS), encoded.lengths) + byte_classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(encoded) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    num_bytes = encoded.lengths - 1
    num_spaces = class_counts[_SPACE] - 1

    word_starts, word_lengths = find_runs(byte_classes != _SPACE)
    words = hash_runs(encoded, word_starts, word_lengths)
    vocabulary, word_counts = words.distinct()
    top_word_counts = np.zeros(len(encoded), np.int64)
    np.maximum.at(top_word_counts, vocabulary.owners, word_counts)
    trigrams = ngram_hashes(words, 3)

    line_starts, line_lengths = find_runs(encoded.values != ord("\n"))
    lines = hash_runs(encoded, line_starts, line_lengths)
    ends_with_punctuation = np.isin(
        byte_classes[line_starts + line_lengths - 1], [_PAUSE, _EXCLAMATION]
    )

    ratios = {
        "log_words": (np.log1p(words.lengths), 1),
        "bytes_per_word": (num_bytes - num_spaces, words.lengths),
        "short_word_share": (
            words.sums(word_lengths <= _SHORT_WORD_BYTES),
            words.lengths,
        ),
        "long_word_share": (
            words.sums(word_lengths >= _LONG_WORD_BYTES),
            words.lengths,
        ),
        "capitalised_word_share": (
            words.sums(byte_classes[word_starts] == _UPPER),
            words.lengths,
        ),
        "symbol_word_share": (
            words.sums(byte_classes[word_starts] == _SYMBOL),
            words.lengths,
        ),
        "distinct_word_share": (vocabulary.lengths, words.lengths),
        "top_word_share": (top_word_counts, words.lengths),
        "distinct_trigram_share": (trigrams.distinct()[0].lengths, trigrams.lengths),
        "upper_case_share": (
            class_counts[_UPPER],
            class_counts[_UPPER] + class_counts[_LOWER],
        ),
        "digit_share": (class_counts[_DIGIT], num_bytes),
        "pause_share": (class_counts[_PAUSE], num_bytes),
        "exclamation_share": (class_counts[_EXCLAMATION], num_bytes),
        "symbol_share": (class_counts[_SYMBOL], num_bytes),
        "non_ascii_share": (class_counts[_NON_ASCII], num_bytes),
        "space_share": (num_spaces, num_bytes),
        "words_per_line": (words.lengths, lines.lengths),
        "distinct_line_share": (lines.distinct()[0].lengths, lines.lengths),
        "ended_line_share": (lines.sums(ends_with_punctuation), lines.lengths),
    }
    return np.column_stack(
        [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in FEATURES]
    )
