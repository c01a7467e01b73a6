"""Language identification with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of byte n-grams, of every length up
to `MAX_NGRAM_ORDER`, that two texts share, normalised so that self-similarity is 1. One-versus-rest
kernel ridge regression is solved in the span of a few landmark texts (the Nyström method).

A text's margins are its kernel values with the landmarks times the fitted coefficients. The kernel
is a product of presence matrices, so the landmarks' matrix is multiplied by the coefficients once,
and a batch of texts is then scored by a single product with its own presence matrix.

Margins only rank the training languages. Whether a text is in any of them is decided by its
coverage: the fraction of its n-grams that also occur in the landmarks.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.llm.arrays import KeyIndex, RaggedArray, is_run_start
from scoreflow.llm.frames import ScratchSpace, create_broadcast_lookup, uniform
from scoreflow.llm.words import (
    byte_windows,
    fold_case,
    map_texts,
    translate,
    utf8_bytes,
)
from scoreflow.storage import StoragePath

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
MAX_LANGUAGES = 512
MAX_MODEL_BYTES = 256 << 20
MIN_FAMILIARITY = 0.5
"""Minimum n-gram coverage to recognise a text, relative to the median for its language."""

_LETTER = r"\p{L}"
_LETTERS_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Longer texts become landmarks only where a language has too few others, which keeps models small.
_HANDY_LANDMARK_BYTES = 4096
_BATCH_TEXTS = 32
# Candidates for the factor that turns margins into log-probabilities.
_SOFTMAX_SCALES = np.geomspace(1, 32, 21)


class _SpectrumKernel:
    """Spectrum kernel over the landmarks' n-grams, the only vocabulary that kernel values need."""

    def __init__(self, ngrams: np.ndarray):
        self.ngrams = ngrams

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.ngrams)

    def known_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's highest-order n-grams that are in the vocabulary.

        Repeats are counted, so coverage does not depend on text length. It is smoothed by adding
        `MAX_NGRAM_ORDER` known n-grams, so that very short texts are not penalised.
        """
        normalised = _normalise_words(texts)
        bytes_left = np.repeat(normalised.offsets[1:], normalised.lengths) - np.arange(
            len(normalised.values)
        )
        longest_ngrams = RaggedArray(
            byte_windows(normalised.values, f">u{MAX_NGRAM_ORDER}").astype(np.int64),
            normalised.offsets,
        )
        longest_ngrams = longest_ngrams.where(bytes_left >= MAX_NGRAM_ORDER)
        known_counts = longest_ngrams.sums(self._index.find(longest_ngrams.values) >= 0)
        return (known_counts + MAX_NGRAM_ORDER) / (
            longest_ngrams.lengths + MAX_NGRAM_ORDER
        )

    def multiply(
        self, texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' normalised presence matrix by a matrix with one row per n-gram."""
        text_ngrams = distinct_ngrams(texts)
        vocab_indices = self._index.find(text_ngrams.values)
        known = RaggedArray(vocab_indices, text_ngrams.offsets).where(
            vocab_indices >= 0
        )
        products = [get_rows(np.empty(0, np.int64))]
        vocab_to_column = np.zeros(len(self.ngrams), np.int64)
        for start in range(0, len(texts), _BATCH_TEXTS):
            offsets = known.offsets[start : start + _BATCH_TEXTS + 1]
            batch = RaggedArray(
                known.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            in_batch = np.zeros(len(self.ngrams), bool)
            in_batch[batch.values] = True
            batch_vocab = np.flatnonzero(in_batch)
            vocab_to_column[batch_vocab] = np.arange(len(batch_vocab))
            right_matrix = get_rows(batch_vocab)
            presence = np.zeros((len(batch), len(batch_vocab)), right_matrix.dtype)
            presence[batch.owners, vocab_to_column[batch.values]] = 1
            products.append(presence @ right_matrix)
        return (
            np.concatenate(products)
            / np.sqrt(np.maximum(text_ngrams.lengths, 1))[:, None]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    spectrum: _SpectrumKernel
    weights: np.ndarray
    """For each n-gram and language, the summed coefficients of the landmarks with that n-gram."""
    sharpness: float
    usual_shares: list[float] | None = None
    """For each language, the median leave-one-out n-gram coverage of its landmarks."""

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        max_training_rows: int = 8_000,
        landmarks: int = 512,
        ridge: float = 1e-5,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageIdentifier:
        """Fit on at most `max_training_rows` full texts, with an equal quota per language.

        Training rows, and the `landmarks` among them, are sampled by a hash of the text. Rows with
        a null language or no letters are ignored, and duplicates count once. If no rows remain,
        the model labels every text `UNDETERMINED`. Raises `ValueError` if there are more than
        `MAX_LANGUAGES` languages or the weights would exceed `MAX_MODEL_BYTES`.
        """
        labelled = documents.select(
            F.col(text_column).alias("text"),
            F.col(language_column).cast("string").alias("lang"),
            uniform(text_column).alias("draw"),
        ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))

        with ScratchSpace(documents.sparkSession) as scratch:
            sampling_keys = scratch.keep(labelled.select("lang", "draw").distinct())
            language_counts = dict(
                sampling_keys.groupBy("lang")
                .count()
                .orderBy("lang")
                .head(MAX_LANGUAGES + 1)
            )
            languages = list(language_counts)
            if len(languages) > min(MAX_LANGUAGES, landmarks, max_training_rows):
                raise ValueError(
                    f"there are too many languages: {len(languages)} or more"
                )
            if not languages:
                return cls(
                    [],
                    _SpectrumKernel(np.empty(0, np.int64)),
                    np.empty((0, 0)),
                    1.0,
                    [],
                )
            selected_keys = F.broadcast(
                _sample_per_language(
                    sampling_keys,
                    language_counts,
                    max_training_rows // len(language_counts),
                )
            )
            sample = labelled.join(selected_keys, ["lang", "draw"]).dropDuplicates(
                ["lang", "draw"]
            )
            sample = scratch.keep(sample)
            landmark_table = _choose_landmarks(
                sample, landmarks // len(language_counts)
            )
            landmark_ngrams = distinct_ngrams(landmark_table["text"].combine_chunks())
            spectrum = _SpectrumKernel(np.unique(landmark_ngrams.values))
            if (
                len(spectrum.ngrams)
                * max(8 * len(languages), len(landmark_ngrams) // 8)
                > MAX_MODEL_BYTES
            ):
                raise ValueError(
                    "the model would be too large to send out; use fewer landmarks"
                )
            landmark_ngrams = RaggedArray(
                np.searchsorted(spectrum.ngrams, landmark_ngrams.values),
                landmark_ngrams.offsets,
            )
            examples = _compute_kernel_rows(sample, spectrum, landmark_ngrams)

        kernel = RaggedArray.from_arrow(examples["kernel"]).values.reshape(
            -1, len(landmark_ngrams)
        )
        labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
        targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
        coefficients, loo_margins = _solve_kernel_ridge(
            kernel, _landmark_kernel(landmark_ngrams), targets, ridge
        )
        weights = np.zeros((len(spectrum.ngrams), len(languages)))
        for landmark, row in enumerate(coefficients):
            weights[landmark_ngrams[landmark]] += row / np.sqrt(
                len(landmark_ngrams[landmark])
            )
        squared_errors = [
            ((_softmax(scale * loo_margins) - (targets > 0)) ** 2).sum()
            for scale in _SOFTMAX_SCALES
        ]
        loo_spectrum = _SpectrumKernel(
            spectrum.ngrams[np.bincount(landmark_ngrams.values) > 1]
        )
        coverage = loo_spectrum.known_shares(landmark_table["text"].combine_chunks())
        median_coverage = [
            float(np.median(coverage[landmark_table["lang"].to_numpy() == name]))
            for name in languages
        ]
        return cls(
            languages,
            spectrum,
            weights,
            float(_SOFTMAX_SCALES[np.argmin(squared_errors)]),
            median_coverage,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of each full text's most likely `language` and its probability, `score`.

        A text that is null or has no letters is `UNDETERMINED`, with score 0. A text that shares no
        n-grams with the landmarks is a tie, and ties resolve to the first language by name.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value._identify(texts),
            text,
            "language string, score double",
        )

    def recognises(self, text: Column | str, min_score: float = 0.0) -> Column:
        """Return whether each full text is in a training language, scoring at least `min_score`.

        Its n-gram coverage must also reach `MIN_FAMILIARITY` times the median for that language.
        Texts in a closely related language may pass this check too.
        """
        if self.usual_shares is None:
            raise ValueError(
                "this identifier was saved without its usual shares; fit it again"
            )
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value._recognises(texts, min_score),
            text,
            "boolean",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new `folder`. `model.json` is written last and marks completion."""
        path = StoragePath(spark, folder)
        weight_rows = RaggedArray(
            self.weights.ravel(), np.arange(len(self.weights) + 1) * len(self.languages)
        )
        table = pa.table(
            {"ngram": self.spectrum.ngrams, "weights": weight_rows.to_arrow()}
        )
        spark.createDataFrame(table).write.parquet(str(path / "weights"))
        metadata = {
            name: getattr(self, name)
            for name in ("languages", "sharpness", "usual_shares")
        }
        (path / "model.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageIdentifier:
        """Load the model that `save` wrote to `folder`."""
        path = StoragePath(spark, folder)
        metadata = json.loads((path / "model.json").read_text())
        table = spark.read.parquet(str(path / "weights")).toArrow().sort_by("ngram")
        weights = RaggedArray.from_arrow(table["weights"]).values
        return cls(
            spectrum=_SpectrumKernel(table["ngram"].to_numpy()),
            weights=weights.reshape(table.num_rows, len(metadata["languages"])),
            **metadata,
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER)
        ).to_numpy()
        if self.languages:
            margins = self.spectrum.multiply(
                texts.take(valid_indices), self.weights.__getitem__
            )
            predictions[valid_indices] = margins.argmax(axis=1)
            score[valid_indices] = _softmax(self.sharpness * margins).max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([names, score], ["language", "score"])

    def _recognises(self, texts: pa.Array, min_score: float) -> pa.Array:
        language, score = self._identify(texts).flatten()
        median_coverage = dict(zip(self.languages, self.usual_shares))
        min_coverage = MIN_FAMILIARITY * np.array(
            [median_coverage.get(name, 0.0) for name in language.to_pylist()]
        )
        is_identified = (score.to_numpy() > 0) & (score.to_numpy() >= min_score)
        return pa.array(
            is_identified & (self.spectrum.known_shares(texts) >= min_coverage)
        )


def _normalise_words(texts: pa.Array) -> RaggedArray:
    encoded = utf8_bytes(pc.binary_join_element_wise("", fold_case(texts), " "))
    translated = translate(encoded.values, _LETTERS_OR_SPACE)
    keep_mask = is_run_start(translated) | (translated != 32)
    keep_mask[encoded.offsets[:-1]] = True
    return RaggedArray(translated, encoded.offsets).where(keep_mask)


def distinct_ngrams(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct n-grams of 1 to `MAX_NGRAM_ORDER` bytes, packed into integers.

    Text is case-folded and words are delimited by single spaces. A lone space is not an n-gram.
    """
    normalised = _normalise_words(texts)

    # Only the longest n-grams are sorted; those that run past the end of a text are truncated.
    longest_ngrams = byte_windows(normalised.values, f">u{MAX_NGRAM_ORDER}").astype(
        f"u{MAX_NGRAM_ORDER}"
    )
    for length in range(1, MAX_NGRAM_ORDER):
        tail_indices = normalised.offsets[1:][normalised.lengths >= length] - length
        excess_bits = 8 * (MAX_NGRAM_ORDER - length)
        longest_ngrams[tail_indices] = (
            longest_ngrams[tail_indices] >> excess_bits << excess_bits
        )
    longest_ngrams = RaggedArray(longest_ngrams, normalised.offsets).distinct()[0]

    # Shorter n-grams are prefixes of the longest ones, so they are already sorted.
    prefixes = longest_ngrams.values[:, None] >> np.arange(
        0, 8 * MAX_NGRAM_ORDER, 8, dtype=longest_ngrams.values.dtype
    )
    keep_mask = np.ones(prefixes.shape, bool)
    keep_mask[1:] = prefixes[1:] != prefixes[:-1]
    keep_mask[longest_ngrams.offsets[:-1]] = True
    keep_mask &= (prefixes & 0xFF != 0) & (prefixes != 32)
    ngrams = RaggedArray(
        prefixes.ravel(), longest_ngrams.offsets * MAX_NGRAM_ORDER
    ).where(keep_mask.ravel())
    return RaggedArray(ngrams.values.astype(np.int64), ngrams.offsets)


def _limit_per_language(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(*order_by, "draw")
    )
    return df.withColumn("turn", row_number).where(F.col("turn") <= limit).drop("turn")


def _sample_per_language(
    sampling_keys: DataFrame, language_counts: dict[str, int], quota: int
) -> DataFrame:
    """Keep the `quota` lowest `draw` values per language, prefiltering to about twice as many."""
    fractions = [(2 * quota + 64) / count for count in language_counts.values()]
    with_fractions = sampling_keys.join(
        create_broadcast_lookup(
            sampling_keys.sparkSession, lang=list(language_counts), share=fractions
        ),
        "lang",
    )
    return _limit_per_language(with_fractions.where("draw < share"), quota).drop(
        "share"
    )


def _choose_landmarks(sample: DataFrame, quota: int) -> pa.Table:
    clamped_length = F.greatest(F.octet_length("text"), F.lit(_HANDY_LANDMARK_BYTES))
    landmark_table = _limit_per_language(sample, quota, clamped_length).toArrow()
    return landmark_table.sort_by("draw")


def _build_landmark_bitmaps(landmark_ngrams: RaggedArray) -> np.ndarray:
    """Build one bitmap per n-gram, marking the landmarks that contain it."""
    bitmaps = np.zeros(
        (landmark_ngrams.values.max() + 1, (len(landmark_ngrams) + 7) // 8), np.uint8
    )
    for landmark in range(len(landmark_ngrams)):
        bitmaps[landmark_ngrams[landmark], landmark // 8] |= 0x80 >> landmark % 8
    return bitmaps


def _landmark_kernel(landmark_ngrams: RaggedArray) -> np.ndarray:
    bitmaps = _build_landmark_bitmaps(landmark_ngrams)
    overlap_counts = [
        np.unpackbits(
            bitmaps[landmark_ngrams[landmark]], axis=1, count=len(landmark_ngrams)
        ).sum(axis=0, dtype=np.int32)
        for landmark in range(len(landmark_ngrams))
    ]
    return overlap_counts / np.sqrt(
        np.outer(landmark_ngrams.lengths, landmark_ngrams.lengths)
    )


def _compute_kernel_rows(
    sample: DataFrame, spectrum: _SpectrumKernel, landmark_ngrams: RaggedArray
) -> pa.Table:
    """Collect each example's `lang` and its landmark `kernel` values, computed on the executors."""
    spark_context = sample.sparkSession.sparkContext
    broadcast_landmarks = spark_context.broadcast(
        (spectrum, _build_landmark_bitmaps(landmark_ngrams))
    )
    norms = np.sqrt(landmark_ngrams.lengths)

    def compute_kernel(texts: pa.Array) -> pa.Array:
        local_spectrum, bitmaps = broadcast_landmarks.value
        values = local_spectrum.multiply(
            texts,
            lambda indices: np.unpackbits(bitmaps[indices], 1, len(norms)).astype(
                np.float32
            ),
        )
        return RaggedArray(
            (values / norms).ravel(), np.arange(len(texts) + 1) * len(norms)
        ).to_arrow()

    rows = sample.repartition(spark_context.defaultParallelism, "draw")
    rows = rows.select(
        "lang",
        "draw",
        map_texts(compute_kernel, "text", "array<double>").alias("kernel"),
    )
    table = rows.toArrow().sort_by([("draw", "ascending"), ("lang", "ascending")])
    broadcast_landmarks.unpersist()
    return table


def _solve_kernel_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmark coefficients and each example's leave-one-out (LOO) margins."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-9
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    inverse = np.linalg.inv(
        features.T @ features + ridge * len(kernel) * np.eye(is_nonzero.sum())
    )
    solution = inverse @ (features.T @ targets)
    leverage = np.einsum("ij,ij->i", features @ inverse, features)[:, None]
    return whitening @ solution, targets - (targets - features @ solution) / (
        1 - leverage
    )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)
