"""Rules for mapping model predictions to output labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

LabelRule = Callable[[Column], Column]
"""Maps the prediction column to a label column of any type; the result is cast to string."""


@dataclass(frozen=True)
class LabelDictionary:
    """A lookup over a package's `output_labels`, with keys converted to match the prediction type.

    A numeric prediction matches the all-digit key of equal value, so 2.0 matches "02", while keys
    such as "-1" and "1.5" never match. A string prediction requires an exact match. If `entries`
    is empty, the prediction itself is used as the label.
    """

    entries: Mapping[str, str | None]
    prediction_type: DataType

    @property
    def _by_text(self) -> bool:
        return isinstance(self.prediction_type, StringType)

    @property
    def labels(self) -> dict[str | float, str | None]:
        """Labels keyed by prediction value, excluding entries that can never match."""
        if self._by_text:
            return dict(self.entries)
        return {
            float(key): label for key, label in self.entries.items() if key.isdecimal()
        }

    def covers(self, prediction: Column) -> Column:
        """Return whether `prediction` has a label mapping. The result is never null."""
        if not self.entries:
            return F.lit(True)
        return F.coalesce(self._key(prediction).isin(list(self.labels)), F.lit(False))

    def __call__(self, prediction: Column) -> Column:
        if not self.entries:
            return prediction
        if not self.labels:
            return F.lit(None)
        lookup = F.create_map(
            *(F.lit(item) for entry in self.labels.items() for item in entry)
        )
        return F.try_element_at(lookup, self._key(prediction))

    def _key(self, prediction: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return prediction if self._by_text else prediction.cast("double") + 0.0


def bands(edges: Sequence[float], labels: Sequence[str]) -> LabelRule:
    """Build a rule that labels numeric predictions by bin. Lower bin edges are inclusive."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one more label than edges")

    def assign_label(prediction: Column) -> Column:
        label_expr = F.when(prediction.isNull() | F.isnan(prediction), None)
        for edge, label in zip(edges, labels):
            label_expr = label_expr.when(prediction < edge, label)
        return label_expr.otherwise(labels[-1])

    return assign_label


def row_function(mapping: Callable[[object], object]) -> LabelRule:
    """Wrap a function that maps one prediction to a number, string or None in an Arrow UDF.

    Results are converted to strings in Python, so arbitrarily large integers keep full precision.
    Prefer native column expressions where possible, as they are faster.
    """

    def to_string(value: object) -> str | None:
        if value is None:
            return None
        return str(value).lower() if isinstance(value, bool) else str(value)

    def label_batch(predictions: pa.Array) -> pa.Array:
        labels = [
            to_string(mapping(prediction)) for prediction in predictions.to_pylist()
        ]
        return pa.array(labels, pa.string())

    return F.arrow_udf(label_batch, StringType())
