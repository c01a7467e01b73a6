"""An interpretable quality classifier that scores text by summing log-odds from lookup tables."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.additive_model import AdditiveModel, BoostingParams, Term
from scoreflow.llm.arrays import RaggedArray
from scoreflow.llm.frames import ScratchSpace, bounded_sample, uniform
from scoreflow.llm.text_features import FEATURES, extract_features
from scoreflow.llm.words import map_texts
from scoreflow.storage import StoragePath


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over text `FEATURES`. It takes a few kilobytes for any corpus size."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_training_rows: int = 30_000,
        boosting: BoostingParams = BoostingParams(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on at most `max_training_rows` labelled documents, sampled by a hash of their id.

        Features are extracted from the full texts on executors, so no text is collected to the
        driver. Labels other than 0 and 1 are ignored, as are those with a null id or no matching
        document. Ids are deduplicated, keeping the lowest label. With no labels, every text
        scores 0.5.
        """
        texts = documents.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        valid_labels = (
            labels.select(
                F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
            )
            .where(F.col("y").isin(0, 1))
            .groupBy("id")
            .agg(F.min("y").alias("y"))
            .join(texts.select("id"), "id", "left_semi")
        )
        with ScratchSpace(documents.sparkSession) as scratch:
            sampled = bounded_sample(
                scratch.keep(valid_labels), uniform("id"), max_training_rows
            )
            examples = (
                texts.join(F.broadcast(sampled), "id")
                .select(
                    "id",
                    "y",
                    map_texts(_extract_feature_lists, "text", "array<double>").alias(
                        "x"
                    ),
                )
                .groupBy("id", "y")
                .agg(F.min("x").alias("x"))
                .toArrow()
                .sort_by("id")
            )
        features = RaggedArray.from_arrow(examples["x"]).values.reshape(
            -1, len(FEATURES)
        )
        return cls(AdditiveModel.fit(features, examples["y"].to_numpy(), boosting))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null is scored as empty text."""
        model = self.model
        return map_texts(
            lambda texts: pa.array(model.probabilities(extract_features(texts))),
            text,
            "double",
        )

    def tables(
        self,
    ) -> dict[tuple[str, ...], tuple[tuple[np.ndarray, ...], np.ndarray]]:
        """Return each lookup table's bin edges and per-bin log-odds, keyed by feature names."""
        return {
            tuple(FEATURES[i] for i in term.features): (term.edges, term.table)
            for term in self.model.terms
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the lookup tables to a new `folder` as human-readable JSON."""
        tables = [
            {"features": names, "edges": edges, "log_odds": log_odds}
            for names, (edges, log_odds) in self.tables().items()
        ]
        model = {"intercept": self.model.intercept, "tables": tables}
        model_json = json.dumps(model, indent=1, default=np.ndarray.tolist)
        (StoragePath(spark, folder) / "model.json").write_text(model_json)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        """Load a classifier written to `folder` by `save`."""
        model = json.loads((StoragePath(spark, folder) / "model.json").read_text())
        terms = []
        for table in model["tables"]:
            feature_indices = tuple(map(FEATURES.index, table["features"]))
            term = Term(feature_indices, tuple(map(np.array, table["edges"])))
            term.table[...] = table["log_odds"]
            terms.append(term)
        return cls(AdditiveModel(model["intercept"], terms))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return RaggedArray(
        extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    ).to_arrow()
