"""Text model for a vocabulary too large to broadcast, where a few terms cover most tokens."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import column, quoted
from scoreflow.functions.text import tokens
from scoreflow.models.term_table import SCORES, TEXT_KEY, TermTableModel
from scoreflow.models.text import (
    TERM_COUNTS,
    build_softmax_classifier,
    build_count_vectorizer,
)
from scoreflow.partitioning import collect_if_small

_TERMS = "_terms"
_HAS_RARE = "_has_rare"
_COMMON_SCORES = "_common_scores"


class CommonTermsModel(TermTableModel):
    """Scores texts with a table that flags some terms, always including the intercept, as `common`.

    Common-term weights are broadcast. Only rare tokens, and the rows that contain them, are
    shuffled for the join. The flags do not affect the scores.
    """

    _common_stages: list[Transformer] | None = None

    @property
    def numClasses(self) -> int:
        return len(self.table.drop("term", "common").columns)

    def _with_scores(self, dataset: DataFrame) -> DataFrame:
        if self._common_stages is None:
            self._common_stages = self._fetch_common_stages()
        if not self._common_stages:
            return super()._with_scores(dataset)
        df = self._with_common_scores(dataset)
        rare_df = self._join_scores(
            df.where(_HAS_RARE), self._rare_occurrences(dataset)
        )
        df = df.where(~F.col(_HAS_RARE)).unionByName(rare_df, allowMissingColumns=True)
        totals = [
            F.col(_COMMON_SCORES)[i] + F.coalesce(F.col(SCORES)[i], F.lit(0.0))
            for i in range(self.numClasses)
        ]
        scores = F.when(column(self.getInputCol()).isNotNull(), F.array(*totals))
        return df.withColumn(SCORES, scores).drop(_HAS_RARE, _COMMON_SCORES)

    def _fetch_common_stages(self) -> list[Transformer]:
        """Build the common-term vectorizer and classifier, or return [] if too large to collect."""
        table = collect_if_small(self.table.where("common").drop("common"))
        if table is None:
            return []
        terms, *class_weights = table.sort_by("term").columns
        matrix = np.column_stack(class_weights)
        vectorizer = build_count_vectorizer(
            self.table.sparkSession, terms.to_pylist()
        ).setInputCol(_TERMS)
        outputs = {
            "rawPredictionCol": _COMMON_SCORES,
            "probabilityCol": "",
            "predictionCol": "",
        }
        classifier = build_softmax_classifier(matrix, matrix[0])._set(**outputs)
        return [vectorizer.setBinary(self.getOrDefault(self.binary)), classifier]

    def _with_common_scores(self, dataset: DataFrame) -> DataFrame:
        vectorizer, classifier = self._common_stages
        terms = F.coalesce(tokens(self.getInputCol()), F.array())
        has_rare = F.size(F.unwrap_udt(TERM_COUNTS)["indices"]) < F.size(
            F.array_distinct(_TERMS)
        )
        vectorized_df = vectorizer.transform(dataset.withColumn(_TERMS, terms))
        # explode blocks predicate pushdown on the flag, which would tokenize and vectorize again.
        flagged_df = vectorized_df.withColumn(_HAS_RARE, F.explode(F.array(has_rare)))
        scores = vector_to_array(F.col(_COMMON_SCORES)).alias(_COMMON_SCORES)
        passthrough_columns = map(quoted, [*dataset.columns, _HAS_RARE])
        return classifier.transform(flagged_df).select(*passthrough_columns, scores)

    def _rare_occurrences(self, dataset: DataFrame) -> DataFrame:
        """Return rare tokens per distinct text; token positions preserve repeats within a text."""
        terms = F.posexplode(self._counted(tokens(self.getInputCol()))).alias(
            "place", "term"
        )
        common_terms_df = F.broadcast(self.table.where("common").select("term"))
        occurrences_df = self._keyed(dataset).select(TEXT_KEY, terms)
        return occurrences_df.join(common_terms_df, "term", "left_anti").distinct()
