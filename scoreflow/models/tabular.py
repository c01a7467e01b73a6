"""Models over categorical and numeric features, built from given parameters rather than fitted.

Scoring is expressed in SQL, so it benefits from whole-stage code generation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.columns import quoted, sql_double
from scoreflow.models.config import PackageConfig, PackageError
from scoreflow.models.term_table import CategoryTable, weights_by_term
from scoreflow.partitioning import collect_if_small

NON_FINITE_ERROR = "a record with a NaN or infinite feature cannot be scored"

MAX_LITERAL_WEIGHTS = 10_000
"""Maximum number of weights inlined in the query plan. Above this, category weights are joined."""

_INTERCEPT = ("", "")


def build_sql_stage(**columns: str) -> Transformer:
    """Build a pipeline stage that adds columns defined by SQL expressions."""
    projections = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def build_threshold_model(feature: str, thresholds: Sequence[float]) -> PipelineModel:
    """Build a model that predicts how many of `thresholds` the `feature` meets or exceeds."""
    splits = [float("-inf"), *thresholds, float("inf")]
    return PipelineModel(
        [Bucketizer(splits=splits, inputCol=feature, outputCol="prediction")]
    )


class LinearWeights:
    """Coefficients of a linear model over the features declared in `config`.

    `rows` holds (class_index, feature, term, weight). The term is the category of a STRING feature
    and is empty for a numeric one; the intercept has an empty feature and term. A class's score is
    its intercept, plus weight times value for each numeric feature, plus the weight of each known
    category. A feature's category weights may instead be supplied as a DataFrame in `tables`.
    """

    def __init__(
        self,
        config: PackageConfig,
        rows: Iterable[tuple[int, str, str, float]],
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self._weights: dict[int, dict[tuple[str, str], float]] = defaultdict(dict)
        terms = defaultdict(set)
        for class_index, feature, term, weight in rows:
            self._weights[class_index][feature, term] = weight
            terms[feature].add(term)
        if not self._weights:
            raise PackageError("a linear model needs at least one weight")
        self.n_classes = max(self._weights) + 1
        self._numbers = config.numbers
        self._categories = {
            name: sorted(terms[name]) for name in config.strings if terms[name]
        }
        self._tables = tables or {}

    @classmethod
    def from_frame(
        cls,
        config: PackageConfig,
        weights: DataFrame,
        max_literals: int = MAX_LITERAL_WEIGHTS,
    ) -> LinearWeights:
        """Build from a DataFrame of any size. Inlined and joined weights predict identically."""
        weights = weights.select("class_index", "feature", "term", "weight")
        if (table := collect_if_small(weights, max_literals)) is not None:
            return cls(config, zip(*table.to_pydict().values()))
        feature = F.col("feature")
        max_class_index, categorical_features = weights.agg(
            F.max("class_index"),
            F.collect_set(F.when(feature.isin(config.strings), feature)),
        ).first()
        literal_rows = weights.where(
            feature.isin("", *config.numbers) & (F.col("term") == "")
        ).collect()
        tables = {
            name: weights_by_term(weights.where(feature == name), max_class_index + 1)
            for name in config.strings
            if name in categorical_features
        }
        return cls(config, [(max_class_index, *_INTERCEPT, 0.0), *literal_rows], tables)

    def classifier(self, skip_unusable: bool = False) -> PipelineModel:
        """Build a pipeline that predicts the highest-scoring class; ties go to the lowest index."""
        scores = ", ".join(self._score(index) for index in range(self.n_classes))
        scoring_stage = build_sql_stage(
            _scores=self._guarded(f"array({scores})"),
            prediction="double(array_position(_scores, array_max(_scores)) - 1)",
        )
        return PipelineModel([*self._preparation(skip_unusable), scoring_stage])

    def regressor(self, skip_unusable: bool = False) -> PipelineModel:
        """Build a pipeline that predicts the score of class 0."""
        scoring_stage = build_sql_stage(prediction=self._guarded(self._score(0)))
        return PipelineModel([*self._preparation(skip_unusable), scoring_stage])

    def _preparation(self, skip_unusable: bool) -> list[Transformer]:
        """Build the stages that look up categories and optionally drop invalid records."""
        mode = "skip" if skip_unusable else "keep"
        stages: list[Transformer] = [
            StringIndexerModel.from_labels(terms, name, f"_category_{index}", mode)
            for index, (name, terms) in enumerate(self._categories.items())
        ]
        stages += [
            CategoryTable(
                table, inputCol=name, outputCol=f"_weights_{index}", handleInvalid=mode
            )
            for index, (name, table) in enumerate(self._tables.items())
        ]
        if skip_unusable:
            finite_filter_sql = f"SELECT * FROM __THIS__ WHERE {self._finite()}"
            stages.append(SQLTransformer(statement=finite_filter_sql))
        return stages

    def _score(self, class_index: int) -> str:
        def format_weight(feature: str, term: str) -> str:
            return sql_double(self._weights[class_index].get((feature, term), 0.0))

        parts = [format_weight(*_INTERCEPT)]
        parts += [
            f"{format_weight(name, '')} * {quoted(name)}" for name in self._numbers
        ]
        for index, (name, terms) in enumerate(self._categories.items()):
            # An unknown category is indexed after the known ones and gets a weight of 0.
            literals = ", ".join(
                [*(format_weight(name, term) for term in terms), sql_double(0)]
            )
            parts.append(f"array({literals})[int(_category_{index})]")
        parts += [
            f"nvl(_weights_{index}[{class_index}], 0)"
            for index in range(len(self._tables))
        ]
        return " + ".join(parts)

    def _finite(self) -> str:
        checks = [
            f"abs(double({quoted(name)})) < double('inf')" for name in self._numbers
        ]
        return " AND ".join(checks) or "true"

    def _guarded(self, expression: str) -> str:
        return f"if({self._finite()}, {expression}, raise_error('{NON_FINITE_ERROR}'))"
