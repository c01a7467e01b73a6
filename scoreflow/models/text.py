"""Linear text classifiers built from a table of coefficients.

The table has the columns `term`, `class_index` and `weight`, with the intercepts under the empty
term. A class's score is its intercept plus its weight for every token occurrence. The model adds
`TOKENS`, `rawPrediction` (the scores), `probability` (their softmax) and `prediction` (the
highest-scoring class, with ties going to the lowest index).
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession

from scoreflow.functions.text import tokens_sql
from scoreflow.models.config import PackageError
from scoreflow.models.term_table import INTERCEPT_TERM, TermTableModel, weights_by_term
from scoreflow.partitioning import MAX_BROADCAST_ROWS, collect_if_small

TOKENS = "_tokens"
TERM_COUNTS = "_term_counts"


def build_tokenizer(text_column: str) -> Transformer:
    """Build a pipeline stage that tokenizes `text_column` into `TOKENS`."""
    return SQLTransformer(
        statement=f"SELECT *, {tokens_sql(text_column)} {TOKENS} FROM __THIS__"
    )


def build_linear_text_model(
    text_column: str,
    weights: DataFrame,
    max_broadcast_weights: int = MAX_BROADCAST_ROWS,
) -> PipelineModel:
    """Build a pipeline that scores `text_column` with `weights`.

    Coefficients small enough to broadcast become standard MLlib stages, which score without a
    shuffle. Larger sets stay in a distributed table that is joined to the tokens.
    """
    table = collect_if_small(
        weights.select("term", "class_index", "weight"), max_broadcast_weights
    )
    if table is None:
        scoring_stages = [
            TermTableModel(weights_by_term(weights), inputCol=text_column)
        ]
    else:
        terms, matrix = _build_weight_matrix(table)
        vectorizer = build_count_vectorizer(weights.sparkSession, terms)
        scoring_stages = [vectorizer, build_softmax_classifier(matrix, matrix[0])]
    return PipelineModel([build_tokenizer(text_column), *scoring_stages])


def _build_weight_matrix(table: pa.Table) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary, intercept term first, and the term-by-class weight matrix."""
    if table.num_rows == 0:
        raise PackageError("a text classifier needs at least one weight")
    n_classes = pc.max(table["class_index"]).as_py() + 1
    # Tokens never contain spaces, so a term with a space can never match.
    table = table.filter(pc.invert(pc.match_substring(table["term"], " ")))
    terms = sorted({INTERCEPT_TERM, *pc.unique(table["term"]).to_pylist()})
    term_indices = pc.index_in(
        table["term"], pa.array(terms, table["term"].type)
    ).to_numpy()
    matrix = np.zeros((len(terms), n_classes))
    matrix[term_indices, table["class_index"].to_numpy()] = table["weight"].to_numpy()
    return terms, matrix


def build_count_vectorizer(
    spark: SparkSession, terms: list[str]
) -> CountVectorizerModel:
    """Build the stage that converts `TOKENS` to `TERM_COUNTS`, with `terms` as its vocabulary."""
    # `CountVectorizerModel.from_vocabulary` would call into the JVM once per term.
    vocabulary = spark._jvm.java.util.regex.Pattern.compile(" ").split(
        " ".join(terms), -1
    )
    vectorizer = CountVectorizerModel._create_from_java_class(
        "org.apache.spark.ml.feature.CountVectorizerModel", vocabulary
    )
    return vectorizer.setInputCol(TOKENS).setOutputCol(TERM_COUNTS)


def build_softmax_classifier(
    matrix: np.ndarray,
    intercepts: np.ndarray,
    model_class: type[LogisticRegressionModel] = LogisticRegressionModel,
) -> LogisticRegressionModel:
    """Build the stage that scores `TERM_COUNTS` with a term-by-class weight matrix."""
    # PySpark can fit or load this model, but has no constructor that takes its coefficients.
    n_terms, n_classes = matrix.shape
    classifier = model_class._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"linear_text_{uuid.uuid4().hex[:12]}",
        DenseMatrix(n_classes, n_terms, matrix.ravel()),
        DenseVector(intercepts),
        n_classes,
        True,
    )
    return classifier.setFeaturesCol(TERM_COUNTS)
