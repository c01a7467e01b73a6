"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that satisfy the token constraints and a rate ceiling, this
finds those closest to 1 in relative entropy. They are exponential tilts,
`min(ceiling, exp(a + b . x))`, with one Lagrange multiplier `a` per source, and one in `b` per
document feature `x` whose token-weighted mean is constrained. The multipliers are found by
minimising the convex dual with Newton's method.

The per-source block of the Hessian is diagonal, so the source multipliers stay in a DataFrame
regardless of their number. Only the Schur complement, with one row per mean constraint, is
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.llm.frames import ScratchSpace, add_global_rank, uniform
from scoreflow.llm.words import word_count
from scoreflow.storage import checkpoint_to_shared_folder

_TOLERANCE = 1e-7
_MAX_EVALUATIONS = 60
_BUCKETS = 256
_BUCKET_LEVELS = 3
# Maximum rows past a source's cutoff considered when greedily filling its remaining token budget.
_QUEUE_ROWS = 256


@dataclass(frozen=True)
class CorpusSpec:
    """The input columns that a mix reads from the documents table."""

    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"
    size_column: str | None = None
    """Token count column; defaults to the text's word count. Null or negative counts become 0."""

    @property
    def size(self) -> Column:
        if self.size_column is None:
            return word_count(self.text_column)
        return F.greatest(F.col(self.size_column).cast("long"), F.lit(0))

    @property
    def draw(self) -> Column:
        """Uniform draw for rounding, derived from the id and content so reruns are reproducible."""
        return uniform(
            F.lit("mix"), self.id_column, self.size_column or self.text_column
        )


@dataclass(frozen=True)
class Mix:
    """A solved mix. A document's copy count depends only on its own row and its source's row."""

    corpus: CorpusSpec
    ceiling: int
    means: Sequence[tuple[Column, float]]
    slopes: np.ndarray
    sources: DataFrame
    """(source, source_size, target), plus the multiplier `tilt` and the rounding columns."""

    @classmethod
    def solve(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        *,
        budget: float = 1.0,
        ceiling: int = 3,
        means: Sequence[tuple[Column, float]] = (),
        corpus: CorpusSpec = CorpusSpec(),
    ) -> Mix:
        """Allocate `budget` times the total token count to sources by `weights` (source, weight).

        Each target is capped at `ceiling` times its source's size, and the excess is redistributed
        by weight. Each (feature, mean) in `means` constrains that feature's token-weighted mean;
        null feature values are imputed with the mean. Infeasible constraints raise ValueError.

        Null is treated as a regular source. Sources with no positive weight or no tokens get no
        copies. Multiple weights for a source are summed, and empty input produces an empty mix.
        """
        if budget < 0 or ceiling < 1:
            raise ValueError(
                "the budget must not be negative, and the ceiling must be at least 1"
            )
        with ScratchSpace(documents.sparkSession) as scratch:
            mix = cls(corpus, ceiling, tuple(means), np.zeros(len(means)), weights)
            inputs = scratch.keep(documents.select(*mix._inputs()))
            targets = _compute_token_targets(inputs, weights, budget, ceiling, scratch)
            mix = _solve_sampling_rates(replace(mix, sources=targets), inputs, scratch)
            return replace(
                mix,
                sources=checkpoint_to_shared_folder(
                    _add_rounding_cutoffs(mix, inputs, scratch)
                ),
            )

    def copies(self, documents: DataFrame) -> DataFrame:
        """Add each row's `size`, `rate` and `copies`, and its source's `source_size` and `target`.

        Existing columns with these names are overwritten. `copies` is the rate rounded up or down
        so that each source's token count is within half a document of its target, usually closer.
        Rows with duplicate or null ids are only guaranteed to round the same way if their texts
        also match (or their sizes, when `size_column` is set).
        """
        added = ["size", "source_size", "target", "rate", "copies"]
        passthrough = [
            F.col("row")[name].alias(name) for name in documents.drop(*added).columns
        ]
        return self._decide(documents).select(*passthrough, *added)

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row repeated `copies` times and left unchanged."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return self._decide(documents).select("row", repeats).select("row.*")

    def _inputs(self) -> list[Column]:
        centered_features = [
            F.coalesce(feature.cast("double") - mean, F.lit(0.0))
            for feature, mean in self.means
        ]
        return [
            _null_safe_source_key(self.corpus.source_column),
            self.corpus.draw.alias("draw"),
            self.corpus.size.alias("size"),
            F.array(*centered_features).cast("array<double>").alias("x"),
        ]

    def _log_rate(self) -> Column:
        return F.col("tilt") + _dot("x", self.slopes)

    def _rated(self, inputs: DataFrame) -> DataFrame:
        """Join the source columns, then add the sampling `rate` and the round-up priority `turn`.

        Priorities follow Pareto sampling: a larger fractional rate gives a lower `turn`, and lower
        values are rounded up first.
        """
        rate = F.round(F.least(F.exp(self._log_rate()), F.lit(self.ceiling)), 9)
        rate = F.when(F.col("target") > 0, rate).otherwise(0.0)
        frac, draw = F.col("rate") % 1, F.col("draw")
        priority = F.try_divide(
            draw * (1 - frac), draw * (1 - frac) + frac * (1 - draw)
        )
        with_rates = inputs.join(self.sources, "source", "left").withColumn(
            "rate", rate
        )
        return with_rates.withColumn("turn", F.when(frac > 0, priority))

    def _decide(self, documents: DataFrame) -> DataFrame:
        with_rates = self._rated(
            documents.select(F.struct("*").alias("row"), *self._inputs())
        )
        rounds_up = (F.col("turn") < F.col("cutoff")) | F.array_contains(
            "late", F.col("turn")
        )
        copies = F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
        return with_rates.withColumn("copies", copies.cast("int"))


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Return (source, weight), repeating `cycle` over sources in code point order, nulls last."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    weight = F.lit([float(weight) for weight in cycle])[F.col("rank") % len(cycle)]
    with ScratchSpace(documents.sparkSession) as scratch:
        sources = add_global_rank(sources, F.asc_nulls_last("source"), scratch)
        return checkpoint_to_shared_folder(
            sources.select("source", weight.alias("weight"))
        )


def _null_safe_source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col(source_column).cast("string").alias("name")).alias("source")


def _dot(column: str, coefs: np.ndarray) -> Column:
    return sum(
        (F.col(column)[i] * coef for i, coef in enumerate(coefs.tolist())), F.lit(0)
    )


def _compute_token_targets(
    inputs: DataFrame,
    weights: DataFrame,
    budget: float,
    ceiling: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute (source, source_size, target) by water-filling.

    The level (tokens per unit of weight) is raised until no further source reaches its cap.
    """
    weights = weights.where("weight > 0").groupBy(_null_safe_source_key("source"))
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    sizes = inputs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.keep(sizes.join(weights, "source", "left").fillna(0.0, "weight"))
    weight = F.col("weight")
    cap = F.col("source_size") * float(ceiling)
    level = 0.0
    while True:
        capped = cap <= weight * level
        remaining = F.sum(
            F.col("source_size") * float(budget) - F.when(capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


@dataclass(frozen=True)
class _DualPoint:
    """The dual objective and Newton step evaluated at a given set of multipliers."""

    mix: Mix
    value: float
    error: float
    slope_step: np.ndarray

    @classmethod
    def at(cls, mix: Mix, strata: DataFrame, scratch: ScratchSpace) -> _DualPoint:
        dims = range(len(mix.means))
        x = F.col("x")
        size = F.col("size")
        target = F.col("target")
        pairs = [(i, j) for i in dims for j in dims]

        def sum_each(terms: list[Column]) -> Column:
            return F.array(*map(F.sum, terms)).cast("array<double>")

        log_excess = F.greatest(mix._log_rate() - math.log(mix.ceiling), F.lit(0.0))
        tokens = size * F.exp(mix._log_rate() - log_excess)
        # The dual has no curvature at the ceiling, so add a little to keep the Newton step finite.
        hessian_weight = tokens * F.when(log_excess > 0, 1e-3).otherwise(1.0)
        sources = scratch.keep(
            strata.join(mix.sources, "source")
            .groupBy("source", "source_size", "target", "tilt")
            .agg(
                (F.sum(tokens * (1 + log_excess)) - target * F.col("tilt")).alias(
                    "value"
                ),
                (F.sum(tokens) - target).alias("gradient"),
                F.sum(hessian_weight).alias("curvature"),
                sum_each([tokens * x[i] for i in dims]).alias("moments"),
                sum_each([tokens * F.abs(x[i]) for i in dims]).alias("spreads"),
                sum_each([hessian_weight * x[i] for i in dims]).alias("coupling"),
                sum_each([hessian_weight * x[i] * x[j] for i, j in pairs]).alias(
                    "products"
                ),
            )
        )
        gradient, curvature, coupling = map(
            F.col, ["gradient", "curvature", "coupling"]
        )
        moments = F.col("moments")
        products = F.col("products")
        schur_corrections = [coupling[i] * coupling[j] / curvature for i, j in pairs]
        objective, error, mean_errors, reduced_gradient, schur = sources.agg(
            F.sum("value"),
            F.max(F.abs(gradient) / target),
            F.array(
                *(
                    F.try_divide(F.sum(moments[i]), F.sum(F.col("spreads")[i]))
                    for i in dims
                )
            ),
            sum_each([moments[i] - coupling[i] * gradient / curvature for i in dims]),
            sum_each(
                [
                    products[i] - correction
                    for i, correction in enumerate(schur_corrections)
                ]
            ),
        ).first()
        if objective is None:
            return cls(replace(mix, sources=sources), 0.0, 0.0, mix.slopes)
        step = (
            -np.linalg.pinv(np.reshape(schur, (len(dims), len(dims))), 1e-12)
            @ reduced_gradient
        )
        error = max([error, *(abs(error or 0) for error in mean_errors)])
        return cls(replace(mix, sources=sources), objective, error, step)

    def stepped(self, step_size: float) -> Mix:
        """Return the mix with its multipliers updated by `step_size` times the Newton step.

        The per-source component is applied as a relative change in token count. This matches the
        standard step near the solution and avoids overshooting the exponential far from it.
        """
        source_step = F.log1p(
            F.greatest(-F.col("gradient") / F.col("curvature"), F.lit(-0.99))
        )
        step = source_step - _dot("coupling", self.slope_step) / F.col("curvature")
        tilt = (F.col("tilt") + step_size * step).alias("tilt")
        sources = self.mix.sources.select("source", "source_size", "target", tilt)
        return replace(
            self.mix,
            sources=sources,
            slopes=self.mix.slopes + step_size * self.slope_step,
        )


def _solve_sampling_rates(mix: Mix, inputs: DataFrame, scratch: ScratchSpace) -> Mix:
    """Run Newton's method from rates of 1, halving any step that increases the dual objective.

    The objective starts at the total token count and is bounded below by the entropy of any
    feasible rates, so falling below the minimum possible entropy proves infeasibility.
    """
    strata = scratch.keep(
        inputs.groupBy("source", "x").agg(F.sum("size").alias("size"))
    )
    initial_sources = mix.sources.where("target > 0").withColumn("tilt", F.lit(0.0))
    point = _DualPoint.at(replace(mix, sources=initial_sources), strata, scratch)
    step_size = 1.0
    min_entropy = point.value * min(0, mix.ceiling * (1 - math.log(mix.ceiling)))
    for _ in range(_MAX_EVALUATIONS):
        if point.error <= _TOLERANCE:
            tilted = mix.sources.join(
                point.mix.sources.select("source", "tilt"), "source", "left"
            )
            return replace(point.mix, sources=scratch.keep(tilted))
        if point.value < min_entropy - 1:
            break
        trial = _DualPoint.at(point.stepped(step_size), strata, scratch)
        is_better = trial.value <= point.value + 1e-12 * abs(point.value)
        point, step_size = (trial, 1.0) if is_better else (point, step_size / 2)
    raise ValueError("the prescribed means cannot be met together with the targets")


def _add_rounding_cutoffs(
    mix: Mix, inputs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each source's priority `cutoff`, and `late`, the additional priorities to round up.

    Rows are rounded up in priority (`turn`) order while they fit the token budget given by their
    fractional rates. This leaves a remainder (`rest`) smaller than one document, which is filled
    from rows at or past the cutoff.

    To avoid sorting a whole source, sizes are aggregated into `_BUCKETS` priority buckets. Only the
    first bucket that exceeds the budget is subdivided, until few priorities are left to sort.
    """
    size, remaining, priority = map(F.col, ["size", "rest", "turn"])
    candidates = scratch.keep(
        mix._rated(inputs)
        .where(priority.isNotNull())
        .groupBy("source", "turn")
        .agg(F.sum(size).alias("size"), F.sum(size * (F.col("rate") % 1)).alias("owed"))
    )
    cutoff_buckets = candidates.groupBy("source").agg(
        F.round(F.sum("owed")).alias("rest")
    )
    cutoff_buckets = scratch.keep(cutoff_buckets.withColumn("place", F.lit(0)))
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("place")) - size
    )
    buckets = [
        F.floor(priority * _BUCKETS**level) for level in range(_BUCKET_LEVELS + 1)
    ]
    for coarse, fine in pairwise([*buckets, priority]):
        cutoff_buckets = scratch.keep(
            candidates.withColumn("place", coarse)
            .join(cutoff_buckets, ["source", "place"])
            .groupBy("source", "rest", fine.alias("place"))
            .agg(F.sum(size).alias("size"))
            .withColumn("rest", remaining - preceding_size)
            .where((remaining >= 0) & (remaining < size))
            .drop("size")
        )
    cutoffs = cutoff_buckets.withColumnRenamed("place", "cutoff")
    is_eligible = (priority >= F.col("cutoff")) & (size > 0) & (size < 2 * remaining)
    extras = _select_extra_round_ups(
        candidates.join(cutoffs, "source").where(is_eligible), scratch
    )
    joined = mix.sources.join(cutoffs.drop("rest"), "source", "left").join(
        extras, "source", "left"
    )
    return joined.fillna(math.inf, "cutoff")


def _select_extra_round_ups(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (source, late): priorities of the candidates whose total size best matches `rest`.

    Uses the better of two strategies: the best-fitting single row, or a greedy pass that takes each
    row that still fits, followed by the best-fitting single row for the remainder.
    """
    size, remaining, priority, greedy_fill = map(
        F.col, ["size", "rest", "turn", "queue"]
    )

    def take_if_fits(acc: Column, row: Column) -> Column:
        residual = acc["left"] - row["size"]
        priorities = F.array_append(acc["turns"], row["turn"])
        updated = F.struct(residual.alias("left"), priorities.alias("turns"))
        return F.when(residual >= 0, updated).otherwise(acc)

    def make_plan(gap: Column, uses_greedy: bool, last_pick: Column) -> Column:
        fields = F.struct(
            F.coalesce(F.abs(gap), F.lit(math.inf)), F.lit(uses_greedy), last_pick
        )
        return fields.cast("struct<gap: double, takes_queue: boolean, last: double>")

    empty_array = F.array().cast("array<double>")
    initial = F.struct(remaining, empty_array).cast(
        "struct<left: double, turns: array<double>>"
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct(priority, size)))
    greedy_fills = scratch.keep(
        candidates.where(size <= remaining)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("source").orderBy(priority))
        )
        .where(F.col("place") <= _QUEUE_ROWS)
        .groupBy("source", remaining)
        .agg(F.aggregate(sorted_candidates, initial, take_if_fits).alias("queue"))
        .drop("rest")
    )
    is_unselected = ~F.array_contains(greedy_fill["turns"], priority)
    best_plan = F.least(
        make_plan(remaining - size, False, priority),
        make_plan(greedy_fill["left"], True, F.lit(None)),
        make_plan(F.when(is_unselected, greedy_fill["left"] - size), True, priority),
    )
    plans = (
        candidates.join(greedy_fills, "source", "left")
        .groupBy("source")
        .agg(F.min(best_plan).alias("way"))
    )
    greedy_picks = F.when(F.col("way.takes_queue"), greedy_fill["turns"]).otherwise(
        empty_array
    )
    extras = F.array_compact(F.array_append(greedy_picks, F.col("way.last")))
    return plans.join(greedy_fills, "source", "left").select(
        "source", extras.alias("late")
    )
