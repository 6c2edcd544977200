"""Batch fitting of multiple logistic regressions in a few shared passes over the data.

Spark ML fits one model at a time and runs a job for each of dozens of iterations. Per-dataset
models, cross-validation and backtests need many models with few features. Each pass here is
therefore a single ``groupBy`` that aggregates every model's loss, gradient and Hessian, followed by
a Newton update of the coefficients. This converges to the exact optimum in under ten passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.expressions import look_up
from cardsieve.functions.numbers import sigmoid, softplus
from cardsieve.models.examples import class_totals, example_row_count
from cardsieve.models.logistic import DEFAULT_FEATURES, LogisticModel, Term
from cardsieve.sources.scratch import materialized
from cardsieve.sources.tables import create_small_df

# Integer column identifying the training set that an example belongs to.
GROUP = "training_set"

# Limits the coefficients embedded in a pass's query plan. Remaining models run in later batches.
GROUPS_PER_WAVE = 256
MAX_PASSES = 100

# Convergence tolerance on a step's change to any row's log odds. The remaining error is its square.
_LAST_STEP = 1e-5
# Gradient tolerance. Perfect separation has no finite optimum, so only the gradient converges.
_FLAT_GRADIENT = 1e-10
_LOSS_NOISE = 1e-13


class NotConvergedError(ValueError):
    """Raised when the solver fails to converge. A small L2 penalty usually helps."""


@dataclass(frozen=True)
class Fit:
    """The result of fitting a model to one training set with one penalty."""

    group: int
    penalty: float
    n_fraud: int
    n_normal: int
    model: LogisticModel

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.n_fraud + self.n_normal


def fit_groups(
    examples: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    penalties: Sequence[float] = (0.0,),
    balanced: bool = False,
    start: LogisticModel | None = None,
) -> list[Fit]:
    """Fit one model per penalty for each training set in ``examples`` that has both classes.

    Features are scaled to unit sample standard deviation per training set, without centring;
    constant features get scale 0. The objective is mean log loss + ``penalty`` / 2 * the sum of
    squared weights, excluding the intercept. With ``balanced``, both classes have equal total
    weight. ``start`` warm-starts the solver from a similar model to reduce the number of passes.
    """
    input_cols = [f"x{i}" for i in range(len(features))]
    cast_cols = [
        F.col(feature).cast("double").alias(name)
        for feature, name in zip(features, input_cols)
    ]
    input_df = examples.select(
        F.col(GROUP).cast("long"), *cast_cols, "n_fraud", "n_normal"
    )
    with materialized(input_df) as staged_df:
        summaries = _summarize_training_sets(staged_df, input_cols)
        fits = []
        for batch_start in range(0, len(summaries), GROUPS_PER_WAVE):
            solvers = [
                _NewtonSolver(summary, penalty, balanced, start)
                for summary in summaries[batch_start : batch_start + GROUPS_PER_WAVE]
                for penalty in penalties
            ]
            _run(staged_df, input_cols, solvers)
            fits += [solver.result(features) for solver in solvers]
    return fits


def evaluate_fits(examples: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Evaluate each fit on the ``examples`` with the matching training set ID.

    Returns one row per fit with ``penalty``, ``n_train``, ``n_test``, ``n_fraud``, ``total_loss``
    (summed log loss) and ``expected_fraud`` (summed probability).
    """
    features = fits[0].model.features if fits else ()
    models_df = create_small_df(
        examples.sparkSession,
        [
            {
                GROUP: fit.group,
                "penalty": fit.penalty,
                "n_train": fit.n_rows,
                "coefficients": [
                    fit.model.intercept,
                    *(t.coefficient for t in fit.model.terms),
                ],
            }
            for fit in fits
        ],
        f"{GROUP} bigint, penalty double, n_train bigint, coefficients array<double>",
    )
    scored_df = examples.join(models_df, GROUP).withColumn("z", _log_odds(features))
    return scored_df.groupBy(GROUP, "penalty", "n_train").agg(
        F.sum(example_row_count()).alias("n_test"),
        F.sum("n_fraud").alias("n_fraud"),
        F.sum(_log_loss(F.col("n_fraud"), F.col("n_normal"))).alias("total_loss"),
        F.sum(example_row_count() * sigmoid(F.col("z"))).alias("expected_fraud"),
    )


class _NewtonSolver:
    """Newton solver for one model's unscaled coefficients, with the intercept at index 0.

    Uses backtracking: the step is halved until it no longer increases the loss.
    """

    def __init__(
        self, summary: Row, penalty: float, balanced: bool, start: LogisticModel | None
    ):
        self.summary = summary
        self.penalty = penalty
        self.n_rows = summary.n_fraud + summary.n_normal
        self.fraud_weight = 0.5 / summary.n_fraud if balanced else 1 / self.n_rows
        self.normal_weight = 0.5 / summary.n_normal if balanced else 1 / self.n_rows
        min_values = np.array(summary.lowest)
        max_values = np.array(summary.highest)
        self.varies = min_values < max_values
        self.largest = np.array([1.0, *np.maximum(-min_values, max_values)])
        self.variances = np.zeros(len(self.varies))

        # The intercept-only model and its loss have closed-form solutions.
        base_rate = summary.n_fraud * self.fraud_weight
        self.best = np.array([math.log(base_rate / (1 - base_rate)), *self.variances])
        self.best_loss = -base_rate * math.log(base_rate) - (
            1 - base_rate
        ) * math.log1p(-base_rate)
        self.trial = self.best
        if start is not None:
            coefficients = self.varies * [term.coefficient for term in start.terms]
            self.trial = np.array([start.intercept, *coefficients])
        self.has_moved = False
        self.done = False

    def request(self) -> dict:
        """Return the parameters for the next aggregation pass."""
        return {
            "coefficients": self.trial.tolist(),
            "means": self.summary.means,
            "fraud_weight": self.fraud_weight,
            "normal_weight": self.normal_weight,
        }

    def advance(self, aggregates: Row) -> None:
        """Update the trial coefficients using the aggregates computed at their current values."""
        variances = np.array(aggregates.spreads) / (self.n_rows - 1)
        self.variances = np.where(self.varies & np.isfinite(variances), variances, 0.0)
        ridge = self.penalty * np.array([0.0, *self.variances])
        loss = aggregates.loss + ridge @ self.trial**2 / 2
        if not loss <= self.best_loss + _LOSS_NOISE and not np.array_equal(
            self.trial, self.best
        ):
            self.trial = (self.trial + self.best) / 2 if self.has_moved else self.best
            return

        gradient = aggregates.gradient + ridge * self.trial
        hessian = np.zeros((len(ridge), len(ridge)))
        upper_indices = np.triu_indices_from(hessian)
        hessian[upper_indices] = hessian.T[upper_indices] = aggregates.curvature
        active = np.array([True, *(self.variances > 0)])
        step = np.zeros(len(active))
        step[active] = _solve_least_squares(
            (hessian + np.diag(ridge))[np.ix_(active, active)], -gradient[active]
        )

        self.best, self.best_loss, self.has_moved = self.trial, loss, True
        self.trial = self.best + step
        feature_scales = np.array(
            [1.0, *np.minimum(self.summary.typical, np.sqrt(self.variances))]
        )
        if np.abs(step) @ self.largest <= _LAST_STEP:
            self.best, self.done = self.trial, True
        else:
            self.done = np.all(
                np.abs(gradient[active]) <= _FLAT_GRADIENT * feature_scales[active]
            )

    def result(self, features: Sequence[str]) -> Fit:
        """Return the best fit found, with weights expressed for the scaled features."""
        intercept, *coefficients = self.best.tolist()
        stddevs = np.sqrt(self.variances).tolist()
        terms = tuple(
            Term(feature, 1 / stddev if stddev else 0.0, coefficient * stddev)
            for feature, coefficient, stddev in zip(features, coefficients, stddevs)
        )
        counts = self.summary.n_fraud, self.summary.n_normal
        return Fit(
            self.summary[GROUP], self.penalty, *counts, LogisticModel(intercept, terms)
        )


def _solve_least_squares(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Scale the system to a unit diagonal and solve by least squares to tolerate collinearity."""
    scales = np.sqrt(np.diag(matrix))
    scales[scales == 0] = 1.0
    solution, *_ = np.linalg.lstsq(
        matrix / np.outer(scales, scales), rhs / scales, rcond=1e-13
    )
    return solution / scales


def _log_odds(features: Sequence[str]) -> Column:
    coefficients = F.col("coefficients")
    products = (
        coefficients[i] * F.col(name) for i, name in enumerate(features, start=1)
    )
    return sum(products, coefficients[0])


def _log_loss(fraud_weight: Column, normal_weight: Column) -> Column:
    return fraud_weight * softplus(-F.col("z")) + normal_weight * softplus(F.col("z"))


def _summarize_training_sets(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect class counts and feature statistics for each training set that has both classes.

    ``typical`` is the geometric mean of the absolute values, a scale estimate robust to outliers.
    """
    feature_cols = [F.col(name) for name in features]
    row_count = example_row_count()

    def weighted_mean(value: Column) -> Column:
        return F.sum(row_count * value) / F.sum(F.when(value.isNotNull(), row_count))

    def geometric_mean(value: Column) -> Column:
        return F.coalesce(F.exp(weighted_mean(F.log(F.abs(value)))), F.lit(1.0))

    agg_fns = {
        "means": weighted_mean,
        "lowest": F.min,
        "highest": F.max,
        "typical": geometric_mean,
    }
    summary_df = examples.groupBy(GROUP).agg(
        *class_totals(),
        *(F.array(*map(fn, feature_cols)).alias(name) for name, fn in agg_fns.items()),
    )
    trainable_df = summary_df.filter((F.col("n_fraud") > 0) & (F.col("n_normal") > 0))
    return sorted(trainable_df.collect(), key=lambda summary: summary[GROUP])


def _run(
    examples: DataFrame, features: Sequence[str], solvers: Sequence[_NewtonSolver]
) -> None:
    fraud_weight = F.col("n_fraud") * F.col("fraud_weight")
    normal_weight = F.col("n_normal") * F.col("normal_weight")
    log_odds = _log_odds(features)
    probabilities = {"p": sigmoid(F.col("z")), "q": sigmoid(-F.col("z"))}
    derivatives = {
        "slope": normal_weight * F.col("p") - fraud_weight * F.col("q"),
        "bend": (fraud_weight + normal_weight) * F.col("p") * F.col("q"),
    }
    design_cols = [F.lit(1.0), *map(F.col, features)]
    col_pairs = combinations_with_replacement(design_cols, 2)
    deviations = [F.col(name) - F.col("means")[i] for i, name in enumerate(features)]
    agg_exprs = [
        F.sum(_log_loss(fraud_weight, normal_weight)).alias("loss"),
        F.array(*(F.sum(F.col("slope") * x) for x in design_cols)).alias("gradient"),
        F.array(*(F.sum(F.col("bend") * x * y) for x, y in col_pairs)).alias(
            "curvature"
        ),
        F.array(*(F.sum(example_row_count() * dev * dev) for dev in deviations)).alias(
            "spreads"
        ),
    ]
    trial_schema = (
        "array<struct<search_no int, coefficients array<double>, means array<double>, "
        "fraud_weight double, normal_weight double>>"
    )
    for _ in range(MAX_PASSES):
        trials = defaultdict(list)
        for solver_idx, solver in enumerate(solvers):
            if not solver.done:
                trials[solver.summary[GROUP]].append(
                    {"search_no": solver_idx, **solver.request()}
                )
        if not trials:
            return
        trial_df = examples.select("*", F.inline(look_up(GROUP, trials, trial_schema)))
        trial_df = (
            trial_df.withColumn("z", log_odds)
            .withColumns(probabilities)
            .withColumns(derivatives)
        )
        for aggregates in trial_df.groupBy("search_no").agg(*agg_exprs).collect():
            solvers[aggregates.search_no].advance(aggregates)
    if unconverged := sorted(
        {solver.summary[GROUP] for solver in solvers if not solver.done}
    ):
        raise NotConvergedError(
            f"training sets {unconverged} have no fit after {MAX_PASSES} passes"
        )
