"""Recalibrate a model's intercept so the expected fraud count matches the observed count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.expressions import look_up
from cardsieve.functions.labels import LABEL, class_counts, is_valid_label
from cardsieve.functions.numbers import sigmoid, sum_if
from cardsieve.models.examples import class_totals, example_row_count
from cardsieve.models.fitting import GROUPS_PER_WAVE
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialized
from cardsieve.sources.tables import create_small_df

# Newton's method converges quadratically, so the remaining error is about the square of this step.
_STEP_TOLERANCE = 1e-4


def recalibrate_intercept(scored_df: DataFrame) -> DataFrame:
    """Find the ``intercept_shift`` that makes each dataset's probabilities sum to its fraud count.

    Only scored rows labelled 0 or 1 are used. The shift is null unless both classes are present.
    Datasets are solved together in shared passes over the row counts per distinct score.
    """
    require_columns(scored_df, "dataset_id", "log_odds", LABEL)
    score_counts = (
        scored_df.filter(is_valid_label())
        .groupBy("dataset_id", "log_odds")
        .agg(*class_counts())
    )
    with materialized(score_counts) as levels:
        summaries = levels.groupBy("dataset_id").agg(
            *class_totals(),
            F.sum(example_row_count()).alias("n_rows"),
            F.sum(example_row_count() * sigmoid(F.col("log_odds"))).alias(
                "expected_fraud"
            ),
            F.min("log_odds").alias("lowest"),
            F.max("log_odds").alias("highest"),
        )
        solvers = [_InterceptShiftSolver(summary) for summary in summaries.collect()]
        while active_solvers := [solver for solver in solvers if not solver.done]:
            _step_solvers(levels, active_solvers[:GROUPS_PER_WAVE])
    return create_small_df(
        scored_df.sparkSession,
        [
            {**solver.summary.asDict(), "intercept_shift": solver.shift}
            for solver in solvers
        ],
        "dataset_id bigint, n_rows bigint, n_fraud bigint, "
        "expected_fraud double, intercept_shift double",
    )


class _InterceptShiftSolver:
    """Bracketed Newton solver that falls back to bisection when progress is insufficient."""

    def __init__(self, summary: Row):
        self.summary = summary
        self.shift = None
        self.done = not (summary.n_fraud and summary.n_normal)
        if not self.done:
            observed_log_odds = math.log(summary.n_fraud / summary.n_normal)
            self.low = observed_log_odds - summary.highest
            self.high = observed_log_odds - summary.lowest
            self.shift = min(max(0.0, self.low), self.high)
            self.last_step = math.inf

    def advance(self, residual: float, slope: float) -> None:
        """Run one iteration. ``residual`` is expected minus observed frauds at the current shift."""
        if residual > 0:
            self.high = self.shift
        elif residual < 0:
            self.low = self.shift
        step = -residual / slope if slope > 0 else math.inf
        if (
            self.low <= self.shift + step <= self.high
            and abs(step) <= 0.9 * self.last_step
        ):
            self.done = abs(step) <= _STEP_TOLERANCE
        else:
            midpoint = self.low / 2 + self.high / 2
            step = 0.0 if residual == 0 else midpoint - self.shift
            self.done = not abs(step) > _STEP_TOLERANCE**2 or midpoint in (
                self.low,
                self.high,
            )
        self.shift, self.last_step = self.shift + step, abs(step)


def _step_solvers(levels: DataFrame, solvers: Sequence[_InterceptShiftSolver]) -> None:
    solvers_by_dataset = {solver.summary.dataset_id: solver for solver in solvers}
    shift = look_up(
        "dataset_id", {key: s.shift for key, s in solvers_by_dataset.items()}, "double"
    )
    shifted_df = require_and_drop_nulls(
        levels.withColumn("shifted", F.col("log_odds") + shift), "shifted"
    )
    shifted_log_odds = F.col("shifted")
    # Split each probability into 0 or 1 plus a signed tail, so rounding in the sum keeps tiny tails.
    tail = sigmoid(-F.abs(shifted_log_odds))
    is_positive = shifted_log_odds > 0
    integer_residual = sum_if(is_positive, example_row_count()) - F.sum("n_fraud")
    residual = integer_residual + F.sum(
        example_row_count() * F.when(is_positive, -tail).otherwise(tail)
    )
    slope = F.sum(example_row_count() * tail * (1 - tail))
    totals = shifted_df.groupBy("dataset_id").agg(residual, slope)
    for dataset_id, dataset_residual, dataset_slope in totals.collect():
        solvers_by_dataset[dataset_id].advance(dataset_residual, dataset_slope)
