"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects a group's values in one task. This module counts each distinct value
first, then uses the cumulative counts to derive each value's rank range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordering import RangePartitionedOrder
from cardsieve.sources.scratch import materialize


def with_cumulative_rank(
    value_counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``last_rank`` to a table of distinct values and their counts ``n_equal``."""
    order = RangePartitionedOrder(value_counts, [value_col], by)
    return order.running_totals({"last_rank": F.col("n_equal")})


def value_at_rank(rank: Column, value_col: str) -> Column:
    """Aggregate the output of :func:`with_cumulative_rank` to the value at 1-based ``rank``."""
    contains_rank = (F.col("last_rank") - F.col("n_equal") < rank) & (
        rank <= F.col("last_rank")
    )
    return F.max(F.when(contains_rank, F.col(value_col)))


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named quantiles, using linear interpolation.

    ``value_col`` and the ``by`` columns must not contain nulls.
    """
    value_counts = materialize(
        df.groupBy(*by, value_col).agg(F.count("*").alias("n_equal"))
    )
    group_sizes = value_counts.groupBy(*by).agg(F.sum("n_equal").alias("n_values"))

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (F.col("n_values") - 1) + 1
        lower = value_at_rank(F.floor(rank), value_col)
        upper = value_at_rank(F.ceil(rank), value_col)
        weight = rank - F.floor(rank)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    ranked = with_cumulative_rank(value_counts, value_col, by).join(
        group_sizes, list(by)
    )
    quantile_exprs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*by, "n_values").agg(*quantile_exprs).drop("n_values")
