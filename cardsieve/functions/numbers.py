"""Numeric expressions that safely handle invalid amounts and empty groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice. Both support Parquet pushdown.
    """
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return truncating_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def trailing_count(
    count_col: str, window: WindowSpec, length: int, lag: int = 0
) -> Column:
    """Sum integer counts over a range of ``length`` units ending ``lag`` before the current row.

    Spark re-aggregates a sliding frame for every row. Subtracting two running sums is O(1) per row.
    """

    def cumulative_sum(end: int) -> Column:
        total = F.sum(count_col).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )
        return F.coalesce(total, F.lit(0))

    return cumulative_sum(-lag) - cumulative_sum(-lag - length)


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability. Saturates at exactly 0 and 1."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
