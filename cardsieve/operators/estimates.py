"""Sketch-based approximations of aggregates that would otherwise need a full-table shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, is_fraud
from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import month_key, month_start
from cardsieve.operators.skew import estimated_bytes
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.session import parallelism, run_concurrently

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A percentile's rank error is at most 1 / AMOUNT_ACCURACY of the group's row count.
AMOUNT_ACCURACY = 2000

# A cutoff's error relative to its alert budget is at most 1 / ALERT_CUTOFF_ACCURACY.
ALERT_CUTOFF_ACCURACY = 20

# Maximum input size per sketch task, which bounds the recomputation after a task failure.
BYTES_PER_SKETCH = 4 << 30


def approx_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers and terminals per dataset and month.

    Each row updates one HyperLogLog sketch per column. Dataset totals come from the union of the
    monthly sketches and are reported under the month ``all``.
    """
    source_cols = {"approx_customers": "customer_id", "approx_terminals": "terminal_id"}
    require_columns(transactions, "dataset_id", "tx_datetime", *source_cols.values())
    sketches = [
        F.hll_sketch_agg(column, HLL_LOG_REGISTERS).alias(name)
        for name, column in source_cols.items()
    ]
    monthly_df = transactions.groupBy(
        "dataset_id", month_start("tx_datetime").alias("month")
    ).agg(F.count("*").alias("n_rows"), *sketches)
    periods = F.explode(F.array_compact(F.array(month_key("month"), F.lit("all"))))
    return (
        monthly_df.withColumn("tx_month", periods)
        .groupBy("dataset_id", "tx_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_cols
            ),
        )
    )


def approx_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of finite amounts per month and label, without interpolation."""
    require_columns(transactions, "tx_datetime", LABEL, "tx_amount")
    valid_df = require_and_drop_nulls(transactions, "tx_datetime", LABEL).filter(
        is_finite("tx_amount")
    )
    amounts = F.percentile_approx(
        "tx_amount", [p / 100 for p in percentiles], AMOUNT_ACCURACY
    )
    agg_df = (
        _coalesce_for_sketches(valid_df)
        .groupBy(month_start("tx_datetime").alias("month"), LABEL)
        .agg(F.count("*").alias("n_rows"), amounts.alias("approx_amount"))
    )
    quantiles = _explode_results("quantile_pct", percentiles, "approx_amount")
    exploded_df = agg_df.select("month", LABEL, "n_rows", quantiles)
    return exploded_df.select(
        month_key("month").alias("tx_month"),
        LABEL,
        "quantile_pct",
        "n_rows",
        "approx_amount",
    )


def approx_alert_cutoffs(
    scored: DataFrame,
    per_thousand: Sequence[int] = (1, 5, 10, 50),
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the log-odds cutoff for each target number of alerts per thousand scored rows."""
    require_columns(scored, "log_odds", *by)
    accuracy = ALERT_CUTOFF_ACCURACY * 1000 // min(per_thousand)
    cutoffs = F.percentile_approx(
        "log_odds", [1 - n / 1000 for n in per_thousand], accuracy
    )
    agg_df = (
        _coalesce_for_sketches(scored)
        .groupBy(*by)
        .agg(F.count("log_odds").alias("n_scored"), cutoffs.alias("cutoff_log_odds"))
    )
    exploded_df = agg_df.select(
        *by,
        "n_scored",
        _explode_results("alerts_per_thousand", per_thousand, "cutoff_log_odds"),
    )
    return exploded_df.select(*by, "alerts_per_thousand", "n_scored", "cutoff_log_odds")


def find_heavy_hitter_customers(
    transactions: DataFrame, one_in_n: int = 200
) -> DataFrame:
    """Find customers with at least ``1 / one_in_n`` of the ``all`` or ``fraud`` population's rows.

    A frequent-items sketch yields a small candidate set with no false negatives. A second scan
    counts only those candidates, which gives exact counts without shuffling every customer ID.
    """
    require_columns(transactions, "customer_id", LABEL)
    valid_df = require_and_drop_nulls(transactions, "customer_id")
    populations = {"all": valid_df, "fraud": valid_df.filter(is_fraud())}

    def count_candidates(population: str) -> DataFrame:
        df = populations[population]
        (candidates,) = (
            _coalesce_for_sketches(df)
            .freqItems(["customer_id"], 0.8 / one_in_n)
            .first()
        )
        candidate = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
        counts_df = df.groupBy(candidate.alias("customer_id")).agg(
            F.count("*").alias("approx_rows")
        )
        # The global window is small: one row per candidate, plus one for all other customers.
        n_total = F.sum("approx_rows").over(Window.partitionBy()).alias("n_total")
        return counts_df.select(F.lit(population).alias("population"), "*", n_total)

    counts_df = reduce(
        DataFrame.union,
        run_concurrently(valid_df.sparkSession, count_candidates, populations),
    )
    is_heavy_hitter = F.col("approx_rows") * one_in_n >= F.col("n_total")
    return require_and_drop_nulls(counts_df, "customer_id").filter(is_heavy_hitter)


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce file splits to build fewer sketches, since one task merges a group's sketches."""
    n_partitions = max(
        parallelism(df.sparkSession), estimated_bytes(df) // BYTES_PER_SKETCH
    )
    return df.coalesce(n_partitions) if n_partitions < 2**31 else df


def _explode_results(key_col: str, keys: Sequence[int], results_col: str) -> Column:
    """Zip ``keys`` (as ``key_col``) with the array ``results_col`` and explode to a row per key."""
    return F.inline(F.arrays_zip(F.lit(list(keys)).alias(key_col), results_col))
