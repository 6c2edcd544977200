"""Rolling aggregates of the customer's recent activity for each transaction.

A sliding window processes each customer in one task and re-aggregates the frame for every row.
That is cheapest for typical customers but does not scale to hot keys, which use a separate plan.
Neither plan subtracts running sums, so a huge amount cannot cause precision loss in windows that
do not contain it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import MICROS_PER_DAY, epoch_hours, epoch_micros
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialize

HOT_CUSTOMER_ROWS = 1000

HISTORY_FEATURES = ("last_day_share", "amount_above_usual")

_SUM_COLUMNS = ("n", "total")


def customer_spend_windows(
    transactions: DataFrame,
    periods: Sequence[int] = (1, 7, 30),
    busy_rows: int = HOT_CUSTOMER_ROWS,
) -> DataFrame:
    """Compute the customer's rolling ``d``-day count ``n_<d>d`` and mean amount ``mean_<d>d``.

    For a row at time ``t``, the window is ``(t - d * 24 hours, t]``, including all rows with the
    same timestamp. Rows without a customer, a timestamp or a finite amount are dropped.
    ``busy_rows`` is the hot-key threshold; it affects only the plan, not the result.
    """
    require_columns(transactions, "row_id", "customer_id", "tx_datetime", "tx_amount")
    valid_df = require_and_drop_nulls(
        transactions, "customer_id", "tx_datetime"
    ).filter(is_finite("tx_amount"))
    df = valid_df.select("row_id", "customer_id", "tx_datetime", "tx_amount")

    counts_df = df.groupBy("customer_id").count()
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") > busy_rows).drop("count")
    )
    regular_df = salted_join(
        df, hot_keys_df, ["customer_id"], "left_anti", spread_by="row_id"
    )
    hot_df = salted_join(
        df, hot_keys_df, ["customer_id"], "left_semi", spread_by="row_id"
    )
    regular_sums_df = _sliding_window_sums(regular_df, periods)
    hot_sums_df = _bucketed_window_sums(materialize(hot_df), periods)

    output_cols = [
        "row_id",
        "customer_id",
        *(f"n_{d}d" for d in periods),
        *(
            (F.col(f"total_{d}d") / F.col(f"n_{d}d")).alias(f"mean_{d}d")
            for d in periods
        ),
    ]
    return regular_sums_df.select(output_cols).union(hot_sums_df.select(output_cols))


def with_history_features(transactions: DataFrame) -> DataFrame:
    """Add ``HISTORY_FEATURES``, dropping rows for which they cannot be computed.

    The features are the ratio of the customer's 1-day to 30-day transaction count, and the
    log-scale difference between the amount and their 30-day mean. They use no labels or future rows.
    """
    windows_df = customer_spend_windows(transactions, periods=(1, 30)).drop(
        "customer_id"
    )
    features = [
        F.col("n_1d") / F.col("n_30d"),
        F.log1p(F.abs("tx_amount")) - F.log1p(F.abs("mean_30d")),
    ]
    feature_cols = [
        feature.alias(name) for feature, name in zip(features, HISTORY_FEATURES)
    ]
    return transactions.join(windows_df, "row_id").select(
        *transactions.columns, *feature_cols
    )


def _sliding_window_sums(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("moment")
    sums = {}
    for d in periods:
        period_window = customer_window.rangeBetween(
            1 - d * MICROS_PER_DAY, Window.currentRow
        )
        sums[f"n_{d}d"] = F.count("*").over(period_window)
        sums[f"total_{d}d"] = F.sum("tx_amount").over(period_window)
    return df.withColumn("moment", epoch_micros("tx_datetime")).withColumns(sums)


def _bucketed_window_sums(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute window sums from full hourly buckets plus the partial hour at each end.

    Each window partition is limited to one hour of a customer's distinct timestamps, or to one row
    per hour.
    """
    key_cols = ["customer_id", "tx_datetime"]
    timestamp_sums_df = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n"), F.sum("tx_amount").alias("total"))
        .withColumn("hour", epoch_hours("tx_datetime"))
    )
    full_hours_df = _full_hour_sums(timestamp_sums_df, periods)
    subtotals_df = _partial_hour_sums(timestamp_sums_df, periods).join(
        full_hours_df, ["customer_id", "hour"]
    )
    sums = [
        (F.col(f"end_{name}_{d}") + F.coalesce(f"whole_{name}_{d}", F.lit(0))).alias(
            f"{name}_{d}d"
        )
        for d in periods
        for name in _SUM_COLUMNS
    ]
    return salted_join(
        df, subtotals_df.select(*key_cols, *sums), key_cols, spread_by="row_id"
    )


def _full_hour_sums(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    hourly_df = df.groupBy("customer_id", "hour").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("hour")
    sums = [
        F.sum(name)
        .over(customer_window.rangeBetween(1 - 24 * d, -1))
        .alias(f"whole_{name}_{d}")
        for d in periods
        for name in _SUM_COLUMNS
    ]
    return hourly_df.select("customer_id", "hour", *sums)


def _partial_hour_sums(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Sum the current hour up to each timestamp, plus the remainder of each window's first hour.

    The latter is computed with a marker row at the window start, which adds nothing to the sums.
    """
    days_back = F.col("days_back")
    exploded_df = df.withColumn(
        "days_back", F.explode(F.lit([0, *periods]))
    ).withColumns(
        {
            "marked_hour": F.col("hour") - days_back * 24,
            "marked_moment": epoch_micros("tx_datetime") - days_back * MICROS_PER_DAY,
        }
    )
    hour_window = Window.partitionBy("customer_id", "marked_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = hour_window.orderBy("marked_moment")
    desc_window = hour_window.orderBy(F.desc("marked_moment"), F.desc("days_back"))

    def partial_sum(name: str) -> Column:
        tx_sum = F.sum(F.when(days_back == 0, F.col(name)))
        return F.when(days_back == 0, tx_sum.over(asc_window)).otherwise(
            tx_sum.over(desc_window)
        )

    partial_sums_df = exploded_df.withColumns(
        {name: partial_sum(name) for name in _SUM_COLUMNS}
    )
    sums = [
        F.sum(F.when(days_back.isin(0, d), F.col(name))).alias(f"end_{name}_{d}")
        for d in periods
        for name in _SUM_COLUMNS
    ]
    return partial_sums_df.groupBy("customer_id", "hour", "tx_datetime").agg(*sums)
