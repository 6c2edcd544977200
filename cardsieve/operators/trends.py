"""Fraud trends by month, hour of the week and terminal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, is_fraud
from cardsieve.functions.numbers import (
    is_finite,
    percentage,
    truncating_divide,
    sum_if,
    trailing_count,
)
from cardsieve.functions.times import epoch_days, month_key, month_number, month_start
from cardsieve.operators.features import with_time_features
from cardsieve.schema import require_columns, require_and_drop_nulls

HOURS_PER_WEEK = 7 * 24


def monthly_fraud_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly volume, fraud rate, losses, previous-month rate and cumulative fraud count."""
    require_columns(transactions, "tx_datetime", "tx_amount", LABEL)
    monthly = (
        require_and_drop_nulls(transactions, "tx_datetime")
        .groupBy(month_start("tx_datetime").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *_label_counts(),
            sum_if(is_fraud() & is_finite("tx_amount"), F.col("tx_amount")).alias(
                "fraud_amount"
            ),
        )
        .withColumns(
            {"fraud_pct": _fraud_pct(), "month_no": month_number("month_start")}
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("month_no")
    return monthly.select(
        "month_start",
        month_key("month_start").alias("tx_month"),
        "n_rows",
        "n_labelled",
        "n_fraud",
        "fraud_pct",
        "fraud_amount",
        F.max("fraud_pct")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_pct"),
        F.sum("n_fraud").over(month_window).alias("n_fraud_to_date"),
    )


def fraud_by_weekday_hour(transactions: DataFrame) -> DataFrame:
    """Return the fraud rate and its ``lift`` over the overall rate for all 168 hours of the week."""
    group_cols = ["tx_weekday", "tx_hour"]
    labelled = with_time_features(
        require_and_drop_nulls(transactions, "tx_datetime", LABEL)
    )
    hour_grid = transactions.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        truncating_divide(F.col("id"), 24).cast("int").alias("tx_weekday"),
        (F.col("id") % 24).cast("int").alias("tx_hour"),
    )
    counts = hour_grid.join(
        labelled.groupBy(*group_cols).agg(*_label_counts()), group_cols, "left"
    ).fillna(0)
    global_window = Window.partitionBy()
    overall_pct = percentage(
        F.sum("n_fraud").over(global_window), F.sum("n_labelled").over(global_window)
    )
    lift = F.try_divide(_fraud_pct(), overall_pct)
    return counts.withColumns({"fraud_pct": _fraud_pct(), "lift": lift})


def terminal_fraud_windows(transactions: DataFrame, n_days: int = 28) -> DataFrame:
    """Return the rolling ``n_days`` fraud rate and victim count for each day a terminal was used.

    Each fraud opens an interval that ends when it leaves the window or at the customer's next fraud
    at that terminal. A running sum of +1 per start and -1 per end gives the exact distinct victim
    count without collecting customer ids. Each window partition has one row per day, regardless of
    the terminal's volume.
    """
    require_columns(transactions, "terminal_id", "tx_datetime", LABEL, "customer_id")
    df = require_and_drop_nulls(transactions, "terminal_id", "tx_datetime", LABEL)
    df = df.withColumn("day", epoch_days("tx_datetime"))

    frauds = require_and_drop_nulls(df.filter(is_fraud()), "customer_id")
    next_fraud_day = F.lead("day").over(
        Window.partitionBy("terminal_id", "customer_id").orderBy("day")
    )
    victim_deltas = (
        frauds.select("terminal_id", "customer_id", "day")
        .distinct()
        .withColumn("end", F.least(next_fraud_day, F.col("day") + n_days))
        .selectExpr("terminal_id", "stack(2, day, 1, end, -1) AS (day, victim_change)")
    )
    daily_counts = (
        df.select("terminal_id", "day", LABEL)
        .unionByName(victim_deltas, allowMissingColumns=True)
        .groupBy("terminal_id", "day")
        .agg(
            *_label_counts(),
            F.coalesce(F.sum("victim_change"), F.lit(0)).alias("victim_change"),
        )
    )
    terminal_window = Window.partitionBy("terminal_id").orderBy("day")
    rolling_counts = daily_counts.select(
        "terminal_id",
        F.date_from_unix_date("day").alias("tx_date"),
        (F.col("n_labelled") > 0).alias("was_used"),
        trailing_count("n_labelled", terminal_window, n_days).alias("n_labelled"),
        trailing_count("n_fraud", terminal_window, n_days).alias("n_fraud"),
        F.sum("victim_change").over(terminal_window).alias("n_victims"),
    )
    return (
        rolling_counts.filter("was_used")
        .drop("was_used")
        .withColumn("fraud_pct", _fraud_pct())
    )


def _label_counts() -> list[Column]:
    return [F.count(LABEL).alias("n_labelled"), F.count_if(is_fraud()).alias("n_fraud")]


def _fraud_pct() -> Column:
    return percentage(F.col("n_fraud"), F.col("n_labelled"))
