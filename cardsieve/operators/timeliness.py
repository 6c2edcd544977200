"""Latency and data quality metrics for feed messages and transaction verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL
from cardsieve.functions.numbers import is_finite, percentage
from cardsieve.functions.times import seconds_interval
from cardsieve.operators.versions import VERDICT_ORDER
from cardsieve.schema import require_columns, require_and_drop_nulls

LATE_AFTER_SECONDS = 3600


def is_late() -> Column:
    """Flag messages received over an hour after their transaction, too late to raise an alert."""
    return F.col("received_at") - F.col("tx_datetime") > seconds_interval(
        LATE_AFTER_SECONDS
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Count distinct, duplicate, late, future-dated and unscorable messages per received date."""
    message_cols = ["message_id", "received_at", "tx_datetime", "tx_amount"]
    require_columns(feed, *message_cols)
    is_scorable = F.col("tx_datetime").isNotNull() & is_finite("tx_amount")
    message_counts = feed.groupBy(message_cols).count()
    return message_counts.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count("*").alias("n_messages"),
        F.sum(F.col("count") - 1).alias("n_copies"),
        F.count_if(is_late()).alias("n_late"),
        F.count_if(F.col("tx_datetime") > F.col("received_at")).alias("n_future"),
        (F.count("*") - F.count_if(is_scorable)).alias("n_unscorable"),
    )


def verdict_delays(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Count transactions by their first non-null verdict and its delay in calendar days.

    ``cumulative_pct`` shows how long a month's labels take to become complete enough for training.
    """
    valid_transactions = require_and_drop_nulls(
        transactions, "transaction_id", "tx_datetime"
    )
    tx_times = valid_transactions.groupBy("transaction_id").agg(
        F.min("tx_datetime").alias("tx_datetime")
    )
    verdicts_by_tx = require_and_drop_nulls(reports, LABEL).groupBy("transaction_id")
    first_verdicts = verdicts_by_tx.agg(
        F.min(F.struct(*VERDICT_ORDER, LABEL)).alias("first")
    )
    delay = F.datediff("first.reported_at", "tx_datetime").alias("delay_days")
    tx_delays = tx_times.join(first_verdicts, "transaction_id").select(
        f"first.{LABEL}", delay
    )
    counts = tx_delays.groupBy(LABEL, "delay_days").agg(
        F.count("*").alias("n_transactions")
    )
    verdict_window = Window.partitionBy(LABEL)
    total = F.sum("n_transactions")
    running_total = total.over(verdict_window.orderBy("delay_days"))
    return counts.withColumn(
        "cumulative_pct", percentage(running_total, total.over(verdict_window))
    )
