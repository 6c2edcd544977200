"""Sessionization of each customer's rapid transactions into runs (bursts).

A run is summarized by its first and last timestamp, row count, total amount and maximum score.
These aggregates are mergeable, so runs from different batches can be combined without rereading
their transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import floor_divide
from cardsieve.functions.times import MICROS_PER_SECOND, epoch_micros, seconds_interval
from cardsieve.schema import require_and_drop_nulls

MAX_GAP_SECONDS = 600


def aggregate_time_buckets(
    scored_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each customer's scored rows into fixed time buckets that never span two runs.

    This reduces even hot customers to one row per bucket.
    """
    single_tx_runs = require_and_drop_nulls(
        scored_df, "customer_id", "fraud_probability"
    ).select(
        "customer_id",
        F.col("tx_datetime").alias("first_time"),
        F.col("tx_datetime").alias("last_time"),
        F.lit(1).alias("n_messages"),
        F.col("tx_amount").alias("total_amount"),
        F.col("fraud_probability").alias("max_probability"),
    )
    bucket = floor_divide(
        epoch_micros("first_time"), max_gap_seconds * MICROS_PER_SECOND
    )
    return _combine(single_tx_runs, bucket)


def merge_runs(runs: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge each customer's runs that overlap or are at most ``max_gap_seconds`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_time", "last_time"
    )
    max_prev_end = F.max("last_time").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.col("first_time") - max_prev_end > seconds_interval(max_gap_seconds)
    flagged_df = runs.withColumn("starts_anew", is_new_run)
    return _combine(flagged_df, F.count_if("starts_anew").over(customer_window))


def _combine(runs: DataFrame, run_no: Column) -> DataFrame:
    combined_df = (
        runs.withColumn("run_no", run_no)
        .groupBy("customer_id", "run_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_probability").alias("max_probability"),
        )
    )
    return combined_df.drop("run_no")
