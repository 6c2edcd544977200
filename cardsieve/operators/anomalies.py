"""Unsupervised anomaly scoring of transactions against per-customer baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import is_finite, truncating_divide
from cardsieve.operators.ordering import RangePartitionedOrder, descending
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialize

HOURS_PER_DAY_PART = 4

# Keeps amount differences of about 10% or less from looking anomalous for low-variance customers.
MIN_LOG_STDDEV = 0.1


def anomaly_scores(transactions: DataFrame, prior_rows: float = 5.0) -> DataFrame:
    """Score and rank every transaction that has a timestamp and a finite amount.

    A customer's baseline is a normal distribution of their log amounts, and their share of rows in
    each four-hour bucket of the day. Baselines are leave-one-out, so an outlier cannot mask itself.
    They are smoothed toward the global baseline with a prior weight of ``prior_rows`` rows. New or
    unknown customers are scored against the global baseline alone.

    Returns ``usual_amount``, ``amount_deviation`` (a z-score), ``time_share``, their joint
    surprisal in nats as ``anomaly_score``, and ``anomaly_rank``, where 1 is the most anomalous.
    """
    require_columns(transactions, "row_id", "customer_id", "tx_datetime", "tx_amount")
    valid_df = require_and_drop_nulls(transactions, "tx_datetime").filter(
        is_finite("tx_amount")
    )
    base_cols = ["row_id", "customer_id", "tx_datetime", "tx_amount"]
    df = valid_df.select(
        *base_cols,
        F.log1p(F.abs("tx_amount")).alias("size"),
        truncating_divide(F.hour("tx_datetime"), HOURS_PER_DAY_PART)
        .cast("int")
        .alias("day_part"),
    )
    log_amount = F.col("size")
    day_part = F.col("day_part")
    day_part_cols = [f"part_{part}" for part in range(24 // HOURS_PER_DAY_PART)]
    features = {"sizes": log_amount, "squares": log_amount * log_amount}
    features |= {
        name: (day_part == part).cast("int") for part, name in enumerate(day_part_cols)
    }

    sums = [F.sum(feature).alias(name) for name, feature in features.items()]
    profiles_df = materialize(
        df.groupBy("customer_id").agg(F.count("*").alias("n_rows"), *sums)
    )
    means = [(F.sum(name) / F.sum("n_rows")).alias(name) for name in features]
    global_means = profiles_df.agg(*means).first()

    def smoothed_mean(name: str) -> Column:
        global_mean = F.lit(global_means[name])
        smoothed_sum = F.col(name) - features[name] + prior_rows * global_mean
        return F.coalesce(
            smoothed_sum / (F.col("n_rows") - 1 + prior_rows), global_mean
        )

    variance = F.greatest(
        smoothed_mean("squares") - smoothed_mean("sizes") ** 2, F.lit(MIN_LOG_STDDEV**2)
    )
    deviations_df = salted_join(
        df, profiles_df, ["customer_id"], "left", spread_by="row_id"
    ).select(
        *base_cols,
        F.expm1(smoothed_mean("sizes")).alias("usual_amount"),
        ((log_amount - smoothed_mean("sizes")) / F.sqrt(variance)).alias(
            "amount_deviation"
        ),
        F.get(F.array(*map(smoothed_mean, day_part_cols)), day_part).alias(
            "time_share"
        ),
    )
    anomaly_score = F.col("amount_deviation") ** 2 / 2 - F.log("time_share")
    scored_df = materialize(deviations_df.withColumn("anomaly_score", anomaly_score))
    return RangePartitionedOrder(
        scored_df, [descending("anomaly_score"), "row_id"]
    ).row_numbers("anomaly_rank")
