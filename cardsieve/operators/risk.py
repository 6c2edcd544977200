"""Reports on scored transactions: the prediction table and per-customer risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import (
    FRAUD,
    FRAUD_NAME,
    LABEL,
    NORMAL_NAME,
    class_probability,
    is_fraud,
)
from cardsieve.functions.times import month_number, month_start
from cardsieve.operators.ordering import RangePartitionedOrder
from cardsieve.schema import has_column, require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialize

# Intermediate columns added by models and reports.
INTERMEDIATE_COLUMNS = (
    "features",
    "scaled_features",
    "rawPrediction",
    "probability",
    "not_fraud",
    "fraud",
    "log_odds",
    "fraud_probability",
)

# Means are rounded before ranking so that floating-point summation order does not break ties.
_RANKING_DECIMALS = 10


def prediction_table(scored: DataFrame) -> DataFrame:
    """Return every row with its prediction, dropping probabilities and intermediate columns."""
    return scored.drop(*INTERMEDIATE_COLUMNS)


def with_probability_percent(scored: DataFrame) -> DataFrame:
    """Add the class probabilities ``not_fraud`` and ``fraud`` as percentages; null if unscored."""
    probability = _fraud_probability(scored)
    return scored.withColumns(
        {"not_fraud": (1 - probability) * 100, "fraud": probability * 100}
    )


def customer_fraud_probability(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's scored row count and mean fraud probability, from 0 to 1."""
    return _aggregate_by_customer(
        scored, by, F.avg("fraud_probability").alias("fraud_probability")
    )


def customer_risk(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's mean ``not_fraud`` and ``fraud`` percentages, sorted by customer id.

    The report is empty if the model produced no probabilities.
    """
    means = with_probability_percent(customer_fraud_probability(scored, by))
    return means.drop("fraud_probability").orderBy(*by, "customer_id")


def risk_series(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`customer_risk` into two chart series indexed by ``category_no``."""
    numbered = RangePartitionedOrder(
        materialize(risk), ["customer_id"], by
    ).row_numbers("category_no")
    series_cols = [
        F.col("not_fraud").alias(NORMAL_NAME),
        F.col("fraud").alias(FRAUD_NAME),
    ]
    points = numbered.unpivot(
        [*by, "customer_id", "category_no"], series_cols, "series_name", "pct"
    )
    return points.select(*by, "customer_id", "series_name", "category_no", "pct")


def top_risk_customers(
    scored: DataFrame, count: int = 50, min_scored: int = 10
) -> DataFrame:
    """Return the top ``count`` customers by mean ``fraud``, among those with enough scored rows."""
    customers = _aggregate_by_customer(
        scored,
        (),
        (F.avg("fraud_probability") * 100).alias("fraud"),
        F.count_if(F.col("prediction") == FRAUD).alias("n_flagged"),
        F.count_if(is_fraud() & F.col("prediction").isNotNull()).alias("n_fraud"),
    )
    sort_cols = [F.round("fraud", _RANKING_DECIMALS).desc(), F.asc("customer_id")]
    top_customers = (
        customers.filter(F.col("n_scored") >= min_scored)
        .orderBy(*sort_cols)
        .limit(count)
    )
    risk_rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("risk_rank")
    return top_customers.select(
        "customer_id", risk_rank, "fraud", "n_scored", "n_flagged", "n_fraud"
    )


def daily_review_queue(scored: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's highest-risk customers, each with their riskiest transaction of that day.

    Rows are ranked by log odds, which remain distinguishable when probabilities saturate.
    """
    require_columns(scored, "tx_datetime", "row_id", "log_odds")
    ranking_struct = F.struct(
        (-F.col("log_odds")).alias("safety"), "row_id", "fraud_probability"
    )
    riskiest_tx = F.min(F.when(F.col("log_odds").isNotNull(), ranking_struct))
    with_date = scored.withColumn("tx_date", F.to_date("tx_datetime"))
    customers = _aggregate_by_customer(
        with_date, ["tx_date"], riskiest_tx.alias("worst")
    )
    # Spark pushes the limit down, so each task shuffles at most ``per_day`` rows for each day.
    risk_window = Window.partitionBy("tx_date").orderBy("worst.safety", "customer_id")
    queue_no = F.row_number().over(risk_window)
    queue = customers.withColumn("queue_no", queue_no).filter(
        F.col("queue_no") <= per_day
    )
    return queue.select(
        "tx_date",
        "queue_no",
        "customer_id",
        "worst.row_id",
        "worst.fraud_probability",
        "n_scored",
    )


def review_queue_precision(scored: DataFrame, per_day: int = 10) -> DataFrame:
    """Compute the customer-level precision and recall of :func:`daily_review_queue` for each day.

    Analysts can call only a limited number of customers a day, so this measures a model's practical
    value. ``n_victims`` counts all customers with a scored fraud that day, and ``n_caught`` counts
    those of them in the queue.
    """
    require_columns(scored, LABEL)
    frauds = require_and_drop_nulls(
        scored.filter(is_fraud()), "customer_id", "log_odds"
    )
    victims = frauds.select(
        F.to_date("tx_datetime").alias("tx_date"), "customer_id", LABEL
    )
    queued = daily_review_queue(scored, per_day).select(
        "tx_date", "customer_id", "queue_no"
    )
    is_queued = F.count("queue_no") > 0
    is_victim = F.count(LABEL) > 0
    daily_counts = (
        queued.unionByName(victims, allowMissingColumns=True)
        .groupBy("tx_date", "customer_id")
        .agg(is_queued.alias("is_queued"), is_victim.alias("is_victim"))
        .groupBy("tx_date")
        .agg(
            F.count_if("is_queued").alias("n_queued"),
            F.count_if("is_victim").alias("n_victims"),
            F.count_if(F.col("is_queued") & F.col("is_victim")).alias("n_caught"),
        )
    )
    return daily_counts.withColumns(
        {
            "precision_rate": F.try_divide("n_caught", "n_queued"),
            "recall_rate": F.try_divide("n_caught", "n_victims"),
        }
    )


def customer_risk_trend(scored: DataFrame) -> DataFrame:
    """Return each customer's monthly mean ``fraud``, with previous-month and cumulative means."""
    monthly = _aggregate_by_customer(
        scored.withColumn("month_start", month_start("tx_datetime")),
        ["month_start"],
        (F.sum("fraud_probability") * 100).alias("total"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")

    def mean_over_months(start: int, end: int) -> Column:
        frame = customer_window.rangeBetween(start, end)
        return F.sum("total").over(frame) / F.sum("n_scored").over(frame)

    return monthly.withColumn("month_no", month_number("month_start")).select(
        "customer_id",
        "month_start",
        "n_scored",
        (F.col("total") / F.col("n_scored")).alias("fraud"),
        mean_over_months(-1, -1).alias("previous_fraud"),
        mean_over_months(Window.unboundedPreceding, Window.currentRow).alias(
            "fraud_to_date"
        ),
    )


def _fraud_probability(scored: DataFrame) -> Column:
    """Return ``fraud_probability``, falling back to Spark ML's ``probability``, then to null."""
    if has_column(scored, "fraud_probability"):
        return F.col("fraud_probability")
    if has_column(scored, "probability"):
        return class_probability(FRAUD)
    return F.lit(None).cast("double")


def _aggregate_by_customer(
    scored: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``n_scored`` and ``agg_exprs`` for each non-null customer with a scored row.

    The aggregates must ignore unscored rows themselves; a filter would compute each score twice.
    """
    require_columns(scored, "customer_id", *by)
    df = require_and_drop_nulls(scored, "customer_id")
    df = df.withColumn("fraud_probability", _fraud_probability(scored))
    n_scored = F.count("fraud_probability").alias("n_scored")
    return (
        df.groupBy(*by, "customer_id")
        .agg(n_scored, *agg_exprs)
        .filter(F.col("n_scored") > 0)
    )
