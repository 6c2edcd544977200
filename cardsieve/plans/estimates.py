"""Approximate aggregations over all stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import estimates
from cardsieve.plans.inputs import all_scores, transactions


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and terminal counts for each dataset, per month and overall."""
    return estimates.approx_active_customers(transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles for each month and label."""
    return estimates.approx_amount_quantiles(transactions(spark, data_dir))


def approx_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score thresholds for 1, 5, 10 and 50 alerts per 1,000 transactions."""
    return estimates.approx_alert_cutoffs(
        all_scores(spark, data_dir), by=["model_name"]
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 0.5% of all transactions or of all fraud."""
    return estimates.find_heavy_hitter_customers(transactions(spark, data_dir))


APPROX_HEAVY_CUSTOMERS_SQL = """
SELECT population, customer_id, count(*) AS approx_rows,
       sum(approx_rows) OVER (PARTITION BY population)::BIGINT AS n_total
FROM (SELECT customer_id, unnest(if(tx_fraud = 1, ['all', 'fraud'], ['all'])) AS population
      FROM card_transactions WHERE customer_id IS NOT NULL)
GROUP BY population, customer_id QUALIFY approx_rows * 200 >= n_total"""
