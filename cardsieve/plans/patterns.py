"""Fraud pattern analysis: time trends, cross-customer links and per-customer anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import anomalies, cases, terminals, trends
from cardsieve.plans.inputs import SQL_N_FRAUD, transactions


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly transaction volume, fraud rate and fraud losses across all datasets."""
    return trends.monthly_fraud_trend(transactions(spark, data_dir))


MONTHLY_FRAUD_TREND_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', tx_datetime)::DATE AS month_start,
           strftime(month_start, '%m-%Y') AS tx_month, count(*) AS n_rows,
           count(tx_fraud) AS n_labelled, {SQL_N_FRAUD} AS n_fraud,
           100 * n_fraud / nullif(n_labelled, 0) AS fraud_pct,
           coalesce(sum(tx_amount) FILTER (tx_fraud = 1 AND isfinite(tx_amount)), 0) AS fraud_amount
    FROM card_transactions WHERE tx_datetime IS NOT NULL GROUP BY month_start)
SELECT now.*, before.fraud_pct AS previous_pct,
       sum(now.n_fraud) OVER (ORDER BY now.month_start)::BIGINT AS n_fraud_to_date
FROM monthly now
LEFT JOIN monthly before ON before.month_start = now.month_start - INTERVAL 1 MONTH"""


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by weekday and hour, the basis of the model's time features."""
    return trends.fraud_by_weekday_hour(transactions(spark, data_dir))


FRAUD_BY_WEEKDAY_HOUR_SQL = f"""
SELECT (slot // 24)::INT AS tx_weekday, (slot % 24)::INT AS tx_hour, count(tx_fraud) AS n_labelled,
       {SQL_N_FRAUD} AS n_fraud, 100 * n_fraud / nullif(n_labelled, 0) AS fraud_pct,
       fraud_pct * sum(n_labelled) OVER () / nullif(100 * sum(n_fraud) OVER (), 0) AS lift
FROM range(168) week(slot)
LEFT JOIN card_transactions ON slot = (isodow(tx_datetime) - 1) * 24 + hour(tx_datetime)
GROUP BY slot"""


def linked_fraud_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cases, linking those defrauded at one terminal in the same month."""
    return cases.linked_fraud_groups(transactions(spark, data_dir))


def points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose customers had significant excess fraud elsewhere the next month."""
    return terminals.points_of_compromise(transactions(spark, data_dir))


POINTS_OF_COMPROMISE_SQL = """
WITH dated AS (
    SELECT *, date_trunc('month', tx_datetime)::DATE AS month_start FROM card_transactions
    WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_datetime IS NOT NULL),
visits AS (
    SELECT DISTINCT terminal_id, month_start, customer_id,
           EXISTS (FROM dated later WHERE later.tx_fraud = 1 AND later.customer_id = v.customer_id
                   AND later.month_start = v.month_start + INTERVAL 1 MONTH
                   AND later.terminal_id <> v.terminal_id) AS hit
    FROM dated v WHERE tx_fraud = 0),
counts AS (
    SELECT terminal_id, month_start, rate, count(*) AS n, count(*) FILTER (hit) AS k
    FROM (SELECT *, avg(hit::INT) OVER (PARTITION BY month_start) AS rate FROM visits)
    GROUP BY ALL HAVING k > n * rate)
SELECT terminal_id, month_start, n AS n_customers, k AS n_victims, n * rate AS expected_victims,
       (k - n * rate) / sqrt(n * rate * (1 - rate)) AS excess,
       (n * rate / k) ** k * (n * (1 - rate) / greatest(n - k, 1)) ** (n - k) AS p_value
FROM counts WHERE p_value <= 0.01"""


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible refund fraud: refunds to customers with no prior purchase at that terminal."""
    return terminals.unbacked_refunds(transactions(spark, data_dir))


UNBACKED_REFUNDS_SQL = """
WITH usable AS (
    SELECT * FROM card_transactions WHERE isfinite(tx_amount)
    AND customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_datetime IS NOT NULL)
SELECT * FROM usable refund WHERE tx_amount < 0 AND NOT EXISTS (
    FROM usable WHERE tx_amount > 0 AND tx_datetime <= refund.tx_datetime
    AND customer_id = refund.customer_id AND terminal_id = refund.terminal_id)"""


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by how anomalous their amount and time are for the customer."""
    return anomalies.anomaly_scores(transactions(spark, data_dir))
