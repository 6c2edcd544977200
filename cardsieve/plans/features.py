"""Queries for transaction-level features and rolling customer and terminal aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.times import TIME_FEATURES
from cardsieve.models.logistic import TERM_NAMES
from cardsieve.operators import activity, terminals, trends
from cardsieve.operators.features import (
    with_time_features,
    with_tx_date,
    with_tx_month,
    scale_to_unit_stddev,
)
from cardsieve.plans.inputs import SQL_N_FRAUD, sql_with_features, transactions

SQL_TIME_FEATURES = """
       hour(tx_datetime)::INT AS tx_hour, (isodow(tx_datetime) - 1)::INT AS tx_weekday,
       (tx_weekday >= 5)::INT AS tx_is_weekend, (tx_hour <= 6)::INT AS tx_is_night"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's date, month key and time features."""
    df = with_tx_date(with_tx_month(with_time_features(transactions(spark, data_dir))))
    return df.select("row_id", "tx_date", "tx_month", *TIME_FEATURES)


TIME_FEATURES_SQL = f"""
SELECT row_id, tx_datetime::DATE AS tx_date, strftime(tx_datetime, '%m-%Y') AS tx_month,
       {SQL_TIME_FEATURES}
FROM card_transactions"""


def rows_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with the timestamp replaced by a date."""
    return with_tx_date(transactions(spark, data_dir))


ROWS_WITH_DATES_SQL = """
SELECT * RENAME (tx_datetime AS tx_date)
FROM (SELECT * REPLACE (tx_datetime::DATE AS tx_datetime) FROM card_transactions)"""


def rows_with_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with their month key."""
    return with_tx_month(transactions(spark, data_dir))


ROWS_WITH_MONTHS_SQL = (
    "SELECT *, strftime(tx_datetime, '%m-%Y') AS tx_month FROM card_transactions"
)


def rows_with_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with time features added for model input."""
    return with_time_features(transactions(spark, data_dir))


ROWS_WITH_TIME_FEATURES_SQL = f"SELECT *, {SQL_TIME_FEATURES} FROM card_transactions"


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the model's features to unit standard deviation, dropping incomplete rows."""
    scaled_names = {feature: f"scaled_{name}" for feature, name in TERM_NAMES.items()}
    scaled = scale_to_unit_stddev(
        with_time_features(transactions(spark, data_dir)), scaled_names
    )
    return scaled.select("row_id", *scaled_names.values())


SCALED_FEATURES_SQL = f"""
SELECT row_id,
       coalesce(tx_amount / nullif(stddev_samp(tx_amount) OVER (), 0), 0) AS scaled_amount,
       coalesce(weekend / nullif(stddev_samp(weekend) OVER (), 0), 0) AS scaled_weekend,
       coalesce(night / nullif(stddev_samp(night) OVER (), 0), 0) AS scaled_night
FROM {sql_with_features()} WHERE complete"""


def customer_spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's rolling 1, 7 and 30-day count and mean amount at each transaction."""
    return activity.customer_spend_windows(transactions(spark, data_dir))


CUSTOMER_SPEND_WINDOWS_SQL = f"""
SELECT row_id, customer_id,
       count(*) OVER d1 AS n_1d, count(*) OVER d7 AS n_7d, count(*) OVER d30 AS n_30d,
       avg(tx_amount) OVER d1 AS mean_1d, avg(tx_amount) OVER d7 AS mean_7d,
       avg(tx_amount) OVER d30 AS mean_30d
FROM {sql_with_features()} WHERE complete AND customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime)),
       d1 AS (history RANGE 86400000000 - 1 PRECEDING),
       d7 AS (history RANGE 7 * 86400000000 - 1 PRECEDING),
       d30 AS (history RANGE 30 * 86400000000 - 1 PRECEDING)"""


def terminal_fraud_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's rolling 28-day fraud rate and victim count to detect tampering."""
    return trends.terminal_fraud_windows(transactions(spark, data_dir))


TERMINAL_FRAUD_WINDOWS_SQL = f"""
WITH labelled AS (
    SELECT *, tx_datetime::DATE AS day FROM card_transactions
    WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL AND tx_fraud IS NOT NULL)
SELECT used.terminal_id, tx_date, count(*) AS n_labelled, {SQL_N_FRAUD} AS n_fraud,
       count(DISTINCT customer_id) FILTER (tx_fraud = 1) AS n_victims,
       100 * n_fraud / n_labelled AS fraud_pct
FROM (SELECT DISTINCT terminal_id, day AS tx_date FROM labelled) used
JOIN labelled ON labelled.terminal_id = used.terminal_id AND day BETWEEN tx_date - 27 AND tx_date
GROUP BY used.terminal_id, tx_date"""


def known_terminal_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's terminal fraud statistics over a 28-day window with a 7-day lag."""
    df = terminals.with_known_terminal_fraud(transactions(spark, data_dir))
    return df.select(
        "row_id",
        "terminal_id",
        "terminal_labelled",
        "terminal_frauds",
        "terminal_fraud_rate",
    )


KNOWN_TERMINAL_FRAUD_SQL = """
SELECT now.row_id, now.terminal_id, count(past.tx_fraud) AS terminal_labelled,
       count(*) FILTER (past.tx_fraud = 1) AS terminal_frauds,
       terminal_frauds / greatest(terminal_labelled, 1) AS terminal_fraud_rate
FROM card_transactions now
LEFT JOIN card_transactions past ON past.terminal_id = now.terminal_id
     AND past.tx_datetime::DATE BETWEEN now.tx_datetime::DATE - 35 AND now.tx_datetime::DATE - 8
WHERE now.terminal_id IS NOT NULL AND now.tx_datetime IS NOT NULL
GROUP BY now.row_id, now.terminal_id
UNION ALL
SELECT row_id, terminal_id, NULL, NULL, NULL FROM card_transactions
WHERE terminal_id IS NULL OR tx_datetime IS NULL"""
