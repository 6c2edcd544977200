"""Batch scoring of stored transactions, and customer risk reports based on the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import predictions, risk_report
from cardsieve.models import scoring
from cardsieve.operators import risk
from cardsieve.plans.features import SQL_TIME_FEATURES
from cardsieve.plans.inputs import (
    SQL_LIVE_SCORES,
    SQL_N_FRAUD,
    live_scores,
    models_path,
    load_saved_model,
    saved_models,
    sql_scored,
    transactions,
)
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.scratch import create_scratch_folder

_SQL_MODEL_INPUT = (
    f"row_id, dataset_id, {', '.join(TRANSACTION_COLUMNS)}, {SQL_TIME_FEATURES}"
)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the live model's log odds, fraud probability and prediction to each transaction."""
    return scoring.score(
        transactions(spark, data_dir), load_saved_model(spark, data_dir)
    )


SCORED_ROWS_SQL = f"""
SELECT {_SQL_MODEL_INPUT}, z AS log_odds, p AS fraud_probability, prediction FROM {sql_scored()}"""


def predicted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction table without writing it to storage."""
    return risk.prediction_table(scored_rows(spark, data_dir))


PREDICTED_ROWS_SQL = f"SELECT {_SQL_MODEL_INPUT}, prediction FROM {sql_scored()}"


def score_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live model's predictions for all stored transactions and read them back."""
    destination = create_scratch_folder(spark, "predictions")
    return predictions.write_predictions(
        transactions(spark, data_dir), models_path(data_dir), destination
    )


SCORE_DATASETS_SQL = PREDICTED_ROWS_SQL


def rows_with_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fraud and non-fraud probabilities, as percentages, to each scored transaction."""
    return risk.with_probability_percent(scored_rows(spark, data_dir))


ROWS_WITH_PERCENTAGES_SQL = f"""
SELECT *, 100 * (1 - fraud_probability) AS not_fraud, 100 * fraud_probability AS fraud
FROM ({SCORED_ROWS_SQL})"""


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's fraud and non-fraud probabilities as percentages."""
    percentages_df = rows_with_percentages(spark, data_dir)
    return percentages_df.select("row_id", "customer_id", "not_fraud", "fraud")


SCORE_PROBABILITIES_SQL = f"""
SELECT row_id, customer_id, 100 * (1 - p) AS not_fraud, 100 * p AS fraud FROM {sql_scored()}"""


def customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fraud and non-fraud probabilities per dataset and customer, as percentages."""
    return risk.customer_risk(live_scores(spark, data_dir), by=["dataset_id"])


CUSTOMER_RISK_SQL = f"""
SELECT dataset_id, customer_id, count(*) AS n_scored,
       avg(100 * (1 - p)) AS not_fraud, avg(100 * p) AS fraud
FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""


def customer_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each dataset's customer risk into "Not Fraud" and "Fraud" chart series."""
    means_df = risk.customer_fraud_probability(
        live_scores(spark, data_dir), by=["dataset_id"]
    )
    return risk.risk_series(risk.with_probability_percent(means_df), by=["dataset_id"])


CUSTOMER_RISK_SERIES_SQL = f"""
SELECT dataset_id, customer_id, unnest(['Not Fraud', 'Fraud']) AS series_name,
       row_number() OVER (PARTITION BY dataset_id ORDER BY customer_id) AS category_no,
       unnest([not_fraud, fraud]) AS pct
FROM ({CUSTOMER_RISK_SQL})"""


def customer_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean fraud probability (0 to 1) across all datasets."""
    return risk.customer_fraud_probability(live_scores(spark, data_dir))


CUSTOMER_FRAUD_PROBABILITY_SQL = f"""
SELECT customer_id, count(*) AS n_scored, avg(p) AS fraud_probability
FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL GROUP BY ALL"""


def overall_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot customer risk across all datasets into "Not Fraud" and "Fraud" chart series."""
    means_df = customer_fraud_probability(spark, data_dir)
    return risk.risk_series(risk.with_probability_percent(means_df))


OVERALL_RISK_SERIES_SQL = f"""
SELECT customer_id, unnest(['Not Fraud', 'Fraud']) AS series_name,
       row_number() OVER (ORDER BY customer_id) AS category_no,
       unnest([100 * (1 - fraud_probability), 100 * fraud_probability]) AS pct
FROM ({CUSTOMER_FRAUD_PROBABILITY_SQL})"""


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by mean fraud probability, with their labelled fraud counts."""
    return risk.top_risk_customers(live_scores(spark, data_dir))


TOP_RISK_CUSTOMERS_SQL = f"""
SELECT customer_id,
       row_number() OVER (ORDER BY round(avg(100 * p), 10) DESC, customer_id)::INT AS risk_rank,
       avg(100 * p) AS fraud, count(*) AS n_scored, count(*) FILTER (prediction = 1) AS n_flagged,
       {SQL_N_FRAUD} AS n_fraud
FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING n_scored >= 10 QUALIFY risk_rank <= 50"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk customers per day, each with their top-scoring transaction."""
    return risk.daily_review_queue(live_scores(spark, data_dir))


DAILY_REVIEW_QUEUE_SQL = f"""
WITH worst AS (
    SELECT tx_datetime::DATE AS tx_date, customer_id, row_id, z, p,
           count(*) OVER (PARTITION BY tx_date, customer_id) AS n_scored
    FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_date, customer_id ORDER BY z DESC, row_id) = 1)
SELECT tx_date,
       row_number() OVER (PARTITION BY tx_date ORDER BY z DESC, customer_id)::INT AS queue_no,
       customer_id, row_id, p AS fraud_probability, n_scored
FROM worst QUALIFY queue_no <= 10"""


def customer_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly, previous-month and cumulative mean fraud probability."""
    return risk.customer_risk_trend(live_scores(spark, data_dir))


CUSTOMER_RISK_TREND_SQL = f"""
WITH monthly AS (
    SELECT customer_id, date_trunc('month', tx_datetime)::DATE AS month_start,
           count(*) AS n_scored, avg(100 * p) AS fraud
    FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT now.*,
       max(past.fraud) FILTER (past.month_start = now.month_start - INTERVAL 1 MONTH)
           AS previous_fraud,
       sum(past.fraud * past.n_scored) / sum(past.n_scored) AS fraud_to_date
FROM monthly now JOIN monthly past
  ON past.customer_id = now.customer_id AND past.month_start <= now.month_start
GROUP BY ALL"""


def refresh_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the risk table from all datasets, using the latest version of each transaction."""
    return risk_report.refresh_customer_risk(
        transactions(spark, data_dir),
        load_saved_model(spark, data_dir),
        create_scratch_folder(spark, "risk"),
    )


REFRESH_CUSTOMER_RISK_SQL = f"""
WITH current_rows AS (
    SELECT * FROM card_transactions QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY dataset_id DESC, row_id DESC) = 1)
SELECT customer_id, count(*) AS n_scored, count(*) FILTER (prediction = 1) AS n_flagged,
       avg(100 * p) AS fraud
FROM {sql_scored("current_rows")} WHERE complete AND customer_id IS NOT NULL GROUP BY ALL"""


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each transaction with the model that was active at its event time."""
    scored_df = scoring.score_with_active_model(
        transactions(spark, data_dir), saved_models(spark, data_dir)
    )
    return scored_df.select("row_id", "model_name", "fraud_probability", "prediction")


SCORE_WITH_MODEL_IN_FORCE_SQL = f"""
SELECT row_id, model_name, p AS fraud_probability, prediction
FROM card_transactions LEFT JOIN (
    SELECT DISTINCT ON (row_id) * FROM {sql_scored(models="active_from <= tx_datetime")}
    ORDER BY active_from DESC, model_name DESC) USING (row_id)"""


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, weekend and night feature contributions for each flagged transaction."""
    explained_df = scoring.explain_scores(
        transactions(spark, data_dir), load_saved_model(spark, data_dir)
    )
    effect_columns = ["amount_effect", "weekend_effect", "night_effect"]
    return explained_df.select("row_id", "log_odds", *effect_columns, "amount_suffices")


SCORE_REASONS_SQL = f"""
SELECT row_id, z AS log_odds,
       weight_amount * scale_amount * (tx_amount - avg(tx_amount) OVER ()) AS amount_effect,
       weight_weekend * scale_weekend * (weekend - avg(weekend) OVER ()) AS weekend_effect,
       weight_night * scale_night * (night - avg(night) OVER ()) AS night_effect,
       intercept + weight_amount * scale_amount * tx_amount > ln(threshold / (1 - threshold))
           AS amount_suffices
FROM {SQL_LIVE_SCORES} QUALIFY prediction = 1"""
