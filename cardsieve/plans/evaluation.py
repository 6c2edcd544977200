"""Queries that evaluate the saved models on the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models import recalibration
from cardsieve.models.scoring import count_scores, with_model_predictions
from cardsieve.operators import evaluation, risk
from cardsieve.plans.inputs import (
    SQL_ALL_SCORES,
    SQL_LIVE_SCORES,
    SQL_N_FRAUD,
    SQL_N_NORMAL,
    all_scores,
    live_scores,
    load_saved_model,
    saved_models,
    transactions,
)
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_df


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and dataset, alongside a baseline that never predicts fraud."""
    return evaluation.model_accuracy(
        all_scores(spark, data_dir), by=["model_name", "dataset_id"]
    )


MODEL_ACCURACY_SQL = f"""
SELECT model_name, dataset_id, count(*) AS n_rows,
       count(*) FILTER (prediction = tx_fraud) AS n_correct,
       n_correct / n_rows AS accuracy, {SQL_N_NORMAL} / n_rows AS baseline_accuracy
FROM {SQL_ALL_SCORES} WHERE tx_fraud IN (0, 1) GROUP BY model_name, dataset_id"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and candidate model predictions, counting the affected rows and customers."""
    models = [load_saved_model(spark, data_dir, name) for name in ("live", "candidate")]
    predictions = with_model_predictions(transactions(spark, data_dir), models)
    return evaluation.compare_predictions(
        predictions, ["live_prediction", "candidate_prediction"]
    )


MODEL_DISAGREEMENT_SQL = f"""
SELECT live_prediction, candidate_prediction, count(*) AS n_rows, {SQL_N_FRAUD} AS n_fraud,
       {SQL_N_NORMAL} AS n_normal, count(DISTINCT customer_id) AS n_customers
FROM (SELECT row_id, customer_id, tx_fraud,
             max(prediction) FILTER (model_name = 'live') AS live_prediction,
             max(prediction) FILTER (model_name = 'candidate') AS candidate_prediction
      FROM {SQL_ALL_SCORES} GROUP BY ALL)
GROUP BY ALL"""


def monthly_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall per model and month."""
    return evaluation.monthly_confusion(all_scores(spark, data_dir), by=["model_name"])


MONTHLY_CONFUSION_SQL = f"""
SELECT model_name, month_key AS tx_month,
       count(*) FILTER (prediction = 1 AND tx_fraud = 1) AS true_pos,
       count(*) FILTER (prediction = 1 AND tx_fraud = 0) AS false_pos,
       count(*) FILTER (prediction = 0 AND tx_fraud = 1) AS false_neg,
       count(*) FILTER (prediction = 0 AND tx_fraud = 0) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM {SQL_ALL_SCORES} WHERE tx_fraud IN (0, 1) GROUP BY model_name, month_key"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts, precision, recall and detected fraud amount at thresholds from 1% to 99%."""
    return evaluation.threshold_sweep(live_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT threshold_pct, count(*) FILTER (flag = 1) AS n_flagged,
       count(*) FILTER (flag = 1 AND tx_fraud = 1) AS n_caught,
       coalesce(sum(tx_amount) FILTER (flag = 1 AND tx_fraud = 1), 0) AS caught_amount,
       n_caught / nullif(n_flagged, 0) AS precision_rate,
       n_caught / nullif({SQL_N_FRAUD}, 0) AS recall_rate, avg((flag = tx_fraud)::INT) AS accuracy
FROM (SELECT *, step::INT AS threshold_pct, (p > step / 100)::INT AS flag
      FROM range(1, 100) steps(step) LEFT JOIN {SQL_LIVE_SCORES} ON tx_fraud IN (0, 1))
GROUP BY threshold_pct"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per model, as class imbalance inflates accuracy."""
    models = saved_models(spark, data_dir)
    score_counts = count_scores(transactions(spark, data_dir), models)
    metrics = evaluation.ranking_quality_from_counts(
        materialize(score_counts), by=["model_name"]
    )
    names = [{"model_name": model.name} for model in models]
    result = create_small_df(spark, names, "model_name string").join(
        metrics, "model_name", "left"
    )
    return result.fillna(0, ["n_fraud", "n_normal"])


RANKING_QUALITY_SQL = f"""
WITH ranked AS (
    SELECT model_name, tx_fraud,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(tx_fraud) OVER (PARTITION BY model_name ORDER BY z DESC) AS precision_here
    FROM {SQL_ALL_SCORES} WHERE tx_fraud IN (0, 1)
    WINDOW rising AS (PARTITION BY model_name ORDER BY z))
SELECT model_name, {SQL_N_FRAUD} AS n_fraud, {SQL_N_NORMAL} AS n_normal,
       (sum(mid_rank * tx_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_normal, 0)
           AS roc_auc,
       if(n_normal > 0, avg(precision_here) FILTER (tx_fraud = 1), NULL) AS average_precision
FROM saved_models LEFT JOIN ranked USING (model_name) GROUP BY model_name"""


def review_queue_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of each day's ten highest-risk customers on same-day fraud."""
    return risk.review_queue_precision(live_scores(spark, data_dir))


REVIEW_QUEUE_PRECISION_SQL = f"""
WITH customers AS (
    SELECT tx_datetime::DATE AS tx_date, {SQL_N_FRAUD} > 0 AS hit,
           row_number() OVER (PARTITION BY tx_date ORDER BY max(z) DESC, customer_id) AS place
    FROM {SQL_LIVE_SCORES} WHERE customer_id IS NOT NULL GROUP BY tx_date, customer_id)
SELECT tx_date, count(*) FILTER (place <= 10) AS n_queued, count(*) FILTER (hit) AS n_victims,
       count(*) FILTER (hit AND place <= 10) AS n_caught, n_caught / n_queued AS precision_rate,
       n_caught / nullif(n_victims, 0) AS recall_rate
FROM customers GROUP BY tx_date"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rates."""
    return evaluation.score_calibration(all_scores(spark, data_dir), by=["model_name"])


SCORE_CALIBRATION_SQL = f"""
SELECT model_name, least(floor(10 * p), 9)::INT AS band, count(*) AS n_rows,
       {SQL_N_FRAUD} AS n_fraud, avg(p) AS mean_probability, avg(tx_fraud) AS fraud_rate,
       avg((p - tx_fraud) ** 2) AS mean_squared_error
FROM {SQL_ALL_SCORES} WHERE tx_fraud IN (0, 1) GROUP BY ALL"""


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of all fraud in the top 1%, 2%, etc. of rows by score."""
    return evaluation.score_gains(live_scores(spark, data_dir))


SCORE_GAINS_SQL = f"""
SELECT band, count(*) AS n_rows, {SQL_N_FRAUD} AS n_fraud, min(z) AS min_log_odds,
       100 * sum(n_fraud) OVER (ORDER BY band) / nullif(sum(n_fraud) OVER (), 0) AS found_pct
FROM (SELECT *, (100 * (row_number() OVER (ORDER BY z DESC, row_id) - 1) // count(*) OVER ()
                 + 1)::INT AS band
      FROM {SQL_LIVE_SCORES} WHERE tx_fraud IN (0, 1))
GROUP BY band"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each month's scores against all scores."""
    return evaluation.score_drift(live_scores(spark, data_dir))


SCORE_DRIFT_SQL = f"""
WITH edges AS (
    SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT list(z ORDER BY z) AS sorted FROM {SQL_LIVE_SCORES})),
binned AS (
    SELECT month_key, len([e FOR e IN edges IF e < z]) AS bin FROM {SQL_LIVE_SCORES}, edges),
shares AS (
    SELECT month_key, count(*) AS n_scored, count(*) FILTER (bin = no) AS n_in_bin,
           (n_in_bin + 1) / (n_scored + 10) AS a,
           (sum(n_in_bin) OVER same_bin + 1) / (sum(n_scored) OVER same_bin + 10) AS b
    FROM binned, range(10) bins(no) GROUP BY month_key, no WINDOW same_bin AS (PARTITION BY no))
SELECT month_key AS tx_month, n_scored, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY ALL"""


def recalibrate_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the live model's intercept shift per dataset so expected and observed fraud counts match."""
    return recalibration.recalibrate_intercept(live_scores(spark, data_dir))
