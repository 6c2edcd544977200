"""Shared query inputs and their SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.logistic import DEFAULT_MODEL_NAME, LogisticModel
from cardsieve.models.registry import load_model, load_models
from cardsieve.models.scoring import score_complete_rows, score_with_each_model
from cardsieve.sources.tables import read_table, table_path


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions of all stored datasets."""
    return read_table(spark, data_dir, "card_transactions")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset metadata table, which has one record per stored dataset."""
    return read_table(spark, data_dir, "dataset_records")


def models_path(data_dir: str) -> str:
    """Return the path of the saved models table."""
    return table_path(data_dir, "saved_models")


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL_NAME
) -> LogisticModel:
    """Load a saved model by name. Defaults to the live model."""
    return load_model(spark, models_path(data_dir), name)


def saved_models(spark: SparkSession, data_dir: str) -> list[LogisticModel]:
    """Load all saved models."""
    return load_models(spark, models_path(data_dir))


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions with the live model, dropping rows with incomplete features."""
    return score_complete_rows(
        transactions(spark, data_dir), load_saved_model(spark, data_dir)
    )


def all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions that have complete features, once per saved model."""
    return score_with_each_model(
        transactions(spark, data_dir), saved_models(spark, data_dir)
    )


def sql_with_features(table: str = "card_transactions") -> str:
    """Build a subquery that adds the month key, time flags and a ``complete`` flag to ``table``."""
    return f"""(
    SELECT *, strftime(tx_datetime, '%m-%Y') AS month_key,
           (isodow(tx_datetime) >= 6)::INT AS weekend, (hour(tx_datetime) <= 6)::INT AS night,
           coalesce(tx_datetime IS NOT NULL AND isfinite(tx_amount), false) AS complete
    FROM {table})"""


def sql_scored(
    table: str = "card_transactions", models: str = "model_name = 'live'"
) -> str:
    """Build a subquery adding each selected model's ``z``, ``p`` and ``prediction`` to ``table``."""
    return f"""(
    SELECT *,
           CASE WHEN complete THEN intercept + weight_amount * scale_amount * tx_amount
                + weight_weekend * scale_weekend * weekend + weight_night * scale_night * night
           END AS z,
           CASE WHEN z < -700 THEN 0 ELSE 1 / (1 + exp(-z)) END AS p,
           (p > threshold)::INT AS prediction
    FROM {sql_with_features(table)} JOIN saved_models ON {models})"""


SQL_LIVE_SCORES = f"(SELECT * FROM {sql_scored()} WHERE complete)"
SQL_ALL_SCORES = f"(SELECT * FROM {sql_scored(models='true')} WHERE complete)"
SQL_LABEL_NAME = (
    "CASE tx_fraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' ELSE tx_fraud::TEXT END"
)
SQL_N_FRAUD = "count(*) FILTER (tx_fraud = 1)"
SQL_N_NORMAL = "count(*) FILTER (tx_fraud = 0)"
