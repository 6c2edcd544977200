"""Training and validating models on the stored transactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.jobs import predictions, promotion
from cardsieve.models import comparison, training
from cardsieve.models.fitting import GROUP
from cardsieve.models.logistic import DEFAULT_FEATURES
from cardsieve.models.registry import load_model
from cardsieve.models.scoring import score
from cardsieve.models.spark_ml import train_classifier
from cardsieve.operators.activity import HISTORY_FEATURES, with_history_features
from cardsieve.plans.inputs import models_path, transactions
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.tables import read_table, create_small_df

HOLDOUT_FROM = "2025-01-01"


def _train_on_all(spark: SparkSession, data_dir: str, balanced: bool) -> DataFrame:
    path = create_scratch_folder(spark, "model")
    fit = training.train_model(
        transactions(spark, data_dir), path=path, balanced=balanced
    )
    reloaded_fits = [replace(fit, model=load_model(spark, path))] if fit else []
    return training.describe_fits(spark, reloaded_fits)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fraud model on all labelled transactions and return its saved coefficients."""
    terms_df = _train_on_all(spark, data_dir, balanced=False)
    return terms_df.select("term", "scale", "weight", "n_rows")


def train_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in :func:`train_model`, with balanced class weights to offset class imbalance."""
    terms_df = _train_on_all(spark, data_dir, balanced=True)
    return terms_df.select("term", "scale", "weight", "n_fraud", "n_normal")


def train_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per dataset and return their coefficients."""
    path = create_scratch_folder(spark, "models")
    fits = training.train_per_dataset(transactions(spark, data_dir), path=path)
    terms_df = training.describe_fits(spark, fits)
    return terms_df.select(
        F.col(GROUP).alias("dataset_id"), "term", "scale", "weight", "n_rows"
    )


def train_and_score_holdout(
    spark: SparkSession, data_dir: str, score_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Train on data before ``score_from``, save and reload the model, and score the holdout set."""
    scored_df = predictions.train_and_score_holdout(
        transactions(spark, data_dir),
        score_from,
        create_scratch_folder(spark, "holdout"),
    )
    return scored_df.select("row_id", "tx_fraud", "fraud_probability", "prediction")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, test_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Retrain on corrected rows and late-arriving labels, and promote the better of two models."""
    return promotion.retrain_and_promote(
        transactions(spark, data_dir),
        read_table(spark, data_dir, "label_reports"),
        models_path(data_dir),
        create_scratch_folder(spark, "models"),
        test_from,
    )


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization penalty using cross-validation grouped by customer."""
    path = create_scratch_folder(spark, "model")
    return training.tune_regularization(transactions(spark, data_dir), path=path)


def compare_algorithms(
    spark: SparkSession, data_dir: str, test_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Compare the accuracy of four classifiers on an out-of-time test set."""
    return comparison.compare_algorithms(transactions(spark, data_dir), test_from)


def compare_history_features(
    spark: SparkSession, data_dir: str, test_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Compare out-of-time ranking performance with and without customer history features."""
    feature_sets = {
        "standard": DEFAULT_FEATURES,
        "with_history": DEFAULT_FEATURES + HISTORY_FEATURES,
    }
    features_df = with_history_features(transactions(spark, data_dir))
    return comparison.compare_feature_sets(features_df, test_from, feature_sets)


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: fit on a three-month window and evaluate on the next month."""
    return training.monthly_retrain_backtest(transactions(spark, data_dir))


def score_with_spark_ml_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, save and reload it in native Spark ML format, and score all transactions."""
    transactions_df = transactions(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'spark-ml')}/model"
    model = train_classifier(transactions_df, LogisticRegression())
    if model is None:
        return create_small_df(
            spark, [], "row_id bigint, fraud_probability double, prediction int"
        )
    model.stages.save(path)
    scored_df = score(transactions_df, load_model(spark, path))
    return scored_df.select("row_id", "fraud_probability", "prediction")
