"""Tests for model persistence, scoring and risk reports."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardsieve.jobs.predictions import score_csv_files, score_file
from cardsieve.models.logistic import LogisticModel, Term
from cardsieve.models.registry import (
    ModelNotFoundError,
    load_model,
    load_models,
    save_models,
)
from cardsieve.models.scoring import score, score_with_active_model
from cardsieve.models.spark_ml import train_classifier
from cardsieve.operators.risk import (
    customer_fraud_probability,
    customer_risk,
    prediction_table,
    risk_series,
    top_risk_customers,
    with_probability_percent,
)
from cardsieve.schema import MissingColumnsError
from tests.comparing import get_physical_plan, collect_sorted_rows, create_dataframe
from tests.stopping import Stopped, stopping_after

AMOUNT_ONLY_MODEL = LogisticModel(-1.0, (Term("tx_amount", 0.01, 1.0),))


@pytest.fixture(scope="module")
def vector_scores(spark):
    """Return scores with a probability vector column, as produced by a Spark ML model."""
    rows = [
        (1, [0.75, 0.25]),
        (1, [0.25, 0.75]),
        (2, [0.875, 0.125]),
        (None, [0.5, 0.5]),
    ]
    scores = create_dataframe(
        spark, "customer_id bigint, probability array<double>", rows
    )
    return scores.withColumn("probability", array_to_vector("probability"))


def test_models_with_different_features_share_a_table(spark, tmp_path):
    hourly_model = LogisticModel(
        1 / 3,
        (Term("tx_hour", 1e-300, -2.5),),
        "hourly",
        0.25,
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    save_models(
        spark, str(tmp_path), [replace(AMOUNT_ONLY_MODEL, intercept=9.0), hourly_model]
    )
    save_models(spark, str(tmp_path), [AMOUNT_ONLY_MODEL])
    assert load_models(spark, str(tmp_path)) == [hourly_model, AMOUNT_ONLY_MODEL]


def test_missing_model_raises_descriptive_error(spark, models_path, tmp_path):
    with pytest.raises(ModelNotFoundError, match="'winter'"):
        load_model(spark, models_path, "winter")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(ModelNotFoundError, match="no model"):
            load_model(spark, str(path))


def test_interrupted_save_leaves_registry_unchanged(spark, tmp_path):
    def save_and_crash():
        with pytest.raises(Stopped), stopping_after(0, tmp_path):
            save_models(
                spark, str(tmp_path), [replace(AMOUNT_ONLY_MODEL, intercept=9.0)]
            )

    save_and_crash()
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path))
    save_models(spark, str(tmp_path), [AMOUNT_ONLY_MODEL])
    save_and_crash()
    assert load_model(spark, str(tmp_path)) == AMOUNT_ONLY_MODEL


def test_scoring_handles_extreme_and_missing_amounts(spark):
    amounts = [-1e308, 100.0, 1e308, math.inf, math.nan, None]
    df = create_dataframe(
        spark,
        "number int, tx_amount double, tx_datetime timestamp_ntz",
        [(i, amount, datetime(2025, 1, 1)) for i, amount in enumerate(amounts)],
    )
    scored_df = with_probability_percent(score(df, AMOUNT_ONLY_MODEL))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            scored_df, "number", "not_fraud", "fraud", "prediction"
        )
    ] == [
        (100.0, 0.0, 0),
        (50.0, 50.0, 0),
        (0.0, 100.0, 1),
        *[(None, None, None)] * 3,
    ]


def test_scoring_avoids_shuffle_and_reads_only_feature_columns(odd_transactions):
    plan = get_physical_plan(
        score(odd_transactions, AMOUNT_ONLY_MODEL).select("prediction")
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<tx_amount:double>" in plan


def test_error_lists_all_missing_feature_columns(small):
    with pytest.raises(MissingColumnsError, match="tx_datetime, tx_amount"):
        score(small.drop("tx_datetime", "tx_amount"), AMOUNT_ONLY_MODEL)


def test_predictions_are_null_without_active_model(small):
    scored_df = score_with_active_model(small, [AMOUNT_ONLY_MODEL])
    assert (
        collect_sorted_rows(scored_df, "model_name", "prediction") == [(None, None)] * 8
    )


def test_reports_read_probability_vectors(vector_scores):
    risk_df = customer_risk(vector_scores)
    assert [tuple(row) for row in risk_df.collect()] == [
        (1, 2, 50.0, 50.0),
        (2, 1, 87.5, 12.5),
    ]
    assert collect_sorted_rows(customer_fraud_probability(vector_scores)) == [
        (1, 2, 0.5),
        (2, 1, 0.125),
    ]
    assert collect_sorted_rows(risk_series(risk_df))[2:] == [
        (2, "Fraud", 2, 12.5),
        (2, "Not Fraud", 2, 87.5),
    ]


def test_model_without_probabilities_gives_empty_reports(small):
    scored_df = score(small, train_classifier(small, LinearSVC(maxIter=2)))
    assert scored_df.filter("prediction IS NOT NULL").count() == 8
    assert (
        customer_risk(scored_df).collect()
        == risk_series(customer_risk(scored_df)).collect()
        == []
    )


def test_spark_ml_model_scores_the_same_after_loading(
    spark, odd_transactions, tmp_path
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = train_classifier(odd_transactions, LogisticRegression(maxIter=3))
    model.stages.save(str(tmp_path / "model"))
    scored_df = score(odd_transactions, load_model(spark, str(tmp_path / "model")))
    output_columns = ["row_id", "fraud_probability", "prediction"]
    assert collect_sorted_rows(scored_df, *output_columns) == collect_sorted_rows(
        score(odd_transactions, model), *output_columns
    )
    assert scored_df.filter("prediction IS NULL").count() > 0
    assert scored_df.count() == odd_transactions.count()
    native_scored_df = score(odd_transactions, AMOUNT_ONLY_MODEL)
    assert (
        prediction_table(scored_df).dtypes == prediction_table(native_scored_df).dtypes
    )


def test_risk_ties_break_by_customer_id_despite_rounding_error(spark):
    rows = [
        (customer, 0.1, 0, 0) for customer in range(20) for _ in range(10 + customer)
    ]
    schema = "customer_id int, fraud_probability double, prediction int, tx_fraud int"
    top_customers = top_risk_customers(create_dataframe(spark, schema, rows), count=12)
    assert collect_sorted_rows(top_customers, "risk_rank", "customer_id") == [
        (rank + 1, rank) for rank in range(12)
    ]


def test_scoring_single_record_file_preserves_source_columns(
    spark, csv_file, models_path
):
    path = csv_file(",TX_DATETIME,TX_AMOUNT,NOTE\n0,2025-01-04 03:00:00,900,hello\n")
    assert collect_sorted_rows(score_file(spark, path, models_path)) == [
        (datetime(2025, 1, 4, 3), 900, "hello", 3, 5, 1, 1, 1)
    ]


def test_files_with_missing_columns_are_reported(
    spark, csv_file, models_path, tmp_path, caplog
):
    csv_file("TX_DATETIME,TX_AMOUNT\n2025-01-04 03:00:00,900\n", "a.csv")
    csv_file("tx_amount,tx_datetime\n5,2025-01-06 12:00:00\nn/a,\n", "b.csv")
    csv_file("TX_DATETIME\n2025-01-04 03:00:00\n", "c.csv")
    result = score_csv_files(spark, f"{tmp_path}/*.csv", models_path)
    assert collect_sorted_rows(result.predictions, "upload_id", "prediction") == [
        (1, 1),
        (2, None),
        (2, 0),
    ]
    assert collect_sorted_rows(result.left_out, "upload_id", "missing_columns") == [
        (3, "TX_AMOUNT")
    ]
    assert "c.csv is not scored" in caplog.text
