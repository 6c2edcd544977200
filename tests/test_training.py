"""Tests that compare fitted models with a row-level NumPy reference and with Spark ML."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.models import fitting
from cardsieve.models.recalibration import recalibrate_intercept
from cardsieve.models.registry import load_model, load_models
from cardsieve.models.training import (
    train_model,
    train_per_dataset,
    tune_regularization,
)
from cardsieve.plans import evaluation, training
from cardsieve.plans.inputs import SQL_LIVE_SCORES, transactions
from tests.comparing import run_duckdb_query, collect_sorted_rows, create_dataframe
from tests.made_up import write_tables
from tests.plain_fit import (
    ReferenceLogisticRegression,
    log_loss,
    sigmoid,
    load_valid_transactions,
    get_term_values,
)

HOLDOUT_FROM = datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_labelled_transactions(spark, amount_label_pairs):
    rows = [
        (datetime(2025, 1, 1, 12), amount, label)
        for amount, label in amount_label_pairs
    ]
    return create_dataframe(
        spark, "tx_datetime timestamp_ntz, tx_amount double, tx_fraud int", rows
    )


def test_model_matches_maximum_likelihood_fit(spark, data_dir):
    transactions_pdf = load_valid_transactions(data_dir)
    terms_df = training.train_model(spark, data_dir)
    expected = ReferenceLogisticRegression(transactions_pdf)
    assert get_term_values(terms_df) == pytest.approx(
        expected.weights, rel=1e-5, abs=1e-7
    )
    assert get_term_values(terms_df, "scale") == pytest.approx(
        expected.scales, rel=1e-10
    )
    assert set(get_term_values(terms_df, "n_rows")) == {len(transactions_pdf)}


def test_class_weighted_model_matches_reference(spark, data_dir):
    transactions_pdf = load_valid_transactions(data_dir)
    terms_df = training.train_weighted_model(spark, data_dir)
    expected = ReferenceLogisticRegression(transactions_pdf, balanced=True)
    assert get_term_values(terms_df) == pytest.approx(
        expected.weights, rel=1e-5, abs=1e-7
    )
    assert set(get_term_values(terms_df, "n_fraud")) == {
        transactions_pdf.tx_fraud.sum()
    }


def test_model_agrees_with_spark_ml(spark, sample_dir):
    scored_pdf = (
        training.score_with_spark_ml_model(spark, sample_dir)
        .toPandas()
        .set_index("row_id")
    )
    transactions_pdf = load_valid_transactions(sample_dir)
    expected = sigmoid(
        ReferenceLogisticRegression(transactions_pdf).log_odds(transactions_pdf)
    )
    assert (
        np.abs(
            scored_pdf.fraud_probability[transactions_pdf.row_id].to_numpy() - expected
        ).max()
        < 1e-3
    )


def test_saves_one_model_per_dataset(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fitting, "GROUPS_PER_WAVE", 6)
    train_per_dataset(transactions(spark, data_dir), path=str(tmp_path))
    saved_models = {model.name: model for model in load_models(spark, str(tmp_path))}
    for dataset_id, dataset_pdf in load_valid_transactions(data_dir).groupby(
        "dataset_id"
    ):
        if dataset_pdf.tx_fraud.nunique() == 2:
            model = saved_models.pop(str(dataset_id))
            weights = [model.intercept, *(term.weight for term in model.terms)]
            assert weights == pytest.approx(
                ReferenceLogisticRegression(dataset_pdf, 0.001).weights, abs=1e-6
            )
    assert not saved_models


def test_holdout_is_scored_by_model_trained_before_cutoff(spark, data_dir):
    scored_pdf = (
        training.train_and_score_holdout(spark, data_dir).toPandas().set_index("row_id")
    )
    labelled_pdf = load_valid_transactions(data_dir)
    all_pdf = load_valid_transactions(data_dir, labelled=False)
    holdout_pdf = all_pdf[all_pdf.tx_datetime >= HOLDOUT_FROM]
    expected = sigmoid(
        ReferenceLogisticRegression(
            labelled_pdf[labelled_pdf.tx_datetime < HOLDOUT_FROM]
        ).log_odds(holdout_pdf)
    )
    assert len(scored_pdf) == len(holdout_pdf)
    assert (
        np.abs(
            scored_pdf.fraud_probability[holdout_pdf.row_id].to_numpy() - expected
        ).max()
        < 1e-6
    )
    assert (scored_pdf.prediction == (scored_pdf.fraud_probability > 0.5)).all()


def test_cross_validation_and_refit(spark, data_dir, tmp_path):
    report = collect_sorted_rows(
        tune_regularization(transactions(spark, data_dir), path=str(tmp_path))
    )
    transactions_pdf = load_valid_transactions(data_dir)
    losses = {}
    for exponent in range(-4, 1):
        fold_models = [
            ReferenceLogisticRegression(
                transactions_pdf[transactions_pdf.fold != fold], 10.0**exponent
            )
            for fold in range(3)
        ]
        log_odds = np.choose(
            transactions_pdf.fold.to_numpy(),
            [model.log_odds(transactions_pdf) for model in fold_models],
        )
        losses[exponent] = log_loss(log_odds, transactions_pdf).mean()
    best_exponent = min(losses, key=losses.get)
    assert report == [
        (
            exponent,
            len(transactions_pdf),
            pytest.approx(loss, rel=1e-7),
            exponent == best_exponent,
        )
        for exponent, loss in losses.items()
    ]
    refit_model = ReferenceLogisticRegression(transactions_pdf, 10.0**best_exponent)
    assert load_model(spark, str(tmp_path)).intercept == pytest.approx(
        refit_model.weights[0]
    )


def test_backtest_trains_on_previous_three_months(spark, data_dir):
    transactions_pdf = load_valid_transactions(data_dir)
    expected = []
    for (month_no, month), test_pdf in transactions_pdf.groupby(
        ["month_no", "month_key"]
    ):
        train_pdf = transactions_pdf[
            transactions_pdf.month_no.between(month_no - 3, month_no - 1)
        ]
        if train_pdf.tx_fraud.nunique() == 2:
            log_odds = ReferenceLogisticRegression(train_pdf, 0.001).log_odds(test_pdf)
            means = [
                log_loss(log_odds, test_pdf).mean(),
                sigmoid(log_odds).mean(),
                test_pdf.tx_fraud.mean(),
            ]
            expected.append(
                (month, len(train_pdf), len(test_pdf), *map(pytest.approx, means))
            )
    report_df = training.monthly_retrain_backtest(spark, data_dir)
    assert collect_sorted_rows(report_df) == sorted(expected, key=lambda row: row[0])


def test_tree_models_perform_comparably_to_logistic_regression(spark, data_dir):
    report = {
        r.algorithm_name: r
        for r in training.compare_algorithms(spark, data_dir).collect()
    }
    labelled_pdf = load_valid_transactions(data_dir)
    train_pdf = labelled_pdf[labelled_pdf.tx_datetime < HOLDOUT_FROM]
    test_pdf = labelled_pdf[labelled_pdf.tx_datetime >= HOLDOUT_FROM]
    is_flagged = ReferenceLogisticRegression(train_pdf).log_odds(test_pdf) > 0
    is_fraud = test_pdf.tx_fraud.to_numpy() == 1
    regression_metrics = report.pop("logistic_regression")
    counts = [
        len(train_pdf),
        len(test_pdf),
        is_fraud.sum(),
        is_flagged.sum(),
        (is_flagged & is_fraud).sum(),
    ]
    assert list(regression_metrics[1:]) == [
        *counts,
        pytest.approx((is_flagged == is_fraud).mean()),
    ]
    assert sorted(report) == [
        "decision_tree",
        "gradient_boosted_trees",
        "random_forest",
    ]
    for tree_metrics in report.values():
        assert tree_metrics.accuracy >= regression_metrics.accuracy - 0.02
        assert tree_metrics.n_caught >= regression_metrics.n_caught / 2


def test_history_features_improve_auc_when_fraud_deviates_from_customer_baseline(
    spark, tmp_path
):
    def build_transaction(row_id):
        customer_id = row_id % 20
        day = row_id // 20
        is_fraud = row_id % 13 == 0
        amount = 1.5**customer_id * (3 if is_fraud else 1) * (1 + row_id % 7 / 3)
        tx_datetime = datetime(2024, 11, 1) + timedelta(days=day)
        return (
            row_id,
            1,
            row_id,
            tx_datetime,
            customer_id,
            1,
            amount,
            int(is_fraud),
            None,
        )

    data_dir = write_tables(
        tmp_path, {"card_transactions": list(map(build_transaction, range(1800)))}
    )
    report_df = training.compare_history_features(spark, data_dir)
    (_, standard_auc), (_, history_auc) = collect_sorted_rows(
        report_df, "model_name", "roc_auc"
    )
    assert standard_auc < 0.7 and history_auc > 0.95


@pytest.mark.parametrize(
    "query",
    [
        training.train_model,
        training.train_per_dataset,
        training.train_and_score_holdout,
        training.tune_regularization,
        training.compare_algorithms,
        training.compare_history_features,
        training.monthly_retrain_backtest,
        evaluation.recalibrate_intercept,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_training_requires_both_classes(small):
    assert train_model(small.where("tx_fraud = 0")) is None
    assert tune_regularization(small.where("customer_id < 2")).collect() == []


def test_saved_model_matches_fitted_model(spark, odd_transactions, tmp_path):
    train_df = odd_transactions.withColumnRenamed("tx_fraud", "outcome")
    fit = train_model(train_df, ["terminal_id", "tx_hour"], "outcome", str(tmp_path))
    assert load_model(spark, str(tmp_path)) == fit.model
    assert (fit.model.features, fit.model.threshold) == (
        ("terminal_id", "tx_hour"),
        0.5,
    )


def test_fit_converges_with_extreme_outlier(spark):
    inliers = [(10.0, 0)] * 9 + [(10.0, 1), (20.0, 0), (20.0, 1)]
    amount_term, weekend_term, _ = train_model(
        create_labelled_transactions(spark, [*inliers, (1e13, 1)])
    ).model.terms
    assert amount_term.coefficient == pytest.approx(np.log(9) / 10, rel=1e-6)
    assert (weekend_term.scale, weekend_term.weight) == (0, 0)


def test_separable_classes_reach_near_zero_loss(spark):
    train_df = create_labelled_transactions(
        spark, [(10.0, 0), (11.0, 0), (12.0, 1), (500.0, 1)]
    )
    model = train_model(train_df, ["tx_amount"]).model
    error = F.abs(F.col("fraud_probability") - F.col("tx_fraud"))
    assert model.apply(train_df).agg(F.max(error)).first()[0] < 1e-6


def test_recalibrated_intercept_reproduces_observed_fraud_count(spark, data_dir):
    report = {
        r.dataset_id: r
        for r in evaluation.recalibrate_intercept(spark, data_dir).collect()
    }
    scores_pdf = run_duckdb_query(
        data_dir, f"FROM {SQL_LIVE_SCORES} WHERE tx_fraud IN (0, 1)"
    ).to_pandas()
    for dataset_id, dataset_pdf in scores_pdf.groupby("dataset_id"):
        actual = report.pop(dataset_id)
        n_fraud = dataset_pdf.tx_fraud.sum()
        assert actual[1:4] == (
            len(dataset_pdf),
            n_fraud,
            pytest.approx(dataset_pdf.p.sum()),
        )
        if 0 < n_fraud < len(dataset_pdf):
            shifted_log_odds = dataset_pdf.z + actual.intercept_shift
            assert (
                sigmoid(shifted_log_odds - 1e-7).sum()
                < n_fraud
                < sigmoid(shifted_log_odds + 1e-7).sum()
            )
        else:
            assert actual.intercept_shift is None
    assert not report


def test_recalibration_handles_saturated_probabilities(spark):
    scores = [(1, 1e6, 0), (1, 1e6, 1), (2, -50.0, 0), (2, 70.0, 1)]
    scores += [(3, -1e9, 1), (3, 3.0, 0), (3, 5.0, 0)]
    scored_df = create_dataframe(
        spark, "dataset_id bigint, log_odds double, tx_fraud int", scores
    )
    report_df = recalibrate_intercept(scored_df)
    shifts = [
        shift
        for _, shift in collect_sorted_rows(report_df, "dataset_id", "intercept_shift")
    ]
    assert shifts == pytest.approx([-1e6, -10.0, -4.0], abs=1e-6, rel=0)
