"""Tests for reports on externally trained models, and for model retraining and promotion."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC

from cardsieve.cli import main
from cardsieve.jobs import model_report
from cardsieve.jobs.model_report import write_model_report
from cardsieve.jobs.promotion import retrain_and_promote
from cardsieve.models import fitting
from cardsieve.models.registry import (
    ModelNotFoundError,
    load_model,
    load_models,
    save_models,
)
from cardsieve.models.scoring import score_with_each_model
from cardsieve.models.spark_ml import train_classifier
from cardsieve.models.training import train_model
from cardsieve.operators import evaluation, ordering
from cardsieve.plans import training
from cardsieve.plans.inputs import models_path as models_in
from cardsieve.plans.inputs import sql_with_features, transactions
from cardsieve.sources.outputs import replace_output
from cardsieve.sources.tables import read_table
from tests.comparing import (
    assert_same_table,
    with_read_counter,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.plain_fit import ReferenceLogisticRegression, log_loss
from tests.stopping import Stopped, stopping_after

CORRECTED_ROWS_SQL = f"""
WITH verdicts AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, tx_fraud AS verdict FROM label_reports
    WHERE tx_fraud IS NOT NULL ORDER BY reported_at DESC, report_id DESC),
latest AS (
    SELECT * REPLACE (coalesce(verdict, tx_fraud) AS tx_fraud)
    FROM card_transactions LEFT JOIN verdicts USING (transaction_id)
    WINDOW versions AS (PARTITION BY transaction_id ORDER BY dataset_id DESC, row_id DESC)
    QUALIFY transaction_id IS NULL OR row_number() OVER versions = 1)
FROM {sql_with_features("latest")} WHERE complete AND tx_fraud IN (0, 1)"""


def test_all_reports_support_decision_tree_model(
    spark, odd_transactions, small_csv, tmp_path
):
    path = str(tmp_path / "tree")
    train_classifier(odd_transactions, DecisionTreeClassifier(maxDepth=6)).stages.save(
        path
    )
    report = (
        write_model_report(odd_transactions, path, str(tmp_path))
        .where("dataset_id = 9")
        .first()
    )
    assert (
        report.n_labelled < report.n_scored
        and report.accuracy > 0.8
        and report.roc_auc > 0.7
    )
    row_counts = {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in ("predictions", "gains", "review_queue", "drift")
    }
    assert (row_counts["predictions"], row_counts["gains"]) == (1500, 100) and all(
        row_counts.values()
    )

    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "accuracy")
    assert main(["ingest", store_path, small_csv, "small"]) == 0
    assert main(["--output", output_path, "accuracy", store_path, path]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "model_name", "n_rows"
    ) == [("tree", 7)]


def test_report_requires_model_with_probabilities(odd_transactions, small, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(ModelNotFoundError):
        write_model_report(odd_transactions, path, str(tmp_path))
    train_classifier(small, LinearSVC(maxIter=1)).stages.save(path)
    with pytest.raises(ValueError, match="no probabilities"):
        write_model_report(odd_transactions, path, str(tmp_path))


@pytest.mark.parametrize("n_at_one_price", [0, 6000])
def test_reports_reuse_score_counts(
    spark, models_path, tmp_path, monkeypatch, n_at_one_price
):
    df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "id % 3 AS dataset_id",
        "id % 50 AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS tx_datetime",
        f"IF(id < {n_at_one_price}, 9.99, pmod(hash(id), 1000) / 4) AS tx_amount",
        "INT(id % 7 = 0) AS tx_fraud",
    )
    n_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        model_report,
        "replace_output",
        lambda *args: with_read_counter(replace_output(*args), n_read),
    )
    write_model_report(df, models_path, str(tmp_path))
    assert n_read.value == 5 * 20_000
    row_level_gains = evaluation.score_gains(
        spark.read.parquet(str(tmp_path / "predictions"))
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "gains"))
    ) == collect_sorted_rows(row_level_gains)


@pytest.mark.parametrize(
    ("log_odds", "n_rows", "n_bands"),
    [
        pytest.param("tx_amount", 1500, 100, id="odd_scores_at_band_ends"),
        pytest.param("tx_amount", 1500, 3, id="odd_scores_inside_bands"),
        pytest.param("0D * tx_amount", 1500, 7, id="zeros_of_either_sign"),
        pytest.param("1D", 1500, 7, id="one_score"),
        pytest.param("tx_amount", 10, 100, id="fewer_rows_than_bands"),
        pytest.param("tx_amount", 0, 100, id="no_rows"),
    ],
)
def test_preaggregated_gains_match_row_level_gains(
    odd_transactions, monkeypatch, log_odds, n_rows, n_bands
):
    monkeypatch.setattr(evaluation, "MAX_LEVELS_SHARE", 2)
    monkeypatch.setattr(evaluation, "MAX_KEPT_SHARE", 2)
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
    base_df = odd_transactions.limit(n_rows).selectExpr(
        "row_id",
        "nullif(dataset_id, 3) AS dataset_id",
        "tx_fraud",
        f"{log_odds} AS log_odds",
    )
    scored_df = base_df.union(base_df.where("row_id % 2 = 0"))
    score_counts = evaluation.count_labels_by_score(scored_df, by=["dataset_id"])
    gains = evaluation.score_gains(scored_df, n_bands, score_counts)
    assert_same_table(
        gains.toArrow(), evaluation.score_gains(scored_df, n_bands).toArrow()
    )


def test_better_model_is_promoted_atomically(spark, sample_dir, tmp_path):
    live_path = models_in(sample_dir)
    destination = str(tmp_path)
    inputs = transactions(spark, sample_dir), read_table(
        spark, sample_dir, "label_reports"
    )
    with pytest.raises(Stopped), stopping_after(1, tmp_path):
        retrain_and_promote(*inputs, live_path, destination, "2025-01-01")
    assert load_model(spark, destination) == load_model(spark, live_path)

    live, retrained = retrain_and_promote(
        *inputs, live_path, destination, "2025-01-01"
    ).collect()
    pdf = run_duckdb_query(sample_dir, CORRECTED_ROWS_SQL).to_pandas()
    train = pdf[pdf.tx_datetime < "2025-01-01"]
    test = pdf[pdf.tx_datetime >= "2025-01-01"]
    loss = log_loss(ReferenceLogisticRegression(train).log_odds(test), test).mean()
    assert retrained[1:5] == (
        len(train),
        len(test),
        test.tx_fraud.sum(),
        pytest.approx(loss),
    )
    assert (live.in_use, retrained.in_use) == (
        live.log_loss <= loss,
        live.log_loss > loss,
    )
    best_model = load_model(
        spark, destination, "retrained" if retrained.in_use else "previous"
    )
    assert load_model(spark, destination).terms == best_model.terms


def test_no_model_is_promoted_on_empty_input(spark, empty_dir):
    assert training.retrain_and_promote(spark, empty_dir).collect() == []


def test_unconverged_fit_raises_and_saves_nothing(
    odd_transactions, tmp_path, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_PASSES", 2)
    with pytest.raises(fitting.NotConvergedError):
        train_model(odd_transactions, path=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_scoring_scales_to_thousands_of_models(spark, small, models_path, tmp_path):
    live = load_model(spark, models_path)
    save_models(spark, str(tmp_path), [replace(live, name=str(i)) for i in range(2500)])
    scored_df = score_with_each_model(small, load_models(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(
            scored_df.groupBy("TRANSACTION_ID", "log_odds").count(), "count"
        )
        == [(2500,)] * 8
    )
