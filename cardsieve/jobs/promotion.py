"""Retrain on corrected data and promote the new model if it outperforms the live one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL
from cardsieve.functions.numbers import softplus
from cardsieve.functions.times import TIME_FEATURES, is_at_or_after
from cardsieve.models.examples import count_examples, example_row_count
from cardsieve.models.fitting import GROUP, fit_groups
from cardsieve.models.logistic import (
    DEFAULT_FEATURES,
    DEFAULT_MODEL_NAME,
    LogisticModel,
)
from cardsieve.models.registry import load_model, save_models
from cardsieve.operators.versions import VERSION_ORDER, latest_per_key, latest_verdicts
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialized
from cardsieve.sources.tables import create_small_df
from cardsieve.sources.versioned import VersionedTable

RETRAINED, PREVIOUS = "retrained", "previous"

_REPORT_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, n_fraud bigint, log_loss double, "
    "in_use boolean"
)


def retrain_and_promote(
    transactions: DataFrame,
    reports: DataFrame,
    live_path: str,
    destination: str,
    test_start: str,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Retrain on corrected rows before ``test_start`` and compare with the live model on the rest.

    The model with the lower log loss is saved as ``live`` in the model table at ``destination``,
    which may be ``live_path``. Ties keep the live model. Both candidates are also saved there, as
    ``retrained`` and ``previous``. All three are updated atomically, so an interrupted run still
    leaves a live model. Returns one row per candidate. If the test set is empty or the training
    data is missing a class, the result is empty and no model is promoted.
    """
    spark = transactions.sparkSession
    live = load_model(spark, live_path)
    if not isinstance(live, LogisticModel):
        raise ValueError(f"{live_path} is not a table of logistic models")
    if not VersionedTable(spark, destination).exists:
        save_models(spark, destination, [live])

    all_features = list(dict.fromkeys([*features, *live.features]))
    df = get_corrected_transactions(
        transactions, reports, [n for n in all_features if n not in TIME_FEATURES]
    )
    counts = count_examples(
        df, all_features, by=[is_at_or_after(test_start).alias("is_test")]
    )
    with materialized(counts) as examples:
        training = examples.filter(~F.col("is_test"))
        test = examples.filter("is_test")
        fits = (
            []
            if test.isEmpty()
            else fit_groups(training.withColumn(GROUP, F.lit(0)), features)
        )
        if not fits:
            return create_small_df(spark, [], _REPORT_SCHEMA)
        candidates = [live, replace(fits[0].model, name=RETRAINED)]
        n_test, n_fraud, *losses = _evaluate_models(test, candidates)

    best_model = candidates[1] if losses[1] < losses[0] else live
    promoted = replace(best_model, name=DEFAULT_MODEL_NAME)
    previous = replace(live, name=PREVIOUS)
    save_models(
        spark,
        destination,
        [promoted, candidates[1], replace(previous, active_from=None)],
    )
    row_counts = {"n_train": fits[0].n_rows, "n_test": n_test, "n_fraud": n_fraud}
    report = [
        {
            "model_name": model.name,
            **row_counts,
            "log_loss": loss,
            "in_use": model is best_model,
        }
        for model, loss in zip(candidates, losses)
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def get_corrected_transactions(
    transactions: DataFrame, reports: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Return the timestamp, ``extra_columns`` and label of each transaction's latest version.

    The latest verdict, if any, overrides the label. Rows without a transaction id are all passed
    through unchanged.
    """
    columns = ["tx_datetime", *extra_columns, LABEL]
    require_columns(transactions, "transaction_id", *VERSION_ORDER, *columns)
    versions = transactions.select("transaction_id", *VERSION_ORDER, *columns)
    keyed_versions = require_and_drop_nulls(versions, "transaction_id")
    latest = latest_per_key(keyed_versions, ["transaction_id"], VERSION_ORDER)
    verdicts = latest_verdicts(reports).select(
        "transaction_id", F.col(LABEL).alias("verdict")
    )
    corrected = latest.join(verdicts, "transaction_id", "left")
    corrected = corrected.withColumn(LABEL, F.coalesce("verdict", LABEL))
    return corrected.select(columns).union(
        versions.filter("transaction_id IS NULL").select(columns)
    )


def _evaluate_models(examples: DataFrame, models: Sequence[LogisticModel]) -> tuple:
    """Return the row count and fraud count, followed by each model's mean log loss."""
    n_rows = F.sum(example_row_count())
    logits = (model.linear_score() for model in models)
    losses = (
        F.col("n_fraud") * softplus(-z) + F.col("n_normal") * softplus(z)
        for z in logits
    )
    mean_losses = (F.sum(loss) / n_rows for loss in losses)
    return examples.agg(n_rows, F.sum("n_fraud"), *mean_losses).first()
