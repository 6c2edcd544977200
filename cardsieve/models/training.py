"""Training the fraud model: on all rows, per dataset, and with a cross-validated penalty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL
from cardsieve.functions.times import month_key, month_number, month_number_to_date
from cardsieve.models.examples import count_examples, regroup_examples
from cardsieve.models.fitting import GROUP, Fit, evaluate_fits, fit_groups
from cardsieve.models.logistic import DEFAULT_FEATURES, DEFAULT_MODEL_NAME
from cardsieve.models.registry import save_models
from cardsieve.schema import require_columns
from cardsieve.sources.scratch import materialize, materialized
from cardsieve.sources.tables import create_small_df

# Keeps the weights finite when a small training set is perfectly separable.
WEAK_PENALTY = 0.001


def train_model(
    transactions: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    label: str = LABEL,
    path: str | None = None,
    name: str = DEFAULT_MODEL_NAME,
    penalty: float = 0.0,
    balanced: bool = False,
) -> Fit | None:
    """Fit the model on all valid rows and, if ``path`` is given, save it there under ``name``.

    With ``balanced``, both classes get equal total weight regardless of class imbalance. If either
    class is missing, nothing is fitted or saved and the result is None.
    """
    examples_df = count_examples(transactions, features, label).withColumn(
        GROUP, F.lit(0)
    )
    fits = [
        _with_model_name(fit, name)
        for fit in fit_groups(examples_df, features, [penalty], balanced)
    ]
    _save_fits(transactions.sparkSession, path, fits)
    return fits[0] if fits else None


def train_per_dataset(
    transactions: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    path: str | None = None,
    penalty: float = WEAK_PENALTY,
) -> list[Fit]:
    """Fit a model on each dataset that contains both classes, and save it under the dataset ID."""
    require_columns(transactions, "dataset_id")
    examples_df = count_examples(
        transactions, features, by=[F.col("dataset_id").alias(GROUP)]
    )
    fits = [
        _with_model_name(fit, str(fit.group))
        for fit in fit_groups(examples_df, features, [penalty])
    ]
    _save_fits(transactions.sparkSession, path, fits)
    return fits


def tune_regularization(
    transactions: DataFrame,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
    n_folds: int = 3,
    features: Sequence[str] = DEFAULT_FEATURES,
    path: str | None = None,
    name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Cross-validate the penalties ``10 ** exponent``, and save the best model, fitted on all rows.

    Folds are grouped by customer to prevent leakage into the holdout set. Returns each exponent's
    ``holdout_log_loss`` and ``is_best``, with ties going to the stronger penalty. The result is
    empty if any training set lacks a class. Full-data and per-fold fits share the same passes.
    """
    require_columns(transactions, "customer_id")
    spark = transactions.sparkSession
    full_data_group = n_folds
    exponent_by_penalty = {10.0**exponent: exponent for exponent in exponents}
    fold = (
        F.coalesce(F.pmod("customer_id", F.lit(n_folds)), F.lit(0))
        .cast("int")
        .alias(GROUP)
    )
    with materialized(count_examples(transactions, features, by=[fold])) as holdout_df:
        train_groups = F.explode(
            F.array_remove(F.lit([*range(n_folds), full_data_group]), F.col(GROUP))
        )
        train_df = regroup_examples(
            holdout_df.withColumn(GROUP, train_groups), [GROUP, *features]
        )
        fits = fit_groups(train_df, features, list(exponent_by_penalty))
        if len({fit.group for fit in fits}) <= n_folds:
            fits = []
        losses = evaluate_fits(holdout_df, fits).groupBy("penalty")
        mean_loss = F.sum("total_loss") / F.sum("n_test")
        results = losses.agg(
            F.sum("n_test").alias("n_rows"), mean_loss.alias("loss")
        ).collect()

    best = min(results, key=lambda result: (result.loss, -result.penalty), default=None)
    best_fits = [
        fit
        for fit in fits
        if fit.group == full_data_group and fit.penalty == best.penalty
    ]
    _save_fits(spark, path, [_with_model_name(fit, name) for fit in best_fits])
    report = [
        {
            "penalty_exponent": exponent_by_penalty[result.penalty],
            "n_rows": result.n_rows,
            "holdout_log_loss": result.loss,
            "is_best": result is best,
        }
        for result in sorted(results)
    ]
    schema = (
        "penalty_exponent int, n_rows bigint, holdout_log_loss double, is_best boolean"
    )
    return create_small_df(spark, report, schema)


def monthly_retrain_backtest(
    transactions: DataFrame,
    n_months: int = 3,
    features: Sequence[str] = DEFAULT_FEATURES,
    penalty: float = WEAK_PENALTY,
) -> DataFrame:
    """For each month, train on the preceding ``n_months`` and evaluate on that month."""
    month = F.col(GROUP)
    monthly_df = materialize(
        count_examples(
            transactions, features, by=[month_number("tx_datetime").alias(GROUP)]
        )
    )
    train_df = monthly_df.withColumn(
        GROUP, F.explode(F.sequence(month + 1, month + n_months))
    )
    fits = fit_groups(
        regroup_examples(train_df, [GROUP, *features]), features, [penalty]
    )
    return evaluate_fits(monthly_df, fits).select(
        month_key(month_number_to_date(month)).alias("tx_month"),
        "n_train",
        "n_test",
        (F.col("total_loss") / F.col("n_test")).alias("log_loss"),
        (F.col("expected_fraud") / F.col("n_test")).alias("mean_probability"),
        (F.col("n_fraud") / F.col("n_test")).alias("fraud_rate"),
    )


def describe_fits(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """Return the scale, weight and row counts per fit and ``term``, including the intercept."""
    rows = [
        {
            GROUP: fit.group,
            "term": term,
            "scale": scale,
            "weight": weight,
            "n_rows": fit.n_rows,
            "n_fraud": fit.n_fraud,
            "n_normal": fit.n_normal,
        }
        for fit in fits
        for term, scale, weight in [
            ("intercept", 1.0, fit.model.intercept),
            *((term.name, term.scale, term.weight) for term in fit.model.terms),
        ]
    ]
    return create_small_df(
        spark,
        rows,
        f"{GROUP} bigint, term string, scale double, weight double, "
        "n_rows bigint, n_fraud bigint, n_normal bigint",
    )


def _with_model_name(fit: Fit, name: str) -> Fit:
    return replace(fit, model=replace(fit.model, name=name))


def _save_fits(spark: SparkSession, path: str | None, fits: Sequence[Fit]) -> None:
    if path is not None:
        save_models(spark, path, [fit.model for fit in fits])
