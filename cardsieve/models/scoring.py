"""Applying models to transactions. Scoring is a projection: it needs no join and no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.expressions import nested_literal
from cardsieve.functions.labels import FRAUD
from cardsieve.functions.times import is_at_or_after
from cardsieve.models.examples import count_examples, regroup_examples
from cardsieve.models.logistic import LogisticModel, with_prediction
from cardsieve.models.registry import Model
from cardsieve.operators.features import has_valid_features, with_model_inputs

_MODEL_SCORE_SCHEMA = "struct<model_name string, log_odds double, threshold double>"
_MODELS_SCHEMA = (
    "array<struct<model_name string, threshold double, _weights array<double>>>"
)


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add the time features, ``fraud_probability`` and ``prediction`` to every row.

    Rows with a null timestamp or a null or non-finite feature are kept with null scores.
    """
    return model.apply(with_model_inputs(df, model.features))


def score_complete_rows(df: DataFrame, model: Model) -> DataFrame:
    """Like :func:`score`, but drop rows that cannot be scored."""
    return model.apply(_filter_complete_rows(df, [model]))


def score_with_each_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per ``model_name`` for each input row that all models can score.

    If all models are logistic, they share a single scan. Otherwise each model scans the input.
    """
    complete_df = _filter_complete_rows(df, models)
    if all(isinstance(model, LogisticModel) for model in models):
        return _with_model_scores(complete_df, models)
    scored_dfs = (
        model.apply(complete_df).withColumn("model_name", F.lit(model.name))
        for model in models
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def count_scores(transactions: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Return the class counts ``n_fraud`` and ``n_normal`` per model and ``log_odds`` value.

    Rows are pre-aggregated by feature values, so each model scores only distinct feature vectors.
    """
    scored_df = _with_model_scores(
        count_examples(transactions, _required_features(models)), models
    )
    return regroup_examples(scored_df, ["model_name", "log_odds"])


def with_model_predictions(df: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Add ``<model name>_prediction`` for each model, keeping only rows all models can score."""
    predictions = {
        f"{model.name}_prediction": model.flags().cast("int") for model in models
    }
    return _filter_complete_rows(df, models).withColumns(predictions)


def score_with_active_model(
    df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Score each row with the model active as of its timestamp, and add that ``model_name``.

    Ties on ``active_from`` go to the name that sorts last. Rows with a null timestamp, or that
    predate the first model, get a null model name and null scores.
    """
    deployed_models = [model for model in models if model.active_from is not None]
    active_score = F.when(F.lit(False), F.lit(None).cast(_MODEL_SCORE_SCHEMA))
    for model in sorted(
        deployed_models, key=lambda model: (model.active_from, model.name), reverse=True
    ):
        model_score = _model_score_struct(model, model.log_odds())
        active_score = active_score.when(
            is_at_or_after(model.active_from.isoformat()), model_score
        )
    active_df = with_model_inputs(df, _required_features(deployed_models)).withColumn(
        "_in_force", active_score
    )
    scored_df = with_prediction(
        active_df.select("*", "_in_force.*"), F.col("threshold")
    )
    return scored_df.drop("_in_force", "threshold")


def explain_scores(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Return flagged rows with each feature's log-odds contribution relative to the feature mean.

    Adds ``<term>_effect`` for each feature, and ``amount_suffices``: whether the row would still
    be flagged if every feature except the amount were 0.
    """
    scored_df = score_complete_rows(df, model)
    means = scored_df.agg(
        F.struct(*(F.avg(name).alias(name) for name in model.features))
    ).scalar()
    explanation_cols = {}
    for term in model.terms:
        centered_feature = F.col(term.feature) - F.col("_means")[term.feature]
        explanation_cols[f"{term.name}_effect"] = term.coefficient * centered_feature
    amount_terms = tuple(term for term in model.terms if term.feature == "tx_amount")
    explanation_cols["amount_suffices"] = replace(model, terms=amount_terms).flags()
    flagged_df = scored_df.filter(F.col("prediction") == FRAUD)
    return (
        flagged_df.withColumn("_means", means)
        .withColumns(explanation_cols)
        .drop("_means")
    )


def _required_features(models: Sequence[Model]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.features))


def _filter_complete_rows(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    features = _required_features(models)
    return with_model_inputs(df, features).filter(has_valid_features(features))


def _with_model_scores(
    complete_df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Score rows with every model, using one literal so the plan does not grow per model."""
    features = _required_features(models)
    model_rows = []
    for model in models:
        coefficients = {term.feature: term.coefficient for term in model.terms}
        weights = [model.intercept, *(coefficients.get(name, 0.0) for name in features)]
        model_rows.append(
            {
                "model_name": model.name,
                "threshold": model.threshold,
                "_weights": weights,
            }
        )
    weights = F.col("_weights")
    products = (weights[i] * F.col(name) for i, name in enumerate(features, start=1))
    exploded_df = complete_df.select(
        "*", F.inline(nested_literal(model_rows, _MODELS_SCHEMA))
    )
    scored_df = exploded_df.withColumn("log_odds", sum(products, weights[0]))
    return with_prediction(scored_df, F.col("threshold")).drop("threshold", "_weights")


def _model_score_struct(model: LogisticModel, log_odds: Column) -> Column:
    return F.struct(
        F.lit(model.name).alias("model_name"),
        log_odds.alias("log_odds"),
        F.lit(model.threshold).alias("threshold"),
    )
