"""Saving and loading models.

A logistic model is stored as one row of a Parquet table: ``model_name``, ``active_from``,
``intercept``, ``threshold``, and ``weight_<term>`` and ``scale_<term>`` for each feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.logistic import (
    DEFAULT_MODEL_NAME,
    TERM_NAMES,
    LogisticModel,
    Term,
)
from cardsieve.models.spark_ml import SparkMlModel
from cardsieve.schema import require_columns
from cardsieve.sources import files
from cardsieve.sources.tables import create_small_df
from cardsieve.sources.versioned import WRITE_PREFIX, VersionedTable

Model = LogisticModel | SparkMlModel

_FEATURE_BY_TERM = {name: feature for feature, name in TERM_NAMES.items()}


class ModelNotFoundError(FileNotFoundError):
    """Raised when the requested model does not exist at the given path."""


def save_models(
    spark: SparkSession, path: str, models: Sequence[LogisticModel], **metadata: object
) -> None:
    """Atomically upsert ``models`` into the table at ``path``, keyed by model name.

    ``metadata`` is written in the same commit, so a job can track what it has saved.
    """
    if not models:
        return
    rows = [_to_row(model) for model in models]
    numeric_cols = dict.fromkeys(name for row in rows for name in list(row)[2:])
    schema = [
        "model_name string",
        "active_from timestamp_ntz",
        *(f"`{c}` double" for c in numeric_cols),
    ]
    updates_df = create_small_df(spark, rows, ", ".join(schema))
    table = VersionedTable(spark, path)
    unchanged_df = table.read_like(updates_df).join(
        updates_df, "model_name", "left_anti"
    )
    table.replace(
        updates_df.unionByName(unchanged_df, allowMissingColumns=True), **metadata
    )


def load_model(spark: SparkSession, path: str, name: str = DEFAULT_MODEL_NAME) -> Model:
    """Load the model ``name`` from a model table, or the Spark ML model saved at ``path``."""
    if _is_pipeline(spark, path):
        return SparkMlModel(
            PipelineModel.read().session(spark).load(path), PurePath(path).name
        )
    row = _read_models(spark, path).filter(F.col("model_name") == name).first()
    if row is None:
        raise ModelNotFoundError(f"no model named {name!r} is saved at {path}")
    return _from_row(row)


def load_models(spark: SparkSession, path: str) -> list[Model]:
    """Load all models in a model table, sorted by name, or the Spark ML model saved at ``path``."""
    if _is_pipeline(spark, path):
        return [load_model(spark, path)]
    rows = _read_models(spark, path).collect()
    if not rows:
        raise ModelNotFoundError(f"no model is saved at {path}")
    return sorted(map(_from_row, rows), key=lambda model: model.name)


def _is_pipeline(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/stages")


def _read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_models`, or plain Parquet with the same schema."""
    names = files.list_names(spark, path)
    if names and not any(name.startswith(WRITE_PREFIX) for name in names):
        models_df = spark.read.parquet(path)
    elif (table := VersionedTable(spark, path)).exists:
        models_df = table.read()
    else:
        raise ModelNotFoundError(f"no model is saved at {path}")
    require_columns(models_df, "model_name", "active_from", "intercept", "threshold")
    return models_df


def _to_row(model: LogisticModel) -> dict:
    row = {
        "model_name": model.name,
        "active_from": model.active_from,
        "intercept": model.intercept,
        "threshold": model.threshold,
    }
    for term in model.terms:
        if term.feature in _FEATURE_BY_TERM:
            raise ValueError(
                f"{term.feature!r} stands for a standard feature; rename the column"
            )
        row |= {f"weight_{term.name}": term.weight, f"scale_{term.name}": term.scale}
    return row


def _from_row(row: Row) -> LogisticModel:
    weights = {
        column.removeprefix("weight_"): weight
        for column, weight in row.asDict().items()
        if column.startswith("weight_") and weight is not None
    }
    terms = tuple(
        Term(_FEATURE_BY_TERM.get(name, name), row[f"scale_{name}"], weight)
        for name, weight in weights.items()
    )
    return LogisticModel(
        row.intercept, terms, row.model_name, row.threshold, row.active_from
    )
