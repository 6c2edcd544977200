"""Training data aggregated to one row per distinct combination of feature values.

An *example* holds feature values and their row counts per class, ``n_fraud`` and ``n_normal``.
This aggregation is lossless for model fitting. Because amounts repeat, each training pass scans
far fewer rows than there are transactions, and the transactions themselves are read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, class_counts, is_valid_label
from cardsieve.models.logistic import DEFAULT_FEATURES
from cardsieve.operators.features import has_valid_features, with_model_inputs


def filter_trainable_rows(
    transactions: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return the rows with finite features and a label of 0 or 1."""
    features_df = with_model_inputs(transactions, [*features, label])
    return features_df.filter(has_valid_features(features) & is_valid_label(label))


def count_examples(
    transactions: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    label: str = LABEL,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Count valid rows per class, grouped by the ``by`` keys and the feature values."""
    valid_df = filter_trainable_rows(transactions, features, label)
    return valid_df.groupBy(*by, *features).agg(*class_counts(label))


def regroup_examples(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group examples by the ``by`` columns and sum their class counts."""
    return examples.groupBy(*by).agg(*class_totals())


def class_totals() -> list[Column]:
    """Return aggregate expressions that sum ``n_fraud`` and ``n_normal`` over examples."""
    return [F.sum("n_fraud").alias("n_fraud"), F.sum("n_normal").alias("n_normal")]


def example_row_count() -> Column:
    """Return the number of source rows aggregated into an example."""
    return F.col("n_fraud") + F.col("n_normal")
