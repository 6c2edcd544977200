"""Predicates, aggregates and display formatting for the fraud label."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.numbers import truncating_divide

LABEL = "tx_fraud"

# Class labels and their display names for charts.
NORMAL, FRAUD = 0, 1
NORMAL_NAME, FRAUD_NAME = "Not Fraud", "Fraud"


def is_fraud(label: str = LABEL) -> Column:
    """Return whether the row is labelled as fraud, or null if it is unlabelled."""
    return F.col(label) == FRAUD


def is_normal(label: str = LABEL) -> Column:
    """Return whether the row is labelled as normal, or null if it is unlabelled."""
    return F.col(label) == NORMAL


def is_valid_label(label: str = LABEL) -> Column:
    """Return whether the label is 0 or 1. Files can contain invalid values such as 2 or -1."""
    return F.col(label).isin(NORMAL, FRAUD)


def class_counts(label: str = LABEL) -> list[Column]:
    """Return the aggregate expressions ``n_fraud`` and ``n_normal``."""
    return [
        F.count_if(is_fraud(label)).alias("n_fraud"),
        F.count_if(is_normal(label)).alias("n_normal"),
    ]


def class_probability(label: int) -> Column:
    """Extract one class's probability from the Spark ML ``probability`` vector."""
    return F.when(
        F.col("probability").isNotNull(), vector_to_array("probability")[label]
    )


def label_name(label: str = LABEL) -> Column:
    """Return the class display name, or the raw value as a string if the label is invalid."""
    return (
        F.when(is_normal(label), NORMAL_NAME)
        .when(is_fraud(label), FRAUD_NAME)
        .otherwise(F.col(label).cast("string"))
    )


def format_percentage(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage string such as ``0.50%``.

    Rounds half up using integer arithmetic, so floating-point error cannot affect ties.
    """
    basis_points = truncating_divide(count * 20_000 + total, total * 2)
    return F.format_string(
        "%d.%02d%%", truncating_divide(basis_points, 100), basis_points % 100
    )
