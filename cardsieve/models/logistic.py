"""The logistic-regression fraud model, as coefficients that compile to a column expression."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numbers import sigmoid
from cardsieve.operators.features import has_valid_features

# The standard features, and the short names that they go by in saved models and reports.
TERM_NAMES = {"tx_amount": "amount", "tx_is_weekend": "weekend", "tx_is_night": "night"}
DEFAULT_FEATURES = tuple(TERM_NAMES)

DEFAULT_MODEL_NAME = "live"
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Term:
    """A feature column, what it is multiplied by, and the weight of the scaled feature."""

    feature: str
    scale: float
    weight: float

    @property
    def name(self) -> str:
        """The feature's short name, or its column name if it has none."""
        return TERM_NAMES.get(self.feature, self.feature)

    @property
    def coefficient(self) -> float:
        """The weight of the unscaled feature."""
        return self.weight * self.scale


@dataclass(frozen=True)
class LogisticModel:
    """A row is predicted as fraud if its probability is above ``threshold``."""

    intercept: float
    terms: tuple[Term, ...]
    name: str = DEFAULT_MODEL_NAME
    threshold: float = DEFAULT_THRESHOLD
    active_from: datetime | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The columns that the model reads."""
        return tuple(term.feature for term in self.terms)

    def linear_score(self) -> Column:
        """The intercept plus every feature times its coefficient."""
        products = (term.coefficient * F.col(term.feature) for term in self.terms)
        return sum(products, F.lit(self.intercept))

    def log_odds(self) -> Column:
        """The linear score of a transaction; null if it lacks a time or a finite feature."""
        return F.when(has_valid_features(self.features), self.linear_score())

    def flags(self) -> Column:
        """Whether a transaction is predicted as fraud; null if it cannot be scored."""
        return sigmoid(self.log_odds()) > self.threshold

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``fraud_probability`` and ``prediction``, given the feature columns."""
        return with_prediction(
            rows.withColumn("log_odds", self.log_odds()), F.lit(self.threshold)
        )


def with_prediction(rows: DataFrame, threshold: Column) -> DataFrame:
    """Add the ``fraud_probability`` and 0/1 ``prediction`` that follow from ``log_odds``."""
    probable = rows.withColumn("fraud_probability", sigmoid(F.col("log_odds")))
    return probable.withColumn(
        "prediction", (F.col("fraud_probability") > threshold).cast("int")
    )
