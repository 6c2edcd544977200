"""In-memory, row-level logistic regression used as a reference for the distributed fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cardsieve.plans.inputs import sql_with_features
from tests.comparing import run_duckdb_query

TERMS = ["intercept", "amount", "weekend", "night"]


def load_valid_transactions(data_dir: str, labelled: bool = True) -> pd.DataFrame:
    """Load transactions with complete features and, if ``labelled``, a label of 0 or 1."""
    sql = f"""
        SELECT row_id, dataset_id, tx_datetime, tx_amount, weekend, night, tx_fraud, month_key,
               year(tx_datetime) * 12 + month(tx_datetime) AS month_no,
               coalesce((customer_id % 3 + 3) % 3, 0) AS fold
        FROM {sql_with_features()} WHERE complete AND (tx_fraud IN (0, 1) OR NOT {labelled})"""
    return run_duckdb_query(data_dir, sql).to_pandas()


def get_term_values(terms_df: DataFrame, column: str = "weight") -> list[float]:
    """Return the value of ``column`` for each term, in ``TERMS`` order (intercept first)."""
    values_by_term = dict(terms_df.select("term", column).collect())
    assert sorted(values_by_term) == sorted(TERMS)
    return [values_by_term[term] for term in TERMS]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, pdf: pd.DataFrame) -> np.ndarray:
    return np.logaddexp(0, np.where(pdf.tx_fraud == 1, -log_odds, log_odds))


def _build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf.tx_amount, pdf.weekend, pdf.night])


class ReferenceLogisticRegression:
    """Logistic regression fitted by damped IRLS. Asserts that the gradient converges to zero."""

    def __init__(self, pdf: pd.DataFrame, penalty: float = 0.0, balanced: bool = False):
        labels = pdf.tx_fraud.to_numpy()
        stddevs = _build_design_matrix(pdf)[:, 1:].std(axis=0, ddof=1)
        self.scales = np.array(
            [1.0, *(1 / stddev if stddev else 0.0 for stddev in stddevs)]
        )
        features = _build_design_matrix(pdf) * self.scales
        sample_weights = 0.5 / np.bincount(labels)[labels] if balanced else 1 / len(pdf)
        ridge = np.diag([0.0, penalty, penalty, penalty])
        self.weights = np.zeros(len(TERMS))
        for _ in range(150):
            probs = sigmoid(features @ self.weights)
            gradient = (
                features.T @ (sample_weights * (probs - labels)) + ridge @ self.weights
            )
            hessian = (
                features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
            )
            step = np.linalg.pinv(hessian) @ gradient
            self.weights -= step / 2
            if np.abs(step).max() < 1e-10:
                break
        assert np.abs(gradient).max() < 1e-9

    def log_odds(self, pdf: pd.DataFrame) -> np.ndarray:
        return _build_design_matrix(pdf) @ (self.scales * self.weights)
