"""Score transactions with a saved model and write its predictions and evaluation reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.labels import FRAUD, LABEL, is_valid_label
from cardsieve.models.logistic import DEFAULT_MODEL_NAME
from cardsieve.models.registry import load_model
from cardsieve.models.scoring import score
from cardsieve.operators.evaluation import (
    ScoreCounts,
    ranking_quality,
    score_drift,
    score_gains,
    count_labels_by_score,
)
from cardsieve.operators.risk import daily_review_queue, prediction_table
from cardsieve.schema import has_column, require_columns, require_and_drop_nulls
from cardsieve.session import run_concurrently
from cardsieve.sources.outputs import replace_output

_SCORES = ("log_odds", "fraud_probability")


def write_model_report(
    transactions: DataFrame,
    model_path: str,
    destination: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score all rows with the model at ``model_path``, write five tables and return the report.

    The model may be a cardsieve model or any Spark ML ``PipelineModel`` for binary classification
    that outputs probabilities. Scoring runs once to produce ``predictions``, from which ``report``,
    ``review_queue``, ``gains`` and ``drift`` are derived. Each is a Parquet directory under
    ``destination`` and is overwritten on rerun.
    """
    require_columns(
        transactions, "row_id", "dataset_id", "customer_id", "tx_datetime", LABEL
    )
    spark = transactions.sparkSession
    scored = score(transactions, load_model(spark, model_path, model_name))
    if not has_column(scored, "fraud_probability"):
        raise ValueError(f"the model at {model_path} gives no probabilities")
    output = scored.select(*prediction_table(scored).columns, *_SCORES)
    predictions = require_and_drop_nulls(
        replace_output(output, f"{destination}/predictions"), *_SCORES
    )

    score_counts = count_labels_by_score(predictions, by=["dataset_id"])
    report_builders = {
        "report": partial(dataset_report, levels=score_counts),
        "review_queue": daily_review_queue,
        "gains": partial(score_gains, levels=score_counts),
        "drift": score_drift,
    }

    def write_report(name: str) -> DataFrame:
        return replace_output(
            report_builders[name](predictions), f"{destination}/{name}"
        )

    return run_concurrently(spark, write_report, report_builders)[0]


def dataset_report(scored: DataFrame, levels: ScoreCounts | None = None) -> DataFrame:
    """Compute the alert count, mean ``fraud`` score, accuracy and ROC AUC for each dataset.

    Accuracy and ROC AUC use labelled rows only. For ``levels``, see :func:`ranking_quality`.
    """
    is_correct = F.when(is_valid_label(), F.col("prediction") == F.col(LABEL))
    totals = scored.groupBy("dataset_id").agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("prediction") == FRAUD).alias("n_flagged"),
        (F.avg("fraud_probability") * 100).alias("fraud"),
        F.count_if(is_valid_label()).alias("n_labelled"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
    auc_df = ranking_quality(scored, ["dataset_id"], levels).select(
        "dataset_id", "roc_auc"
    )
    return totals.join(auc_df, "dataset_id", "left")
