"""Score stored transactions into a prediction table, or score CSV files directly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import is_at_or_after
from cardsieve.models.logistic import DEFAULT_MODEL_NAME
from cardsieve.models.registry import Model, load_model
from cardsieve.models.scoring import score, score_complete_rows
from cardsieve.models.training import train_model
from cardsieve.operators.browse import drop_index_column
from cardsieve.operators.risk import prediction_table
from cardsieve.operators.uploads import (
    REQUIRED_SCORING_COLUMNS,
    split_by_required_columns,
    parse_transactions,
)
from cardsieve.schema import require_columns
from cardsieve.sources.csv_files import read_transactions
from cardsieve.sources.outputs import replace_output
from cardsieve.sources.uploads import Uploads, read_csv_uploads, build_submissions


@dataclass(frozen=True)
class ScoredUploads:
    """Predictions, plus the upload metadata and ``missing_columns`` of any skipped files."""

    predictions: DataFrame
    left_out: DataFrame


def write_predictions(
    transactions: DataFrame,
    model_path: str,
    destination: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score every row with a saved model, write Parquet to ``destination`` and return the result.

    A rerun overwrites the previous predictions.
    """
    model = load_model(transactions.sparkSession, model_path, model_name)
    return replace_output(prediction_table(score(transactions, model)), destination)


def score_file(
    spark: SparkSession,
    path: str,
    model_path: str,
    model_name: str = DEFAULT_MODEL_NAME,
    multiline: bool = False,
) -> DataFrame:
    """Return predictions for one CSV file, including its input columns. Nothing is written."""
    model = load_model(spark, model_path, model_name)
    transactions = drop_index_column(
        read_transactions(spark, path, multiline=multiline)
    )
    return prediction_table(score(transactions, model))


def score_csv_files(
    spark: SparkSession,
    pattern: str,
    model_path: str,
    model_name: str = DEFAULT_MODEL_NAME,
    multiline: bool = False,
) -> ScoredUploads:
    """Score the CSV files matching ``pattern``, using each file's header. Nothing is written."""
    submissions = build_submissions(spark, pattern, multiline)
    model = load_model(spark, model_path, model_name)
    return score_uploads(read_csv_uploads(spark, submissions), model)


def score_uploads(uploads: Uploads, model: Model) -> ScoredUploads:
    """Score every row of the uploads whose header includes the timestamp and amount columns."""
    scorable, skipped = split_by_required_columns(
        uploads, REQUIRED_SCORING_COLUMNS, "scored"
    )
    return ScoredUploads(
        prediction_table(score(parse_transactions(scorable), model)), skipped
    )


def train_and_score_holdout(
    transactions: DataFrame, holdout_start: str, destination: str
) -> DataFrame:
    """Train on the rows before the date ``holdout_start``, and score those on or after it.

    The model is saved to ``destination/model`` and reloaded for scoring. The predictions are
    written to ``destination/predictions`` and returned. They are empty if the training data is
    missing a class.
    """
    spark = transactions.sparkSession
    require_columns(transactions, "tx_datetime")
    is_holdout = is_at_or_after(holdout_start)
    model_path = f"{destination}/model"
    if train_model(transactions.filter(~is_holdout), path=model_path):
        scored = score_complete_rows(
            transactions.filter(is_holdout), load_model(spark, model_path)
        )
    else:
        null_scores = {
            "fraud_probability": F.lit(None).cast("double"),
            "prediction": F.lit(None).cast("int"),
        }
        scored = transactions.withColumns(null_scores).limit(0)
    output = scored.select(*transactions.columns, "fraud_probability", "prediction")
    return replace_output(output, f"{destination}/predictions")
