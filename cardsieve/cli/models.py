"""Commands for fraud model training, scoring and evaluation."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cli.arguments import add_command, add_model_name_arg, add_multiline_arg
from cardsieve.functions.labels import LABEL
from cardsieve.jobs.model_report import write_model_report
from cardsieve.jobs.predictions import score_csv_files, write_predictions
from cardsieve.jobs.promotion import retrain_and_promote
from cardsieve.jobs.risk_report import inbox_to_risk_report, refresh_customer_risk
from cardsieve.models.logistic import DEFAULT_FEATURES
from cardsieve.models.registry import load_model, load_models
from cardsieve.models.scoring import score_complete_rows, score_with_each_model
from cardsieve.models.training import describe_fits, train_model
from cardsieve.operators.evaluation import model_accuracy
from cardsieve.operators.risk import customer_risk
from cardsieve.sources.store import DatasetStore


def add_commands(subparsers: Action) -> None:
    """Register the model subcommands."""
    train = add_command(subparsers, "train", _train, "store", "models")
    train.add_argument(
        "--features", nargs="+", default=DEFAULT_FEATURES, metavar="COLUMN"
    )
    train.add_argument("--label", default=LABEL, metavar="COLUMN")
    train.add_argument(
        "--penalty", type=float, default=0.0, help="on the squared weights"
    )
    train.add_argument(
        "--balanced", action="store_true", help="let both classes weigh the same"
    )
    add_command(subparsers, "accuracy", _show_accuracy, "store", "models")
    score = add_command(
        subparsers, "score", _score, "store", "dataset", "models", "destination"
    )
    score_csv = add_command(subparsers, "score-csv", _score_csv, "pattern", "models")
    risk = add_command(
        subparsers, "risk", _show_customer_risk, "store", "dataset", "models"
    )
    refresh = add_command(
        subparsers, "refresh-risk", _refresh, "store", "models", "destination"
    )
    report = add_command(
        subparsers, "report", _report, "pattern", "models", "destination"
    )
    evaluate = add_command(
        subparsers, "evaluate", _evaluate, "store", "models", "destination"
    )
    add_command(
        subparsers, "promote", _promote, "store", "reports", "models", "test_from"
    )
    for parser in (train, score, score_csv, risk, refresh, report, evaluate):
        add_model_name_arg(parser)
    for parser in (score_csv, report):
        add_multiline_arg(parser)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the fraud model to all stored transactions and save it."""
    df = DatasetStore(spark, args.store).transactions(
        features=[*args.features, args.label]
    )
    fit = train_model(
        df,
        args.features,
        args.label,
        args.models,
        args.model,
        args.penalty,
        args.balanced,
    )
    if fit is None:
        raise ValueError("training needs usable rows of both classes")
    return describe_fits(spark, [fit]).select("term", "scale", "weight", "n_rows")


def _show_accuracy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every saved model's accuracy on every dataset, beside that of never flagging."""
    models = load_models(spark, args.models)
    group_cols = ["model_name", "dataset_id"]
    features = sorted({name for model in models for name in model.features})
    df = DatasetStore(spark, args.store).transactions(features=features)
    return model_accuracy(score_with_each_model(df, models), by=group_cols).orderBy(
        group_cols
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a model's predictions, review queue, gains and drift, and show its report."""
    features = load_model(spark, args.models, args.model).features
    df = DatasetStore(spark, args.store).transactions(features=features)
    return write_model_report(df, args.models, args.destination, args.model)


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on corrected rows and late verdicts, and make the better model the live one."""
    features = load_model(spark, args.models).features
    df = DatasetStore(spark, args.store).transactions(features=features)
    reports = spark.read.parquet(args.reports)
    return retrain_and_promote(
        df, reports, args.models, args.models, args.test_from, features
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a dataset and write its prediction table."""
    dataset = DatasetStore(spark, args.store).dataset(args.dataset)
    return write_predictions(dataset, args.models, args.destination, args.model)


def _score_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the CSV files that match a pattern, without storing them."""
    return score_csv_files(
        spark, args.pattern, args.models, args.model, args.multiline
    ).predictions


def _show_customer_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the mean fraud probability of each of a dataset's customers."""
    dataset = DatasetStore(spark, args.store).dataset(args.dataset)
    return customer_risk(
        score_complete_rows(dataset, load_model(spark, args.models, args.model))
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a table of customer risk up to date with the datasets stored since the last run."""
    model = load_model(spark, args.models, args.model)
    df = DatasetStore(spark, args.store).transactions(features=model.features)
    return refresh_customer_risk(df, model, args.destination)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store and score the new CSV files of an inbox, and report every file's customer risk."""
    return inbox_to_risk_report(
        spark, args.pattern, args.models, args.destination, args.model, args.multiline
    )
