"""Streaming jobs for transaction ingestion, class distribution and online model training."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.labels import LABEL
from cardsieve.functions.numbers import softplus
from cardsieve.functions.times import month_key, month_start
from cardsieve.models.examples import count_examples, example_row_count
from cardsieve.models.fitting import GROUP, fit_groups
from cardsieve.models.logistic import DEFAULT_FEATURES, TERM_NAMES, LogisticModel, Term
from cardsieve.models.registry import load_model, save_models
from cardsieve.operators.profile import chart_slices
from cardsieve.operators.uploads import filter_accepted_uploads, parse_transactions
from cardsieve.schema import TRANSACTION_SCHEMA, require_and_drop_nulls
from cardsieve.sources.keyed import AggregateTable
from cardsieve.sources.tables import create_small_df
from cardsieve.sources.uploads import Uploads
from cardsieve.sources.versioned import VersionedTable
from cardsieve.streaming.batches import (
    is_batch_pending,
    start_foreach_batch,
    start_streaming_aggregation,
    build_stream_writer,
)


def start_ingest(
    uploads: Uploads, destination: str, every: str | None = None
) -> StreamingQuery:
    """Parse lines from accepted uploads and append them to a table partitioned by upload and month.

    The job is stateless. The file sink's commit log guarantees exactly-once output.
    """
    writer = build_stream_writer(
        parse_transactions(filter_accepted_uploads(uploads)), destination, every
    )
    return writer.partitionBy("upload_id", "tx_month").start(
        f"{destination}/rows", "parquet"
    )


def read_ingested(spark: SparkSession, destination: str) -> DataFrame:
    """Read the rows written by :func:`start_ingest`."""
    schema = (
        f"line_id bigint, {TRANSACTION_SCHEMA}, extra_columns map<string, string>, "
        "upload_id bigint, tx_month string"
    )
    return spark.read.schema(schema).parquet(f"{destination}/rows")


def start_class_distribution(
    transactions: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly label counts and percentages. State is one count per month and label."""
    summary_table = VersionedTable(transactions.sparkSession, f"{destination}/summary")
    counts_df = (
        require_and_drop_nulls(transactions, "tx_datetime", LABEL)
        .groupBy(month_start("tx_datetime").alias("month"), LABEL)
        .agg(F.count("*").alias("n_rows"))
    )

    def write_summary(totals_df: DataFrame, batch_id: int) -> None:
        distribution_df = chart_slices(totals_df, by=["month"]).withColumn(
            "tx_month", month_key("month")
        )
        summary_df = distribution_df.select(
            "tx_month", LABEL, "label_name", "n_rows", "pct"
        )
        summary_table.replace(summary_df, batch_id=batch_id)

    return start_streaming_aggregation(
        counts_df, destination, every, write_summary, state_partitions=2
    )


def read_class_distribution(spark: SparkSession, destination: str) -> DataFrame:
    """Read the summary maintained by :func:`start_class_distribution`."""
    return VersionedTable(spark, f"{destination}/summary").read()


def start_online_model(
    transactions: DataFrame,
    destination: str,
    every: str | None = None,
    tolerance: float = 0.0005,
) -> StreamingQuery:
    """Maintain a model at ``destination/model`` fitted to all labelled rows seen so far.

    After every batch, its mean log loss on those rows is within ``tolerance`` of the optimum.

    Each batch appends its class counts per feature combination, so every row is counted once. A
    refit reads all counts and converges to their optimum regardless of arrival order. Its gain is
    bounded by the model's loss on rows received since the last refit, so it is deferred while that
    loss is within the tolerance. Refits become less frequent as the history grows.
    """
    spark = transactions.sparkSession
    model_path = f"{destination}/model"
    aggregations = {"n_fraud": F.sum, "n_normal": F.sum}
    examples_table = AggregateTable(
        spark, f"{destination}/examples", DEFAULT_FEATURES, aggregations
    )
    weights_table = VersionedTable(spark, f"{destination}/weights")

    def refit(
        batch_id: int, initial_model: LogisticModel | None = None
    ) -> dict[str, Any]:
        model_table = VersionedTable(spark, model_path)
        if not is_batch_pending(model_table, batch_id):
            model = load_model(spark, model_path)
            n_rows = model_table.notes["n_rows"]
        elif fits := fit_groups(
            examples_table.read().withColumn(GROUP, F.lit(0)), start=initial_model
        ):
            model, n_rows = fits[0].model, fits[0].n_rows
            save_models(spark, model_path, [model], batch_id=batch_id, n_rows=n_rows)
        else:
            return {"coefficients": {}}
        return {
            "coefficients": _model_to_coefficients(model),
            "n_rows": n_rows,
            "unlearnt_loss": 0.0,
        }

    def refit_if_needed(batch_id: int) -> dict[str, Any]:
        if not (coefficients := weights_table.notes.get("coefficients")):
            return refit(batch_id)
        model = _model_from_coefficients(coefficients)
        n_rows, loss = _compute_count_and_log_loss(
            examples_table.table.read_last_write(), model
        )
        n_rows = n_rows + weights_table.notes["n_rows"]
        loss = loss + weights_table.notes["unlearnt_loss"]
        if loss <= tolerance * n_rows:
            return {
                "coefficients": coefficients,
                "n_rows": n_rows,
                "unlearnt_loss": loss,
            }
        return refit(batch_id, initial_model=model)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(examples_table.table, batch_id):
            examples_table.upsert(count_examples(batch_df), batch_id=batch_id)
        if is_batch_pending(weights_table, batch_id):
            model_state = refit_if_needed(batch_id)
            weight_rows = [
                {"term": term, "weight": weight, "n_rows": model_state["n_rows"]}
                for term, weight in model_state["coefficients"].items()
            ]
            weights_df = create_small_df(
                spark, weight_rows, "term string, weight double, n_rows bigint"
            )
            weights_table.replace(weights_df, batch_id=batch_id, **model_state)

    return start_foreach_batch(transactions, destination, every, process_batch)


def read_online_weights(spark: SparkSession, destination: str) -> DataFrame:
    """Read the online model's weights on unscaled features and the number of rows it covers."""
    return VersionedTable(spark, f"{destination}/weights").read()


def _model_to_coefficients(model: LogisticModel) -> dict[str, float]:
    return {
        "intercept": model.intercept,
        **{term.name: term.coefficient for term in model.terms},
    }


def _model_from_coefficients(coefficients: dict[str, float]) -> LogisticModel:
    terms = (
        Term(feature, 1.0, coefficients[name]) for feature, name in TERM_NAMES.items()
    )
    return LogisticModel(coefficients["intercept"], tuple(terms))


def _compute_count_and_log_loss(
    examples_df: DataFrame, model: LogisticModel
) -> tuple[int, float]:
    """Return the number of rows aggregated in ``examples_df`` and their total log loss."""
    log_odds = model.linear_score()
    loss = F.col("n_fraud") * softplus(-log_odds) + F.col("n_normal") * softplus(
        log_odds
    )
    n_rows, total_loss = examples_df.agg(
        F.sum(example_row_count()), F.sum(loss)
    ).first()
    return n_rows or 0, total_loss or 0.0
