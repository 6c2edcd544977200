"""Streaming jobs on labels reported days or weeks after a transaction. Reports are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.labels import LABEL, is_valid_label
from cardsieve.models.registry import Model
from cardsieve.models.scoring import score_complete_rows
from cardsieve.operators.versions import VERDICT_ORDER, match_verdicts
from cardsieve.schema import require_and_drop_nulls
from cardsieve.sources.keyed import AggregateTable
from cardsieve.sources.versioned import VersionedTable
from cardsieve.streaming.batches import (
    DeduplicatedTable,
    is_batch_pending,
    start_foreach_batch,
)


def start_current_labels(
    reports: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each transaction's latest label into ``destination/verdicts``."""
    spark = reports.sparkSession
    reports_table = DeduplicatedTable(spark, f"{destination}/reports", "report_id")
    labels_table = _verdict_table(spark, destination)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = reports_table.admit(batch_df, batch_id)
        if is_batch_pending(labels_table.table, batch_id):
            updates_df = new_df.select(
                "transaction_id",
                F.struct(*VERDICT_ORDER, LABEL).alias("latest"),
                F.lit(1).alias("n_reports"),
                F.col(LABEL).alias("lowest_label"),
                F.col(LABEL).alias("highest_label"),
            )
            labels_table.upsert(updates_df, batch_id=batch_id)

    return start_foreach_batch(
        require_and_drop_nulls(reports, LABEL), destination, every, process_batch
    )


def read_current_labels(spark: SparkSession, destination: str) -> DataFrame:
    """Return each transaction's latest label, its report count and whether the reports conflict."""
    labels_df = _verdict_table(spark, destination).read()
    return labels_df.select(
        "transaction_id",
        "latest.report_id",
        "latest.reported_at",
        f"latest.{LABEL}",
        "n_reports",
        (F.col("lowest_label") != F.col("highest_label")).alias("disputed"),
    )


def start_label_match(
    feed: DataFrame,
    reports: DataFrame,
    model: Model,
    destination: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join predictions to labels reported in the next 30 days and append to ``destination/matches``.

    Either side may arrive first, with any delay between them. Both are stored clustered by
    transaction id, and each match is written by the batch containing the later of its two rows.
    """
    spark = feed.sparkSession
    messages_table = DeduplicatedTable(
        spark, f"{destination}/messages", "message_id", "transaction_id"
    )
    reports_table = DeduplicatedTable(
        spark, f"{destination}/reports", "report_id", "transaction_id"
    )
    matches_table = VersionedTable(spark, f"{destination}/matches")
    predictions_df = score_complete_rows(
        require_and_drop_nulls(feed, "transaction_id"), model
    ).select("message_id", "transaction_id", "received_at", "prediction")
    labels_df = reports.filter(is_valid_label()).select(
        "transaction_id", *VERDICT_ORDER, LABEL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_messages_df = require_and_drop_nulls(batch_df, "message_id").select(
            predictions_df.columns
        )
        batch_reports_df = require_and_drop_nulls(batch_df, "report_id").select(
            labels_df.columns
        )
        new_messages_df = messages_table.admit(batch_messages_df, batch_id)
        new_reports_df = reports_table.admit(batch_reports_df, batch_id)
        if is_batch_pending(matches_table, batch_id):
            prior_messages_df = messages_table.near(
                new_reports_df, before_batch=batch_id
            )
            candidate_reports_df = reports_table.near(
                new_messages_df, before_batch=batch_id + 1
            )
            matches_df = match_verdicts(new_messages_df, candidate_reports_df)
            matches_df = matches_df.union(
                match_verdicts(prior_messages_df, new_reports_df)
            )
            matches_table.append(matches_df, batch_id=batch_id)

    combined_df = predictions_df.unionByName(labels_df, allowMissingColumns=True)
    return start_foreach_batch(combined_df, destination, every, process_batch)


def read_label_matches(spark: SparkSession, destination: str) -> DataFrame:
    """Read the prediction-label pairs written by :func:`start_label_match`."""
    return VersionedTable(spark, f"{destination}/matches").read()


def _verdict_table(spark: SparkSession, destination: str) -> AggregateTable:
    aggregations = {
        "latest": F.max,
        "n_reports": F.sum,
        "lowest_label": F.min,
        "highest_label": F.max,
    }
    return AggregateTable(
        spark, f"{destination}/verdicts", "transaction_id", aggregations
    )
