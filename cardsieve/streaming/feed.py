"""Streaming jobs on the feed of transactions submitted for scoring. Messages are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.labels import FRAUD
from cardsieve.functions.times import hour_start
from cardsieve.models.registry import Model
from cardsieve.models.scoring import score, score_complete_rows
from cardsieve.operators.bursts import merge_runs, aggregate_time_buckets
from cardsieve.operators.timeliness import is_late
from cardsieve.schema import require_and_drop_nulls
from cardsieve.sources.keyed import AggregateTable
from cardsieve.sources.versioned import VersionedTable
from cardsieve.streaming.batches import (
    DeduplicatedTable,
    is_batch_pending,
    start_foreach_batch,
)

MIN_BURST_MESSAGES = 3


def start_scoring(
    feed: DataFrame, model: Model, destination: str, every: str | None = None
) -> StreamingQuery:
    """Append one prediction per message to ``destination/predictions``, even with late duplicates."""
    predictions_table = DeduplicatedTable(
        feed.sparkSession, f"{destination}/predictions", "message_id"
    )
    scored_df = score(feed, model).select(
        "message_id", "transaction_id", "customer_id", "fraud_probability", "prediction"
    )
    return start_foreach_batch(scored_df, destination, every, predictions_table.admit)


def read_predictions(spark: SparkSession, destination: str) -> DataFrame:
    """Read the predictions written by :func:`start_scoring`."""
    return DeduplicatedTable(spark, f"{destination}/predictions", "message_id").read()


def start_customer_risk(
    feed: DataFrame, model: Model, destination: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's mean and latest score in ``destination/risk``."""
    messages_table = _message_table(feed, destination)
    risk_table = _risk_table(feed.sparkSession, destination)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_complete_rows(messages_table.admit(batch_df, batch_id), model)
        if is_batch_pending(risk_table.table, batch_id):
            updates_df = scored_df.select(
                "customer_id",
                F.lit(1).alias("n_scored"),
                F.col("fraud_probability").alias("total_probability"),
                F.struct("tx_datetime", "message_id", "fraud_probability").alias(
                    "latest"
                ),
            )
            risk_table.upsert(updates_df, batch_id=batch_id)

    return start_foreach_batch(
        require_and_drop_nulls(feed, "customer_id"), destination, every, process_batch
    )


def read_customer_risk(spark: SparkSession, destination: str) -> DataFrame:
    """Return each customer's mean probabilities in percent and latest message time and score."""
    mean_fraud_pct = F.col("total_probability") * 100 / F.col("n_scored")
    risk_df = _risk_table(spark, destination).read()
    return risk_df.select(
        "customer_id",
        "n_scored",
        (100 - mean_fraud_pct).alias("not_fraud"),
        mean_fraud_pct.alias("fraud"),
        F.col("latest.tx_datetime").alias("last_time"),
        (F.col("latest.fraud_probability") * 100).alias("last_fraud"),
    )


def start_hourly_alerts(
    feed: DataFrame, model: Model, destination: str, every: str | None = None
) -> StreamingQuery:
    """Count messages and alerts per hour of transaction time in ``destination/hours``.

    A message received over an hour after its transaction is late and cannot raise an alert. It is
    counted separately and also written to ``destination/late``. Lateness depends on the message's
    timestamps rather than the stream's progress, so it is deterministic across runs.
    """
    spark = feed.sparkSession
    messages_table = _message_table(feed, destination)
    hourly_table = _hours_table(spark, destination)
    late_table = VersionedTable(spark, f"{destination}/late")
    is_alert = ~is_late() & F.col("prediction").eqNullSafe(FRAUD)
    metric_columns = {
        "hour_start": hour_start("tx_datetime"),
        "n_on_time": (~is_late()).cast("int"),
        "n_late": is_late().cast("int"),
        "n_flagged": is_alert.cast("int"),
        "flagged_amount": F.when(is_alert, F.col("tx_amount")).otherwise(0.0),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = messages_table.admit(batch_df, batch_id)
        if is_batch_pending(late_table, batch_id):
            late_table.append(new_df.filter(is_late()), batch_id=batch_id)
        if is_batch_pending(hourly_table.table, batch_id):
            hourly_table.upsert(
                score(new_df, model).withColumns(metric_columns), batch_id=batch_id
            )

    return start_foreach_batch(
        require_and_drop_nulls(feed, "tx_datetime"), destination, every, process_batch
    )


def read_hourly_alerts(spark: SparkSession, destination: str) -> DataFrame:
    """Read the hourly metrics maintained by :func:`start_hourly_alerts`."""
    return _hours_table(spark, destination).read()


def read_late_messages(spark: SparkSession, destination: str) -> DataFrame:
    """Read the late messages written by :func:`start_hourly_alerts`."""
    return VersionedTable(spark, f"{destination}/late").read()


def start_customer_bursts(
    feed: DataFrame, model: Model, destination: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's closely spaced messages into runs in ``destination/runs``.

    Short runs are retained because a late message may extend one or connect two. Each batch only
    appends its own runs, which are merged with existing ones during compaction or on read.
    """
    messages_table = _message_table(feed, destination)
    runs_table = VersionedTable(feed.sparkSession, f"{destination}/runs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = aggregate_time_buckets(
            score_complete_rows(messages_table.admit(batch_df, batch_id), model)
        )
        if is_batch_pending(runs_table, batch_id):
            runs_table.append(
                merge_runs(buckets_df), merge=merge_runs, batch_id=batch_id
            )

    return start_foreach_batch(
        require_and_drop_nulls(feed, "customer_id"), destination, every, process_batch
    )


def read_customer_bursts(spark: SparkSession, destination: str) -> DataFrame:
    """Return runs of at least three messages, including those still in progress."""
    runs_df = merge_runs(VersionedTable(spark, f"{destination}/runs").read())
    return runs_df.filter(F.col("n_messages") >= MIN_BURST_MESSAGES)


def _message_table(feed: DataFrame, destination: str) -> DeduplicatedTable:
    return DeduplicatedTable(feed.sparkSession, f"{destination}/messages", "message_id")


def _risk_table(spark: SparkSession, destination: str) -> AggregateTable:
    aggregations = {"n_scored": F.sum, "total_probability": F.sum, "latest": F.max}
    return AggregateTable(spark, f"{destination}/risk", "customer_id", aggregations)


def _hours_table(spark: SparkSession, destination: str) -> AggregateTable:
    aggregations = dict.fromkeys(
        ["n_on_time", "n_late", "n_flagged", "flagged_amount"], F.sum
    )
    return AggregateTable(spark, f"{destination}/hours", "hour_start", aggregations)
