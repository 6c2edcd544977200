"""Deduplication and change detection for re-uploaded transactions, and late-arriving labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import any_of, column_named
from cardsieve.functions.labels import LABEL
from cardsieve.functions.numbers import floor_divide, truncating_divide
from cardsieve.functions.times import MICROS_PER_SECOND, MICROS_PER_DAY, epoch_micros
from cardsieve.operators.skew import two_sided_salted_join, find_keys_to_salt
from cardsieve.schema import require_columns, require_and_drop_nulls

# Ordering columns for deduplication: the highest values mark the latest version or verdict.
VERSION_ORDER = ("dataset_id", "row_id")
VERDICT_ORDER = ("reported_at", "report_id")

VERDICT_DAYS = 30

_CHANGE_COUNT_COLUMNS = {
    "n_label_changed": LABEL,
    "n_amount_changed": "tx_amount",
    "n_time_changed": "tx_datetime",
}


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with the given ``aggregates``.

    Uses an aggregation instead of a ranking window, so duplicates are reduced before the shuffle.
    """
    require_columns(df, *keys, *order_by)
    value_columns = [
        column_named(name) for name in df.columns if name not in (*keys, *aggregates)
    ]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return latest.select(*keys, "_latest.*", *aggregates)


def latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest report with a non-null label for each transaction."""
    return latest_per_key(
        require_and_drop_nulls(reports, LABEL), ["transaction_id"], VERDICT_ORDER
    )


def match_verdicts(
    predictions: DataFrame, reports: DataFrame, within_days: int = VERDICT_DAYS
) -> DataFrame:
    """Join each prediction to its transaction's reports from the following ``within_days`` days.

    The range join uses time buckets of that length, so each report only needs to be matched
    against its own bucket and the previous one.
    """
    max_delay_micros = within_days * MICROS_PER_DAY
    received = epoch_micros("received_at")
    reported = epoch_micros("reported_at")
    report_bucket = floor_divide(reported, max_delay_micros)
    joined = two_sided_salted_join(
        predictions.withColumn("period", floor_divide(received, max_delay_micros)),
        reports.withColumn(
            "period", F.explode(F.array(report_bucket, report_bucket - 1))
        ),
        ["transaction_id", "period"],
        spread_by=("message_id", "report_id"),
    )
    return joined.filter((reported - received).between(0, max_delay_micros)).select(
        "message_id",
        "report_id",
        "transaction_id",
        "prediction",
        LABEL,
        (F.col("prediction") == F.col(LABEL)).alias("is_correct"),
        truncating_divide(reported - received, MICROS_PER_SECOND).alias(
            "delay_seconds"
        ),
    )


def reupload_changes(transactions: DataFrame) -> DataFrame:
    """Count re-uploaded transactions and their changed fields for each pair of datasets.

    A transaction's last row in a dataset is compared with its last row in the most recent earlier
    dataset that contains it. Comparisons are null-safe, and NaN equals NaN. A row with a null
    ``row_id`` has its values treated as null.
    """
    columns = ["transaction_id", *VERSION_ORDER, *_CHANGE_COUNT_COLUMNS.values()]
    require_columns(transactions, *columns)
    df = require_and_drop_nulls(transactions, "transaction_id", "dataset_id").select(
        columns
    )
    # Picking each dataset's last row and comparing versions share a single shuffle and sort.
    version_window = Window.partitionBy("transaction_id").orderBy(*VERSION_ORDER)
    is_last = ~F.col("dataset_id").eqNullSafe(F.lead("dataset_id").over(version_window))
    has_row_id = F.col("row_id").isNotNull()
    versions = (
        _deduplicate_hot_transactions(df)
        .withColumn("is_last", is_last)
        .filter("is_last")
        .withColumns(
            {
                name: F.when(has_row_id, F.col(name))
                for name in _CHANGE_COUNT_COLUMNS.values()
            }
        )
    )
    changes = versions.select(
        "dataset_id",
        F.lag("dataset_id").over(version_window).alias("earlier_dataset_id"),
        *(
            (~F.col(name).eqNullSafe(F.lag(name).over(version_window))).alias(metric)
            for metric, name in _CHANGE_COUNT_COLUMNS.items()
        ),
    )
    return (
        require_and_drop_nulls(changes, "earlier_dataset_id")
        .groupBy("dataset_id", "earlier_dataset_id")
        .agg(
            F.count("*").alias("n_shared"),
            *(F.count_if(metric).alias(metric) for metric in _CHANGE_COUNT_COLUMNS),
            F.count_if(~any_of(map(F.col, _CHANGE_COUNT_COLUMNS))).alias("n_unchanged"),
        )
    )


def _deduplicate_hot_transactions(df: DataFrame) -> DataFrame:
    """Deduplicate skewed transaction IDs, keeping their last row in each dataset.

    Hot keys are partially aggregated before the shuffle. Other keys pass through unchanged, since
    aggregating them would cost a second shuffle.
    """
    hot_keys = find_keys_to_salt(df, ["transaction_id"])
    if not hot_keys:
        return df
    is_hot = F.xxhash64("transaction_id").isin(hot_keys)
    last_values = [
        F.max_by(name, "row_id").alias(name) for name in _CHANGE_COUNT_COLUMNS.values()
    ]
    deduplicated = (
        df.filter(is_hot)
        .groupBy("transaction_id", "dataset_id")
        .agg(F.max("row_id").alias("row_id"), *last_values)
    )
    return df.filter(~is_hot).unionByName(deduplicated)
