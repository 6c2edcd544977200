"""Merge corrections into stored tables: re-uploaded transactions and late-arriving labels."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL
from cardsieve.functions.times import month_key, month_start
from cardsieve.jobs.arrivals import get_applied_datasets, get_pending_batches
from cardsieve.operators.features import with_declared_types, with_tx_month
from cardsieve.operators.skew import salted_join
from cardsieve.operators.versions import (
    VERDICT_ORDER,
    VERSION_ORDER,
    latest_per_key,
    latest_verdicts,
)
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialized
from cardsieve.sources.versioned import VersionedTable, format_partition_value

# Broadcast the incoming transaction ids for batches of up to this many rows (2 MB of ids).
MAX_BROADCAST_IDS = 250_000


def merge_reuploads(
    transactions: DataFrame, destination: str, datasets_per_step: int | None = None
) -> DataFrame:
    """Upsert datasets into ``destination/latest``, which holds each transaction's latest version.

    The table is partitioned by ``tx_month``; only partitions that gain, lose or change a row are
    rewritten. ``n_versions`` counts how often a transaction was uploaded. Datasets that were
    already applied are skipped. Rows without a transaction id are quarantined in
    ``destination/set_aside``. For ``datasets_per_step``, see :func:`get_pending_batches`.
    """
    require_columns(transactions, "transaction_id", "tx_datetime", *VERSION_ORDER)
    spark = transactions.sparkSession
    table = VersionedTable(spark, f"{destination}/latest", partition_by=["tx_month"])
    quarantine = VersionedTable(
        spark, f"{destination}/set_aside", partition_by=["dataset_id"]
    )
    backlog = _count_backlog(table, transactions)
    pending_ids = {row.dataset_id for row in backlog}
    batches = get_pending_batches(table, pending_ids, datasets_per_step)
    if batches:
        null_id_datasets = {row.dataset_id for row in backlog if not row.has_id}
        has_null_id = (
            F.col("dataset_id").isin(null_id_datasets)
            & F.col("transaction_id").isNull()
        )
        quarantine.replace_partitions(transactions.filter(has_null_id), pending_ids)
    for batch in batches:
        batch_df = transactions.filter(F.col("dataset_id").isin(batch))
        counts = _count_new_rows_by_month(backlog, set(batch))
        _upsert_versions(
            table, require_and_drop_nulls(batch_df, "transaction_id"), batch, counts
        )
    return table.read()


def _count_backlog(table: VersionedTable, transactions: DataFrame) -> list[Row]:
    """Count unapplied rows as ``n_rows``, by ``dataset_id``, ``tx_month`` and ``has_id``."""
    dataset_id = F.col("dataset_id")
    applied_ids = set(get_applied_datasets(table)) - {None}
    pending_df = transactions.filter(
        ~dataset_id.isin(applied_ids) | dataset_id.isNull()
    )
    month = month_start("tx_datetime").alias("month")
    has_id = F.col("transaction_id").isNotNull().alias("has_id")
    counts = (
        with_declared_types(pending_df, "tx_datetime")
        .groupBy("dataset_id", month, has_id)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.withColumn("tx_month", month_key("month")).drop("month").collect()


def _count_new_rows_by_month(backlog: list[Row], datasets: set[int]) -> dict[str, int]:
    month_counts = Counter()
    for row in backlog:
        if row.has_id and row.dataset_id in datasets:
            month_counts[format_partition_value(row.tx_month)] += row.n_rows
    return month_counts


def _upsert_versions(
    table: VersionedTable,
    batch_df: DataFrame,
    step: list[int],
    month_counts: dict[str, int],
) -> None:
    updates = with_tx_month(batch_df).withColumn("n_versions", F.lit(1).cast("long"))
    applied_ids = get_applied_datasets(table) + step
    if not table.exists:
        table.replace(_latest(updates), datasets=applied_ids)
        return
    use_broadcast = sum(month_counts.values()) <= MAX_BROADCAST_IDS
    keys = updates.select("transaction_id")
    keys = F.broadcast(keys) if use_broadcast else keys.distinct()

    # A corrected timestamp can move a transaction out of a partition with no incoming rows.
    other_df = table.read(table.partition_folders().keys() - month_counts.keys())
    months = [
        *month_counts,
        *table.partitions_of(other_df.join(keys, "transaction_id", "left_semi")),
    ]
    stored = table.read(months)
    if use_broadcast:
        candidates = updates.unionByName(
            stored.join(keys, "transaction_id", "left_semi")
        )
        merged = stored.join(keys, "transaction_id", "left_anti").unionByName(
            _latest(candidates)
        )
    else:
        merged = _latest(updates.unionByName(stored))
    table.replace_partitions(merged, months, datasets=applied_ids)


def _latest(versions: DataFrame) -> DataFrame:
    n_versions = F.sum("n_versions")
    return latest_per_key(
        versions, ["transaction_id"], VERSION_ORDER, n_versions=n_versions
    )


def copy_for_labelling(transactions: DataFrame, destination: str) -> VersionedTable:
    """Append any missing datasets to the table that :func:`merge_late_labels` updates.

    The uploaded label is preserved as ``old_label``; ``reported_at`` and ``report_id`` are null
    until a verdict is merged.
    """
    require_columns(transactions, "row_id", "dataset_id", "transaction_id", LABEL)
    table = VersionedTable(
        transactions.sparkSession, destination, partition_by=["dataset_id"]
    )
    copied_ids = [int(dataset_id) for dataset_id in table.partition_folders()]
    new_df = transactions.filter(~F.col("dataset_id").isin(copied_ids))
    if not (table.exists and new_df.isEmpty()):
        verdict_defaults = {
            "old_label": F.col(LABEL),
            "reported_at": F.lit(None).cast("timestamp_ntz"),
            "report_id": F.lit(None).cast("long"),
        }
        table.append(new_df.withColumns(verdict_defaults))
    return table


def merge_late_labels(table: VersionedTable, reports: DataFrame) -> DataFrame:
    """Apply each reported transaction's latest verdict to all its rows, and return the table.

    A verdict only overwrites an older one, so duplicate and out-of-order reports are safe. Only
    dataset partitions with an updated row are rewritten.
    """
    verdict_columns = [*VERDICT_ORDER, LABEL]
    latest = latest_verdicts(reports).select(
        "transaction_id", F.struct(*verdict_columns).alias("verdict")
    )
    is_newer = F.col("verdict") > F.struct(*verdict_columns)
    update_exprs = {
        name: F.when(is_newer, F.col("verdict")[name]).otherwise(F.col(name))
        for name in verdict_columns
    }
    stored = table.read()
    with materialized(latest) as verdicts:
        joined = salted_join(
            stored, verdicts, ["transaction_id"], "left", spread_by="row_id"
        )
        dataset_ids = [
            int(name) for name in table.partitions_of(joined.filter(is_newer))
        ]
        if dataset_ids:
            updated = joined.filter(F.col("dataset_id").isin(dataset_ids)).withColumns(
                update_exprs
            )
            table.replace_partitions(updated.select(stored.columns), dataset_ids)
    return table.read().withColumn(
        "changed", ~F.col(LABEL).eqNullSafe(F.col("old_label"))
    )
