"""Data maintenance: deleting datasets, merging corrections, monitoring latency and exporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.jobs import export, merge
from cardsieve.operators import timeliness, versions
from cardsieve.operators.features import with_tx_month
from cardsieve.plans.inputs import records, transactions
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.tables import read_table


def delete_dataset(
    spark: SparkSession, data_dir: str, dataset_id: int = 3
) -> DataFrame:
    """Load the tables into a store, delete one dataset, and report row counts before and after.

    Each dataset's ``outcome`` is ``deleted``, ``kept`` or ``orphan``. Orphan rows have no dataset
    record and are also purged. The input tables are not modified.
    """
    records_df = records(spark, data_dir)
    transactions_df = transactions(spark, data_dir)
    store = DatasetStore(spark, create_scratch_folder(spark, "store"))
    dataset_ids = tuple(
        record.dataset_id for record in records_df.select("dataset_id").collect()
    )
    store.add(records_df, {dataset_ids: with_tx_month(transactions_df)})
    store.delete(dataset_id)

    snapshots = {
        "records_before": records_df,
        "records_after": store.records.read(),
        "rows_before": transactions_df,
        "rows_after": store.rows.read(),
    }
    tagged_dfs = [
        df.select("dataset_id", F.lit(name).alias("tally"))
        for name, df in snapshots.items()
    ]
    count_exprs = [F.count_if(F.col("tally") == name).alias(name) for name in snapshots]
    counts_df = (
        reduce(DataFrame.union, tagged_dfs).groupBy("dataset_id").agg(*count_exprs)
    )
    outcome = (
        F.when(F.col("records_after") > 0, "kept")
        .when(F.col("records_before") > 0, "deleted")
        .otherwise("orphan")
    )
    return counts_df.select(
        "dataset_id", outcome.alias("outcome"), "rows_before", "rows_after"
    )


DELETE_DATASET_SQL = """
SELECT dataset_id,
       CASE WHEN count(file_name) = 0 THEN 'orphan' WHEN dataset_id = 3 THEN 'deleted'
            ELSE 'kept' END AS outcome,
       count(row_id) AS rows_before, if(outcome = 'kept', rows_before, 0) AS rows_after
FROM dataset_records FULL JOIN card_transactions USING (dataset_id) GROUP BY dataset_id"""


def merge_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each transaction into a table partitioned by month."""
    latest_df = merge.merge_reuploads(
        transactions(spark, data_dir), create_scratch_folder(spark, "merged")
    )
    return latest_df.select(
        *TRANSACTION_COLUMNS, "tx_month", "dataset_id", "row_id", "n_versions"
    )


MERGE_REUPLOADS_SQL = """
SELECT * EXCLUDE (dataset_id, row_id), strftime(tx_datetime, '%m-%Y') AS tx_month,
       dataset_id, row_id, count(*) OVER (PARTITION BY transaction_id) AS n_versions
FROM card_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY dataset_id DESC, row_id DESC) = 1"""


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving labels into a copy of the table and return the old and new labels."""
    destination = create_scratch_folder(spark, "labelled")
    table = merge.copy_for_labelling(transactions(spark, data_dir), destination)
    updated_df = merge.merge_late_labels(
        table, read_table(spark, data_dir, "label_reports")
    )
    return updated_df.select(
        "row_id", "transaction_id", "old_label", "tx_fraud", "report_id", "changed"
    )


MERGE_LATE_LABELS_SQL = """
WITH verdicts AS (
    SELECT DISTINCT ON (transaction_id) * FROM label_reports WHERE tx_fraud IS NOT NULL
    ORDER BY reported_at DESC, report_id DESC)
SELECT row_id, transaction_id, t.tx_fraud AS old_label,
       coalesce(v.tx_fraud, t.tx_fraud) AS tx_fraud, report_id,
       coalesce(v.tx_fraud, t.tx_fraud) IS DISTINCT FROM t.tx_fraud AS changed
FROM card_transactions t LEFT JOIN verdicts v USING (transaction_id)"""


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions shared between datasets and the changes in each re-upload."""
    return versions.reupload_changes(transactions(spark, data_dir))


REUPLOAD_CHANGES_SQL = """
WITH versions AS (
    SELECT DISTINCT ON (transaction_id, dataset_id) * FROM card_transactions
    WHERE transaction_id IS NOT NULL ORDER BY row_id DESC),
compared AS (
    SELECT new.dataset_id, old.dataset_id AS earlier_dataset_id,
           new.tx_fraud IS DISTINCT FROM old.tx_fraud AS new_label,
           new.tx_amount IS DISTINCT FROM old.tx_amount AS new_amount,
           new.tx_datetime IS DISTINCT FROM old.tx_datetime AS new_time
    FROM versions new ASOF JOIN versions old
      ON new.transaction_id = old.transaction_id AND new.dataset_id > old.dataset_id)
SELECT dataset_id, earlier_dataset_id, count(*) AS n_shared,
       count(*) FILTER (new_label) AS n_label_changed,
       count(*) FILTER (new_amount) AS n_amount_changed,
       count(*) FILTER (new_time) AS n_time_changed,
       count(*) FILTER (NOT (new_label OR new_amount OR new_time)) AS n_unchanged
FROM compared GROUP BY ALL"""


def verdict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a transaction and its first reported label."""
    reports_df = read_table(spark, data_dir, "label_reports")
    return timeliness.verdict_delays(transactions(spark, data_dir), reports_df)


VERDICT_DELAYS_SQL = """
SELECT tx_fraud, (reported_at::DATE - first_time::DATE)::INT AS delay_days,
       count(*) AS n_transactions,
       100 * sum(n_transactions) OVER (PARTITION BY tx_fraud ORDER BY delay_days)
           / sum(n_transactions) OVER (PARTITION BY tx_fraud) AS cumulative_pct
FROM (SELECT transaction_id, min(tx_datetime) AS first_time FROM card_transactions GROUP BY ALL)
JOIN (SELECT DISTINCT ON (transaction_id) * FROM label_reports WHERE tx_fraud IS NOT NULL
      ORDER BY reported_at, report_id) USING (transaction_id)
WHERE first_time IS NOT NULL GROUP BY tx_fraud, delay_days"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, future-dated and unscorable feed messages per day."""
    return timeliness.feed_health(read_table(spark, data_dir, "transaction_feed"))


FEED_HEALTH_SQL = """
SELECT received_at::DATE AS received_date, count(DISTINCT message_id) AS n_messages,
       count(*) - n_messages AS n_copies,
       count(DISTINCT message_id) FILTER (received_at > tx_datetime + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT message_id) FILTER (tx_datetime > received_at) AS n_future,
       count(DISTINCT message_id) FILTER (tx_datetime IS NULL OR isfinite(tx_amount) IS NOT TRUE)
           AS n_unscorable
FROM transaction_feed GROUP BY received_date"""


def export_month_csv(
    spark: SparkSession, data_dir: str, month: str = "01-2025"
) -> DataFrame:
    """Export one month of transactions from all datasets to CSV and read the files back."""
    destination = create_scratch_folder(spark, "export")
    return export.export_month_csv(transactions(spark, data_dir), month, destination)


EXPORT_MONTH_CSV_SQL = """
SELECT * REPLACE (date_trunc('second', tx_datetime) AS tx_datetime, nullif(memo, '') AS memo)
FROM card_transactions WHERE strftime(tx_datetime, '%m-%Y') = '01-2025'"""
