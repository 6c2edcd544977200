"""Data profiling for individual datasets and for the whole store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import profile
from cardsieve.plans.inputs import (
    SQL_LABEL_NAME,
    SQL_N_FRAUD,
    SQL_N_NORMAL,
    records,
    transactions,
)
from cardsieve.schema import TRANSACTION_COLUMNS

_SQL_GAP = " OR ".join(
    ["isnan(tx_amount)", *(f"{name} IS NULL" for name in TRANSACTION_COLUMNS)]
)
_SQL_HAS_NULL = f"count(row_id) FILTER ({_SQL_GAP}) > 0 AS has_null"
_SQL_BALANCE = f"""{SQL_N_FRAUD} AS n_fraud, {SQL_N_NORMAL} AS n_normal,
       100 * n_fraud / nullif(count(row_id), 0) AS fraud_pct,
       100 * n_normal / nullif(count(row_id), 0) AS normal_pct"""
SQL_LABEL_VALUES = (
    "coalesce(array_to_string(list_sort(list_distinct(list(tx_fraud))), ' '), '')"
)
_SQL_REPORT = f"""count(row_id) AS n_rows, 7 AS n_columns, {SQL_LABEL_VALUES} AS label_values,
       {_SQL_BALANCE}, {_SQL_HAS_NULL}"""


def _sql_chart(group_expr: str) -> str:
    return f"""
SELECT chart, tx_fraud,
       row_number() OVER (PARTITION BY chart ORDER BY n_rows DESC, tx_fraud)::INT AS slice_no,
       {SQL_LABEL_NAME} AS label_name, n_rows, 100 * n_rows / total AS pct,
       (((20000 * n_rows + total) // (2 * total)) * 0.01)::TEXT || '%' AS pct_text,
       tx_fraud || ': ' || pct_text AS tooltip
FROM (SELECT {group_expr} AS chart, tx_fraud, count(*) AS n_rows,
             sum(count(*)) OVER (PARTITION BY chart)::BIGINT AS total
      FROM card_transactions WHERE tx_fraud IS NOT NULL GROUP BY chart, tx_fraud)"""


def _load_without_store_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(spark, data_dir).drop(*profile.STORE_COLUMNS)


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset: shape, label values, class balance and null check."""
    return profile.profile_datasets(
        records(spark, data_dir), transactions(spark, data_dir)
    )


PROFILE_DATASETS_SQL = f"""
SELECT dataset_id, {_SQL_REPORT}
FROM dataset_records LEFT JOIN card_transactions USING (dataset_id) GROUP BY dataset_id"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's class distribution, with chart labels and tooltips."""
    distribution_df = profile.class_distribution(
        transactions(spark, data_dir), by=["dataset_id"]
    )
    return profile.with_percent_label(distribution_df, by=["dataset_id"])


CLASS_DISTRIBUTION_SQL = (
    f"SELECT * RENAME (chart AS dataset_id) FROM ({_sql_chart('dataset_id')})"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in each column of each dataset."""
    return profile.column_profile(transactions(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT dataset_id, '{name}' AS column_name, count(*) - count({name}) AS n_null,
       100 * n_null / count(*) AS null_pct, count(DISTINCT {name}) AS n_distinct
FROM (SELECT * REPLACE (if(isnan(tx_amount), NULL, tx_amount) AS tx_amount) FROM card_transactions)
GROUP BY dataset_id""" for name in TRANSACTION_COLUMNS)


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored datasets with their names, short descriptions, sizes and time ranges."""
    return profile.dataset_catalog(
        records(spark, data_dir), transactions(spark, data_dir)
    )


DATASET_CATALOG_SQL = """
SELECT dataset_id, row_number() OVER (ORDER BY dataset_id)::INT AS serial_no, file_name,
       if(length(description) > 60, left(description, 59) || '…', description) AS short_description,
       count(row_id) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT date_trunc('month', tx_datetime)) AS n_months,
       min(tx_datetime) AS first_time, max(tx_datetime) AS last_time
FROM dataset_records LEFT JOIN card_transactions USING (dataset_id)
GROUP BY dataset_id, file_name, description"""


def amount_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics per dataset and label, including exact quartiles."""
    return profile.amount_stats_by_class(transactions(spark, data_dir))


AMOUNT_STATS_BY_CLASS_SQL = """
SELECT dataset_id, tx_fraud, count(*) AS n_rows, min(tx_amount) AS min_amount,
       max(tx_amount) AS max_amount, avg(tx_amount) AS mean_amount,
       stddev_samp(tx_amount) AS sd_amount, quantile_cont(tx_amount, 0.25) AS q1_amount,
       quantile_cont(tx_amount, 0.5) AS median_amount, quantile_cont(tx_amount, 0.75) AS q3_amount
FROM card_transactions WHERE isfinite(tx_amount) AND tx_fraud IS NOT NULL GROUP BY ALL"""


def dataset_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's percentage of all stored rows."""
    counts_df = (
        transactions(spark, data_dir)
        .groupBy("dataset_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return profile.with_percent_of_total(counts_df, "n_rows")


DATASET_SHARES_SQL = """
SELECT dataset_id, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS pct
FROM card_transactions GROUP BY dataset_id"""


def overall_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all stored rows as a single dataset."""
    return profile.dataset_profile(_load_without_store_columns(spark, data_dir))


OVERALL_PROFILE_SQL = f"SELECT {_SQL_REPORT} FROM card_transactions"


def overall_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows and data columns."""
    return profile.dataset_shape(_load_without_store_columns(spark, data_dir))


OVERALL_SHAPE_SQL = "SELECT count(*) AS n_rows, 7 AS n_columns FROM card_transactions"


def overall_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null labels across all datasets."""
    return profile.distinct_labels(transactions(spark, data_dir))


OVERALL_LABELS_SQL = (
    "SELECT DISTINCT tx_fraud FROM card_transactions WHERE tx_fraud IS NOT NULL"
)


def overall_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance (fraud vs. normal) across all stored rows."""
    return profile.class_balance(transactions(spark, data_dir))


OVERALL_BALANCE_SQL = f"SELECT {_SQL_BALANCE} FROM card_transactions"


def overall_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any stored value is null or NaN."""
    return profile.has_nulls(_load_without_store_columns(spark, data_dir))


OVERALL_NULL_CHECK_SQL = f"SELECT {_SQL_HAS_NULL} FROM card_transactions"


def overall_class_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution across all datasets, with chart labels and tooltips."""
    return profile.with_percent_label(
        profile.class_distribution(transactions(spark, data_dir))
    )


OVERALL_CLASS_CHART_SQL = f"SELECT * EXCLUDE (chart) FROM ({_sql_chart('0')})"


def named_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and its display name."""
    return profile.with_label_name(
        transactions(spark, data_dir).select("row_id", "tx_fraud")
    )


NAMED_LABELS_SQL = (
    f"SELECT row_id, tx_fraud, {SQL_LABEL_NAME} AS label_name FROM card_transactions"
)
