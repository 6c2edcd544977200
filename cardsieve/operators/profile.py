"""Dataset profiling: shape, labels, class balance, missing values and amount statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import any_of, column_named
from cardsieve.functions.labels import (
    LABEL,
    class_counts,
    is_fraud,
    is_normal,
    label_name,
    format_percentage,
)
from cardsieve.functions.numbers import is_finite, percentage, sum_if
from cardsieve.functions.times import month_start
from cardsieve.operators.features import with_declared_types
from cardsieve.operators.quantiles import exact_quantiles
from cardsieve.schema import require_columns
from cardsieve.sources.layouts import STORE_COLUMNS

SHORT_DESCRIPTION_LENGTH = 60


def with_percent_of_total(
    agg_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``pct``: ``value_col`` as a percentage of its total within each ``by`` partition.

    Each window partition is processed by a single task, so use this only on aggregated data.
    """
    total = F.sum(value_col).over(Window.partitionBy(*by))
    return agg_df.withColumn("pct", percentage(F.col(value_col), total))


def with_label_name(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``label_name``: "Not Fraud" for 0, "Fraud" for 1, otherwise the label itself."""
    return with_declared_types(df, label).withColumn("label_name", label_name(label))


def chart_slices(
    counts_df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``slice_no``, ``label_name`` and ``pct`` to per-label ``n_rows`` counts.

    Slices are numbered from 1 by descending count, with ties broken by ascending label.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("n_rows"), label)
    ranked_df = counts_df.withColumn("slice_no", F.row_number().over(rank_window))
    return with_percent_of_total(with_label_name(ranked_df, label), "n_rows", by)


def class_distribution(
    df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each label's count and percentage, excluding null labels from groups and totals."""
    labelled_df = with_declared_types(df, label, *by).filter(F.col(label).isNotNull())
    slices_df = chart_slices(
        labelled_df.groupBy(*by, label).agg(F.count("*").alias("n_rows")), label, by
    )
    return slices_df.select(*by, label, "slice_no", "label_name", "n_rows", "pct")


def with_percent_label(
    distribution_df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Add chart labels to a distribution: ``pct_text`` ("0.50%") and ``tooltip`` ("1: 0.50%")."""
    total = F.sum("n_rows").over(Window.partitionBy(*by))
    return (
        distribution_df.withColumn("_total", total)
        .withColumn("pct_text", format_percentage(F.col("n_rows"), F.col("_total")))
        .withColumn(
            "tooltip", F.concat_ws(": ", F.col(label).cast("string"), "pct_text")
        )
        .drop("_total")
    )


def dataset_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def distinct_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the distinct non-null labels in ascending order."""
    require_columns(df, label)
    return df.select(label).filter(F.col(label).isNotNull()).distinct().orderBy(label)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the fraud and normal counts and their percentages of all rows."""
    df = with_declared_types(df, label)
    counts_df = df.agg(F.count("*").alias("n_rows"), *class_counts(label))
    return counts_df.select("n_fraud", "n_normal", *_class_percentages())


def has_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``has_null``, which is true if any value is null or NaN."""
    return df.agg((F.count_if(is_any_missing(df, df.columns)) > 0).alias("has_null"))


def dataset_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Profile a table in a single scan: shape, labels, class balance and null check."""
    flagged_df = df.withColumn("has_null", is_any_missing(df, df.columns))
    stats_df = _aggregate_label_stats(
        with_declared_types(flagged_df, label), label, by=()
    )
    return _build_profile_report(
        stats_df.withColumn("n_columns", F.lit(len(df.columns))), by=()
    )


def profile_groups(groups_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Profile multiple tables at once, including empty ones.

    ``groups_df`` has one row per ``key`` with ``n_columns``; ``df`` has the label and ``has_null``.
    """
    return _build_profile_report(
        groups_df.join(_aggregate_label_stats(df, LABEL, [key]), key, "left"), [key]
    )


def profile_datasets(metadata_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Profile every dataset listed in ``metadata_df``."""
    require_columns(transactions, "dataset_id", LABEL)
    columns = _data_columns(transactions)
    return profile_groups(
        metadata_df.select("dataset_id", F.lit(len(columns)).alias("n_columns")),
        transactions.withColumn("has_null", is_any_missing(transactions, columns)),
        "dataset_id",
    )


def column_profile(transactions: DataFrame) -> DataFrame:
    """Count missing (null or NaN) and exact distinct non-missing values per dataset and column.

    Each data column is scanned separately to keep the shuffled rows narrow.
    """
    dtypes = dict(transactions.dtypes)

    def profile_column(name: str) -> DataFrame:
        value = F.when(~_is_missing(name, dtypes[name]), column_named(name)).alias(
            "value"
        )
        counts_df = transactions.groupBy("dataset_id", value).count()
        n_null = sum_if(F.col("value").isNull(), F.col("count"))
        return counts_df.groupBy("dataset_id").agg(
            F.lit(name).alias("column_name"),
            n_null.alias("n_null"),
            percentage(n_null, F.sum("count")).alias("null_pct"),
            F.count("value").alias("n_distinct"),
        )

    return reduce(
        DataFrame.unionByName, map(profile_column, _data_columns(transactions))
    )


def dataset_catalog(metadata_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a numbered dataset catalog with names, short descriptions, sizes and time ranges."""
    require_columns(transactions, "dataset_id", "customer_id", "tx_datetime")
    monthly_df = transactions.groupBy(
        "dataset_id", month_start("tx_datetime").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("tx_datetime").alias("first_time"),
        F.max("tx_datetime").alias("last_time"),
    )
    stats_df = monthly_df.groupBy("dataset_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("month").alias("n_months"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    customer_counts_df = transactions.groupBy("dataset_id").agg(
        F.count_distinct("customer_id").alias("n_customers")
    )
    description = F.col("description")
    truncated = F.concat(
        description.substr(1, SHORT_DESCRIPTION_LENGTH - 1), F.lit("…")
    )
    is_within_limit = F.length(description) <= SHORT_DESCRIPTION_LENGTH
    catalog_df = metadata_df.join(stats_df, "dataset_id", "left").join(
        customer_counts_df, "dataset_id", "left"
    )
    return catalog_df.select(
        "dataset_id",
        # The global window is small: one row per dataset, regardless of dataset size.
        F.row_number().over(Window.orderBy("dataset_id")).alias("serial_no"),
        "file_name",
        F.when(is_within_limit, description)
        .otherwise(truncated)
        .alias("short_description"),
        *map(_zero_if_null, ["n_rows", "n_customers", "n_months"]),
        "first_time",
        "last_time",
    )


def amount_stats_by_class(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics of finite amounts per dataset and label.

    Includes the count, range, mean, sample standard deviation and exact quartiles.
    """
    require_columns(transactions, "dataset_id", LABEL, "tx_amount")
    by = ["dataset_id", LABEL]
    valid_df = transactions.filter(is_finite("tx_amount") & F.col(LABEL).isNotNull())
    stats_df = valid_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.min("tx_amount").alias("min_amount"),
        F.max("tx_amount").alias("max_amount"),
        F.avg("tx_amount").alias("mean_amount"),
        F.stddev_samp("tx_amount").alias("sd_amount"),
    )
    quartiles = {"q1_amount": 0.25, "median_amount": 0.5, "q3_amount": 0.75}
    return stats_df.join(exact_quantiles(valid_df, "tx_amount", by, quartiles), by)


def is_any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether any of ``columns`` is null or NaN in a row."""
    dtypes = dict(df.dtypes)
    return any_of(_is_missing(name, dtypes[name]) for name in columns)


def _data_columns(transactions: DataFrame) -> list[str]:
    return [name for name in transactions.columns if name not in STORE_COLUMNS]


def _is_missing(name: str, data_type: str) -> Column:
    col = column_named(name)
    return (
        col.isNull() | F.isnan(col)
        if data_type in ("double", "float")
        else col.isNull()
    )


def _zero_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def _class_percentages() -> list[Column]:
    return [
        percentage(F.col("n_fraud"), F.col("n_rows")).alias("fraud_pct"),
        percentage(F.col("n_normal"), F.col("n_rows")).alias("normal_pct"),
    ]


def _aggregate_label_stats(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    per_label_df = df.groupBy(*by, label).agg(
        F.count("*").alias("n_rows"), F.bool_or("has_null").alias("has_null")
    )
    label_values = F.sort_array(F.collect_list(label)).cast("array<string>")
    return per_label_df.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.array_join(label_values, " ").alias("label_values"),
        sum_if(is_fraud(label), F.col("n_rows")).alias("n_fraud"),
        sum_if(is_normal(label), F.col("n_rows")).alias("n_normal"),
        F.bool_or("has_null").alias("has_null"),
    )


def _build_profile_report(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return stats_df.select(
        *by,
        _zero_if_null("n_rows"),
        "n_columns",
        F.coalesce("label_values", F.lit("")).alias("label_values"),
        _zero_if_null("n_fraud"),
        _zero_if_null("n_normal"),
        *_class_percentages(),
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
    )
