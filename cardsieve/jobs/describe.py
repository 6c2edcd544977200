"""Profile stored datasets using each dataset's source schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cardsieve.functions.expressions import column_named
from cardsieve.functions.labels import LABEL
from cardsieve.functions.numbers import sum_if
from cardsieve.operators.profile import is_any_missing, profile_groups
from cardsieve.sources.layouts import source_fields, standard_column
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.tables import create_small_df

_COLUMNS_SCHEMA = (
    "dataset_id bigint, column_no int, column_name string, data_type string"
)
_CELLS_SCHEMA = "dataset_id bigint, column_no int, value string, number double"


def profile_store(store: DatasetStore) -> DataFrame:
    """Profile each dataset. The shape and null check cover only its source columns."""
    column_counts = []
    flagged_dfs = [
        create_small_df(
            store.spark, [], f"dataset_id bigint, {LABEL} int, has_null boolean"
        )
    ]
    for dataset_ids, df in store.by_layout().items():
        names = [field.name for field in source_fields(df)]
        column_counts += [
            {"dataset_id": dataset_id, "n_columns": len(names)}
            for dataset_id in dataset_ids
        ]
        flagged_dfs.append(
            df.select(
                "dataset_id", standard_column(df, LABEL), is_any_missing(df, names)
            )
        )
    groups = create_small_df(
        store.spark, column_counts, "dataset_id bigint, n_columns int"
    )
    return profile_groups(groups, reduce(DataFrame.union, flagged_dfs), "dataset_id")


def describe_columns(store: DatasetStore) -> DataFrame:
    """Return each source column's stored type, mean, and row, null and distinct counts per dataset.

    Each dataset is scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns = []
    cell_dfs = [create_small_df(store.spark, [], _CELLS_SCHEMA)]
    for dataset_ids, df in store.by_layout().items():
        field_info = [
            _describe_field(position, field)
            for position, field in enumerate(source_fields(df))
        ]
        columns += [
            {"dataset_id": dataset_id, **column}
            for dataset_id in dataset_ids
            for column in field_info
        ]
        if field_info:
            structs = map(
                _build_cell_struct,
                source_fields(df),
                (column["column_no"] for column in field_info),
            )
            cell_dfs.append(df.select("dataset_id", F.inline(F.array(*structs))))

    key_cols = ["dataset_id", "column_no"]
    frequency = F.col("count")
    number = F.col("number")
    value_counts = (
        reduce(DataFrame.union, cell_dfs).groupBy(*key_cols, "value", number).count()
    )
    stats = value_counts.groupBy(key_cols).agg(
        F.sum(frequency).alias("n_rows"),
        sum_if(F.col("value").isNull(), frequency).alias("n_null"),
        F.count("value").alias("n_distinct"),
        (
            F.sum(number * frequency) / F.sum(F.when(number.isNotNull(), frequency))
        ).alias("mean_value"),
    )
    summary = create_small_df(store.spark, columns, _COLUMNS_SCHEMA).join(
        stats, key_cols, "left"
    )
    return summary.fillna(0, ["n_rows", "n_null", "n_distinct"])


def _describe_field(position: int, field: StructField) -> dict:
    data_type = field.dataType.simpleString().removesuffix("_ntz")
    return {
        "column_no": position,
        "column_name": field.name,
        **field.metadata,
        "data_type": data_type,
    }


def _build_cell_struct(field: StructField, column_no: int) -> Column:
    """Build a struct with the value as a string grouping key and, if numeric, as a double."""
    is_numeric = isinstance(field.dataType, NumericType)
    # Adding zero normalizes -0.0 to 0.0.
    value = column_named(field.name) + 0 if is_numeric else column_named(field.name)
    return F.struct(
        F.lit(column_no).alias("column_no"),
        value.cast("string").alias("value"),
        (value if is_numeric else F.lit(None)).cast("double").alias("number"),
    )
