"""Helpers for comparing Spark results with DuckDB results and inline expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.sources.tables import create_small_df


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that no NaNs are present.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in [*exact_columns, *float_columns]]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in float_columns:
        assert pc.is_null(actual[name]).equals(
            pc.is_null(expected[name])
        ), f"nulls of {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-10, err_msg=name
        )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the tables in ``data_dir``."""
    assert_same_table(df.toArrow(), run_duckdb_query(data_dir, sql))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full scan details."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so each scan adds its row count to ``read_counter``, regardless of filters."""

    def count_row() -> bool:
        read_counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean", useArrow=False).asNondeterministic()())
