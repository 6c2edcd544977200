"""A stored dataset's source columns and their mapping to the standard transaction schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cardsieve.functions.csv_text import parse
from cardsieve.functions.expressions import column_named
from cardsieve.schema import TRANSACTION_TYPES

# If a column's source and standard types differ, this struct holds the value parsed as the latter.
# The source type loses information: "7.0" is not a valid customer ID, and the memo "007" is text.
STANDARD_VALUES_COLUMN = "_standard"

# Columns that the store adds to the source columns.
STORE_COLUMNS = ("row_id", "dataset_id", "tx_month", STANDARD_VALUES_COLUMN, "write")

# (source type, standard type) pairs for which casting is equivalent to parsing the raw text.
_EXACT_CASTS = {
    ("int", "bigint"),
    ("bigint", "int"),
    ("int", "double"),
    ("bigint", "double"),
}


class SourceColumn(NamedTuple):
    """A CSV column's 0-based position, original name and Spark data type."""

    column_no: int
    column_name: str
    data_type: str


class Layout(NamedTuple):
    """A file's raw header line and its columns, excluding any row index column."""

    header_line: str
    columns: tuple[SourceColumn, ...]


def typed_fields(
    source_columns: Iterable[SourceColumn], fields: Column
) -> list[Column]:
    """Parse a line's ``fields`` into typed columns, with position and original name as metadata.

    Reserved or duplicate names (case-insensitive) are suffixed with ``#`` and the column position.
    """
    columns = []
    standard_values = []
    used_names = set(STORE_COLUMNS)
    for column_no, original_name, data_type in source_columns:
        name = original_name
        text = F.get(fields, column_no)
        while name.lower() in used_names:
            name = f"{name}#{column_no}"
        used_names.add(name.lower())
        metadata = {"column_no": column_no, "column_name": original_name}
        columns.append(parse(text, data_type).alias(name, metadata=metadata))
        target_type = TRANSACTION_TYPES.get(name.lower(), data_type)
        if (
            data_type not in (target_type, "string")
            and (data_type, target_type) not in _EXACT_CASTS
        ):
            standard_values.append(parse(text, target_type).alias(name.lower()))
    return (
        [*columns, F.struct(*standard_values).alias(STANDARD_VALUES_COLUMN)]
        if standard_values
        else columns
    )


def source_fields(df: DataFrame) -> list[StructField]:
    """Return the schema fields that came from the source file."""
    return [field for field in df.schema if field.name not in STORE_COLUMNS]


def standard_column(df: DataFrame, name: str) -> Column:
    """Return a standard transaction column, with nulls where it is missing or unparseable."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    if STANDARD_VALUES_COLUMN in types and name in types[STANDARD_VALUES_COLUMN].names:
        return F.col(STANDARD_VALUES_COLUMN)[name]
    if name not in types:
        return F.lit(None).cast(TRANSACTION_TYPES[name])
    if types[name].simpleString() == "string":
        return (
            parse(F.col(name), TRANSACTION_TYPES[name])
            if name != "memo"
            else F.col(name)
        )
    return F.col(name).try_cast(TRANSACTION_TYPES[name])


def numeric_column(df: DataFrame, name: str) -> Column | None:
    """Return a source column cast to double, or None if it is missing or not numeric."""
    for field in source_fields(df):
        if field.name.lower() == name.lower() and isinstance(
            field.dataType, NumericType
        ):
            return column_named(field.name).cast("double")
    return None


def as_transactions(df: DataFrame, numeric_features: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the standard transaction schema, followed by ``numeric_features``."""
    extra_columns = [(name, numeric_column(df, name)) for name in numeric_features]
    null_double = F.lit(None).cast("double")
    return df.select(
        "row_id",
        "dataset_id",
        *(
            standard_column(df, name).alias(name, metadata={})
            for name in TRANSACTION_TYPES
        ),
        "tx_month",
        *(
            (null_double if column is None else column).alias(name)
            for name, column in extra_columns
        ),
    )
