"""Read a CSV file or a directory of part files into a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from cardsieve.functions.expressions import column_named
from cardsieve.functions.times import to_utc_ntz
from cardsieve.sources import files
from cardsieve.sources.tables import create_small_df

FILE_ORDER = ("source_file", "place_in_file")

# Spark numbers a task's rows in the low 33 bits of ``monotonically_increasing_id``.
MAX_TASK_ROWS = 1 << 33


def read_transactions(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header row. If ``schema`` is omitted, infer it with an extra scan.

    Timestamps are returned as ``timestamp_ntz``, so the session time zone cannot shift them. Values
    with a time zone are converted to UTC; others are kept as written. Set ``multiline`` if quoted
    fields contain line breaks.
    """
    options = {"header": True, "escape": '"', "multiLine": multiline, "timeZone": "UTC"}
    if schema is None:
        schema = spark.read.options(**options).csv(path, inferSchema=True).schema
    read_schema, columns = StructType(), []
    for field in StructType.fromDDL(schema) if isinstance(schema, str) else schema:
        is_timestamp = isinstance(field.dataType, (TimestampType, TimestampNTZType))
        read_schema.add(field.name, TimestampType() if is_timestamp else field.dataType)
        column = column_named(field.name)
        columns.append(to_utc_ntz(column).alias(field.name) if is_timestamp else column)
    return spark.read.options(**options).csv(path, read_schema).select(columns)


def read_records(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read raw CSV records into a ``value`` column. Files in overlapping paths are read once."""
    patterns = list(map(files.escape_glob, paths))
    if not multiline:
        return spark.read.text(patterns, recursiveFileLookup=True)
    # The CSV reader finds record boundaries and returns the raw text of schema mismatches in the
    # corrupt record column. Only a record with a single empty field matches this schema.
    records_df = spark.read.csv(
        patterns,
        "unfit timestamp, value string",
        columnNameOfCorruptRecord="value",
        timestampFormat="'\0'",
        multiLine=True,
        escape='"',
        recursiveFileLookup=True,
    )
    return records_df.select(
        F.when(F.isnull("unfit"), F.nvl("value", F.lit('""'))).alias("value")
    )


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add the ``FILE_ORDER`` columns, which sort the rows of a text scan in original file order."""
    # Each line is at least one byte, so split offset plus row index never overlaps the next split.
    position = (
        F.input_file_block_start() + F.monotonically_increasing_id() % MAX_TASK_ROWS
    )
    return scan_df.withColumns(dict(zip(FILE_ORDER, [F.input_file_name(), position])))


def list_columns(df: DataFrame) -> DataFrame:
    """List the columns in order as ``column_no`` (0-based), ``column_name`` and ``data_type``."""
    columns = [
        {"column_no": column_no, "column_name": name, "data_type": data_type}
        for column_no, (name, data_type) in enumerate(df.dtypes)
    ]
    return create_small_df(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )
