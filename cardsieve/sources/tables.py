"""Input tables, stored as ``NAME.parquet`` files or directories under one data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.expressions import nested_literal
from cardsieve.schema import TABLE_SCHEMAS
from cardsieve.session import parallelism

BATCH_BYTES_PER_TASK = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema. An explicit one would mask missing columns as nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema.

    A backlog is processed in micro-batches of ``max_bytes_per_batch``, which defaults to 128 MB per
    parallel task. Each micro-batch includes at least one file.
    """
    batch_bytes = max_bytes_per_batch or BATCH_BYTES_PER_TASK * parallelism(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default the source skips files a week older than the latest, such as a restored backlog.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob; a glob also matches a single-file table.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    single_row_df = spark.range(0, 1, 1, numPartitions=1)
    return single_row_df.select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
