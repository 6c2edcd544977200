"""Columns derived from a single transaction: dates, month keys and model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.csv_text import parse
from cardsieve.functions.expressions import all_of
from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import TIME_FEATURES, month_key, time_features
from cardsieve.schema import TRANSACTION_TYPES, require_columns


def with_declared_types(df: DataFrame, *columns: str) -> DataFrame:
    """Check that ``columns`` exist and parse any read as strings into their declared types.

    One malformed value makes CSV schema inference read a whole column as strings. Such values
    become null here.
    """
    require_columns(df, *columns)
    non_string_cols = {
        name for name, data_type in TRANSACTION_TYPES.items() if data_type != "string"
    }
    target_cols = {name.lower() for name in columns} & non_string_cols
    parsed_cols = {
        name: parse(F.col(name), TRANSACTION_TYPES[name.lower()])
        for name, data_type in df.dtypes
        if data_type == "string" and name.lower() in target_cols
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def with_tx_date(df: DataFrame) -> DataFrame:
    """Replace ``tx_datetime`` with its date, ``tx_date``. Add any time features first."""
    df = with_declared_types(df, "tx_datetime")
    dated_df = df.withColumn("tx_datetime", F.to_date("tx_datetime"))
    return dated_df.withColumnRenamed("tx_datetime", "tx_date")


def with_tx_month(df: DataFrame) -> DataFrame:
    """Add ``tx_month``: ``tx_datetime`` formatted as ``MM-yyyy``, or null for a null timestamp."""
    return with_declared_types(df, "tx_datetime").withColumn(
        "tx_month", month_key("tx_datetime")
    )


def with_time_features(df: DataFrame) -> DataFrame:
    """Add nullable ``tx_hour``, ``tx_weekday``, ``tx_is_weekend`` and ``tx_is_night`` columns."""
    df = with_declared_types(df, "tx_datetime")
    return df.withColumns(time_features(F.col("tx_datetime")))


def with_model_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the time features and check that the remaining ``features`` exist."""
    required_cols = [name for name in features if name.lower() not in TIME_FEATURES]
    return with_time_features(with_declared_types(df, "tx_datetime", *required_cols))


def has_valid_features(features: Iterable[str]) -> Column:
    """Check that every feature is finite. Time features only need a non-null timestamp."""
    has_timestamp = F.col("tx_datetime").isNotNull()
    conditions = (
        has_timestamp if name.lower() in TIME_FEATURES else is_finite(name)
        for name in features
    )
    return all_of(conditions)


def scale_to_unit_stddev(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Keep rows whose features are all finite and divide each by its sample standard deviation.

    ``output_cols`` maps each feature to its output column. Values are not mean-centred, so zeros
    and signs are preserved. A constant feature becomes 0.
    """
    require_columns(df, *output_cols)
    valid_df = df.filter(all_of(map(is_finite, output_cols)))
    stddevs = valid_df.agg(*map(F.stddev_samp, output_cols)).first()
    return valid_df.withColumns(
        {
            output_col: F.col(feature) / stddev if stddev else F.lit(0.0)
            for (feature, output_col), stddev in zip(output_cols.items(), stddevs)
        }
    )
