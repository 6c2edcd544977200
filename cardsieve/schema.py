"""Input table schemas and validation of the columns that operators require."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.expressions import all_of

# Transaction columns, in storage and display order.
TRANSACTION_TYPES = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp_ntz",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_fraud": "int",
    "memo": "string",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)

# Maximum lengths of a dataset record's name and description, in characters.
MAX_NAME_LENGTH = 50
MAX_DESCRIPTION_LENGTH = 400

TABLE_SCHEMAS = {
    "card_transactions": f"row_id bigint, dataset_id bigint, {TRANSACTION_SCHEMA}",
    "dataset_records": (
        "dataset_id bigint, file_name string, actual_file string, description string"
    ),
    "upload_files": "upload_id bigint, file_name string, description string, header_line string",
    "upload_lines": "line_id bigint, upload_id bigint, line_text string",
    "browse_requests": (
        "request_id bigint, dataset_id bigint, customer_text string, month_text string, "
        "page_start bigint, page_length int"
    ),
    "transaction_feed": (
        "message_id bigint, received_at timestamp_ntz, transaction_id bigint, "
        "tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, tx_amount double"
    ),
    "label_reports": (
        "report_id bigint, transaction_id bigint, reported_at timestamp_ntz, tx_fraud int"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(f"missing columns: {', '.join(self.missing)}")


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column. Matching is case-insensitive, as in Spark."""
    return name.lower() in {column.lower() for column in df.columns}


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if not has_column(df, name)]
    if missing:
        raise MissingColumnsError(missing)


def require_and_drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Validate that ``columns`` exist and drop rows with a null in any of them."""
    require_columns(df, *columns)
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))
