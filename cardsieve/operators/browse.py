"""Browsing a transactions table: filter by customer and month, count, and paginate."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, is_fraud, is_normal
from cardsieve.functions.numbers import percentage, truncating_divide
from cardsieve.operators.features import (
    with_declared_types,
    with_tx_date,
    with_tx_month,
)
from cardsieve.operators.ordering import (
    RangePartitionedOrder,
    SortKey,
    normalize_sort_keys,
)
from cardsieve.schema import has_column, require_columns
from cardsieve.session import run_concurrently
from cardsieve.sources.csv_files import FILE_ORDER, read_transactions, with_file_order

# Accepted input formats for the customer and month filters.
CUSTOMER_PATTERN = r" *[+-]?[0-9]+ *"
MONTH_PATTERN = r"(0[1-9]|1[0-2])-([0-9]{4})"

# The default page size for requests, and the page size used by the table view.
DEFAULT_PAGE_LENGTH = 10
ROWS_PER_PAGE = 50

# Spark's name for an unnamed first CSV column, typically an exported row index.
INDEX_COLUMN = "_c0"

# A top-k sends k rows from every task to a single task, so deeper pages use range partitioning.
MAX_TOP_K = 1000


def parse_customer(customer_id: int | str | None) -> int | None:
    """Parse the customer ID to filter by, or return None for no filter. 0 is a valid ID."""
    if customer_id is None or customer_id == "":
        return None
    is_integer = re.fullmatch(CUSTOMER_PATTERN, str(customer_id))
    if not is_integer or not -(2**63) <= int(customer_id) < 2**63:
        raise ValueError(f"the customer must be a 64-bit integer, not {customer_id!r}")
    return int(customer_id)


def parse_month(month: str) -> tuple[int, int]:
    """Parse an ``MM-yyyy`` key into ``(year, month)``."""
    match = re.fullmatch(MONTH_PATTERN, month or "")
    if not match:
        raise ValueError(
            f"the month must be written MM-yyyy, as in 01-2025, not {month!r}"
        )
    return int(match[2]), int(match[1])


def validate_pagination(start: int, length: int) -> None:
    """Reject a negative start or length."""
    if start < 0 or length < 0:
        raise ValueError(
            f"start and length must not be negative, got {start} and {length}"
        )


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the exported row index, if there is one."""
    return df.drop(INDEX_COLUMN)


def filter_customer(df: DataFrame, customer_id: int | str | None = None) -> DataFrame:
    """Filter to one customer, or return all rows if ``customer_id`` is None or empty."""
    parsed_id = parse_customer(customer_id)
    if parsed_id is None:
        return df
    return with_declared_types(df, "customer_id").filter(
        F.col("customer_id") == parsed_id
    )


def filter_month(df: DataFrame, month: str | None = None) -> DataFrame:
    """Filter to one ``MM-yyyy`` month, or return all rows if ``month`` is None or empty.

    Uses a timestamp range instead of comparing formatted strings to allow predicate pushdown.
    Also filters on ``tx_month``, if present, for partition pruning.
    """
    if month is None or month == "":
        return df
    year, month_of_year = parse_month(month)
    df = with_declared_types(df, "tx_datetime")
    if has_column(df, "tx_month"):
        df = df.filter(F.col("tx_month") == month)
    time_type = df.select("tx_datetime").schema[0].dataType
    first_day = F.make_date(F.lit(year), F.lit(month_of_year), F.lit(1))
    start = first_day.cast(time_type)
    end = F.add_months(first_day, 1).cast(time_type)
    return df.filter((F.col("tx_datetime") >= start) & (F.col("tx_datetime") < end))


def browse(
    df: DataFrame, customer_id: int | str | None = None, month: str | None = None
) -> DataFrame:
    """Filter by customer and month, add a month key, and show the timestamp as a date."""
    filtered_df = filter_month(
        filter_customer(drop_index_column(df), customer_id), month
    )
    return with_tx_date(with_tx_month(filtered_df))


def record_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def match_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_matches``, plus ``fraud_pct`` and ``not_fraud_pct`` over the labelled rows."""
    return (
        with_declared_types(df, LABEL)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_matches"),
            percentage(F.count_if(is_fraud()), F.count(LABEL)).alias("fraud_pct"),
            percentage(F.count_if(is_normal()), F.count(LABEL)).alias("not_fraud_pct"),
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[SortKey | str], start: int = 0
) -> DataFrame:
    """Prepend a ``row_no`` column starting at ``start + 1``. ``order_by`` must be unique."""
    numbered_df = RangePartitionedOrder(df, order_by).row_numbers()
    return _move_row_no_first(numbered_df.withColumn("row_no", F.col("row_no") + start))


def paginate(
    df: DataFrame,
    order_by: Sequence[SortKey | str],
    start: int = 0,
    length: int = DEFAULT_PAGE_LENGTH,
) -> DataFrame:
    """Return the rows with ``start < row_no <= start + length``, in order.

    Pages past the end are empty. ``order_by`` must be unique, so that consecutive pages have no
    gaps or overlaps.
    """
    validate_pagination(start, length)
    keys = normalize_sort_keys(order_by)
    require_columns(df, *(key.name for key in keys))
    if start + length > MAX_TOP_K:
        return _move_row_no_first(
            RangePartitionedOrder(df, keys).page(start, length)
        ).orderBy("row_no")
    sort_cols = [key.order() for key in keys]
    top_k_df = df.orderBy(*sort_cols).limit(start + length)
    numbered_df = top_k_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    )
    return _move_row_no_first(numbered_df.filter(F.col("row_no") > start))


def middle_page(
    df: DataFrame, order_by: Sequence[SortKey | str], length: int
) -> DataFrame:
    """Return the middle page of :func:`paginate`, the one farthest from either end."""
    if length <= 0:
        raise ValueError(f"the length must be positive, got {length}")
    order = RangePartitionedOrder(df, order_by)
    start = length * (order.n_rows // (2 * length))
    return _move_row_no_first(order.page(start, length)).orderBy("row_no")


def browse_page(
    df: DataFrame,
    customer_id: int | str | None = None,
    month: str | None = None,
    start: int = 0,
    length: int = DEFAULT_PAGE_LENGTH,
    order_by: Sequence[SortKey | str] = ("row_id",),
) -> DataFrame:
    """Return one page of the filtered rows, in file order by default.

    Every row includes the :func:`match_summary` columns. If the page is empty, call that function
    directly to get the summary.
    """
    filtered_df = browse(
        with_declared_types(df, "tx_datetime", "customer_id", LABEL), customer_id, month
    )
    summary_df = match_summary(filtered_df).select(F.struct("*"))
    page_df = paginate(filtered_df, order_by, start, length).withColumn(
        "_summary", summary_df.scalar()
    )
    return page_df.select("*", "_summary.*").drop("_summary")


def browse_file(
    spark: SparkSession,
    path: str,
    customer_id: int | str | None = None,
    month: str | None = None,
    start: int = 0,
    length: int = DEFAULT_PAGE_LENGTH,
    multiline: bool = False,
) -> DataFrame:
    """Run :func:`browse_page` directly on a CSV file, preserving its columns and row order.

    Every call rescans the whole file, so ingest it first if it will be browsed more than once.
    """
    df = with_file_order(read_transactions(spark, path, multiline=multiline))
    return browse_page(df, customer_id, month, start, length, FILE_ORDER).drop(
        *FILE_ORDER
    )


def with_page_numbers(
    transactions: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Add each row's position and page number within its dataset, in file order.

    Adds ``row_no`` and ``page_no``, plus ``customer_row_no`` and ``customer_page_no`` for the view
    filtered to the row's customer. The last two are null for rows without a customer.
    """
    n_rows = transactions.count()
    dataset_order, customer_order = run_concurrently(
        transactions.sparkSession,
        lambda group_cols: RangePartitionedOrder(
            transactions, ["row_id"], group_cols, n_rows=n_rows
        ),
        [["dataset_id"], ["dataset_id", "customer_id"]],
    )
    numbered_df = customer_order.row_numbers(
        "customer_row_no", onto=dataset_order.row_numbers()
    )
    customer_row_no = F.when(F.col("customer_id").isNotNull(), F.col("customer_row_no"))
    return numbered_df.withColumns(
        {
            "page_no": truncating_divide(F.col("row_no") - 1, rows_per_page) + 1,
            "customer_row_no": customer_row_no,
            "customer_page_no": truncating_divide(customer_row_no - 1, rows_per_page)
            + 1,
        }
    )


def _move_row_no_first(df: DataFrame) -> DataFrame:
    return df.select("row_no", df.colRegex("`(?s)(?!row_no$).*`"))
