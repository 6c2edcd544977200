"""Queries for browsing transactions: single requests, the request log and pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import browse as browsing
from cardsieve.operators import requests
from cardsieve.operators.ordering import descending
from cardsieve.plans.inputs import (
    SQL_LABEL_NAME,
    SQL_N_FRAUD,
    SQL_N_NORMAL,
    records,
    transactions,
)
from cardsieve.sources.tables import read_table

_SHOWN = (
    "transaction_id",
    "tx_date",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "memo",
    "tx_month",
)

_SQL_SHOWN = """transaction_id, tx_datetime::DATE AS tx_date, customer_id, terminal_id, tx_amount,
       tx_fraud, memo, strftime(tx_datetime, '%m-%Y') AS tx_month"""

_SQL_MATCHES = """
WITH checked AS (
    SELECT request_id, dataset_id, nullif(month_text, '') AS wanted_month,
           CASE WHEN regexp_full_match(customer_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(customer_text AS BIGINT) END AS wanted_customer,
           coalesce(page_start, 0)::HUGEINT AS skipped, coalesce(page_length, 10) AS wanted_rows,
           CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM dataset_records) THEN 'no_dataset'
                WHEN customer_text <> '' AND wanted_customer IS NULL THEN 'bad_customer'
                WHEN NOT regexp_full_match(wanted_month, '(0[1-9]|1[0-2])-[0-9]{4}')
                    THEN 'bad_month'
                WHEN page_start < 0 OR page_length < 0 THEN 'bad_page'
                ELSE 'ok' END AS status
    FROM browse_requests),
matches AS (
    SELECT r.request_id, r.skipped, r.wanted_rows, t.*
    FROM checked r JOIN card_transactions t USING (dataset_id)
    WHERE status = 'ok' AND (wanted_customer IS NULL OR wanted_customer = customer_id)
      AND (wanted_month IS NULL OR wanted_month = strftime(tx_datetime, '%m-%Y')))"""


def _load_request_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    request_log = read_table(spark, data_dir, "browse_requests")
    return request_log, records(spark, data_dir), transactions(spark, data_dir)


def browse_transactions(
    spark: SparkSession,
    data_dir: str,
    dataset_id: int = 9,
    customer_id: int | str | None = 7,
    month: str | None = "01-2025",
    start: int = 0,
    length: int = browsing.ROWS_PER_PAGE,
) -> DataFrame:
    """Return a page of a dataset's matches in file order, with match count and label percentages."""
    dataset = transactions(spark, data_dir).filter(F.col("dataset_id") == dataset_id)
    page = browsing.browse_page(dataset, customer_id, month, start, length)
    return page.select("row_no", *_SHOWN, "n_matches", "fraud_pct", "not_fraud_pct")


BROWSE_TRANSACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) AS row_no, {_SQL_SHOWN},
       count(*) OVER () AS n_matches,
       100 * {SQL_N_FRAUD} OVER () / nullif(count(tx_fraud) OVER (), 0) AS fraud_pct,
       100 * {SQL_N_NORMAL} OVER () / nullif(count(tx_fraud) OVER (), 0) AS not_fraud_pct
FROM card_transactions
WHERE dataset_id = 9 AND customer_id = 7 AND tx_month = '01-2025'
QUALIFY row_no <= 50"""


def browse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of rows for every valid request in the log."""
    pages = requests.paginate_requests(*_load_request_inputs(spark, data_dir))
    return pages.select("request_id", "row_no", "row_id", *_SHOWN)


BROWSE_PAGES_SQL = f"""{_SQL_MATCHES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id) AS row_no, row_id,
       {_SQL_SHOWN}
FROM matches
QUALIFY row_no > skipped AND row_no <= skipped + wanted_rows"""


def browse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and the number of rows matching its filters."""
    return requests.count_matches(*_load_request_inputs(spark, data_dir))


BROWSE_COUNTS_SQL = f"""{_SQL_MATCHES}
SELECT request_id, status, count(row_id) AS n_matches
FROM checked LEFT JOIN matches USING (request_id) GROUP BY ALL"""


def browse_fraud_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of the rows matching each valid request."""
    return requests.label_distribution_by_request(
        *_load_request_inputs(spark, data_dir)
    )


BROWSE_FRAUD_SPLIT_SQL = f"""{_SQL_MATCHES}
SELECT request_id, tx_fraud,
       row_number() OVER (PARTITION BY request_id ORDER BY n_rows DESC, tx_fraud)::INT AS slice_no,
       {SQL_LABEL_NAME} AS label_name, n_rows,
       100 * n_rows / sum(n_rows) OVER (PARTITION BY request_id) AS pct
FROM (SELECT request_id, tx_fraud, count(*) AS n_rows
      FROM matches WHERE tx_fraud IS NOT NULL GROUP BY ALL)"""


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud rate for every available filter combination."""
    return requests.filter_cube(transactions(spark, data_dir))


FILTER_CUBE_SQL = f"""
SELECT dataset_id, customer_id, tx_month, count(*) AS n_rows, count(tx_fraud) AS n_labelled,
       {SQL_N_FRAUD} AS n_fraud, {SQL_N_NORMAL} AS n_normal,
       100 * n_fraud / nullif(n_labelled, 0) AS fraud_pct
FROM (SELECT *, strftime(tx_datetime, '%m-%Y') AS tx_month FROM card_transactions)
GROUP BY dataset_id, CUBE (customer_id, tx_month)
HAVING (grouping(customer_id) = 1 OR customer_id IS NOT NULL)
   AND (grouping(tx_month) = 1 OR tx_month IS NOT NULL)"""


def customer_history(
    spark: SparkSession, data_dir: str, customer_id: int | str = "0"
) -> DataFrame:
    """Return a customer's transactions across all datasets."""
    return browsing.browse(transactions(spark, data_dir), customer_id)


CUSTOMER_HISTORY_SQL = f"""
SELECT row_id, dataset_id, {_SQL_SHOWN} FROM card_transactions WHERE customer_id = 0"""


def customer_month(
    spark: SparkSession,
    data_dir: str,
    customer_id: int | str = 7,
    month: str = "01-2025",
) -> DataFrame:
    """Return a customer's transactions for one month across all datasets, in display format."""
    return browsing.browse(transactions(spark, data_dir), customer_id, month)


CUSTOMER_MONTH_SQL = f"""
SELECT row_id, dataset_id, {_SQL_SHOWN} FROM card_transactions
WHERE customer_id = 7 AND tx_month = '01-2025'"""


def customer_rows(
    spark: SparkSession, data_dir: str, customer_id: int | str = 7
) -> DataFrame:
    """Filter transactions by customer, keeping the stored schema."""
    return browsing.filter_customer(transactions(spark, data_dir), customer_id)


CUSTOMER_ROWS_SQL = "SELECT * FROM card_transactions WHERE customer_id = 7"


def month_rows(spark: SparkSession, data_dir: str, month: str = "01-2025") -> DataFrame:
    """Filter transactions by month, keeping the stored schema."""
    return browsing.filter_month(transactions(spark, data_dir), month)


MONTH_ROWS_SQL = (
    "SELECT * FROM card_transactions WHERE strftime(tx_datetime, '%m-%Y') = '01-2025'"
)


def month_row_count(
    spark: SparkSession, data_dir: str, month: str = "01-2025"
) -> DataFrame:
    """Count the rows in one month."""
    return browsing.record_count(month_rows(spark, data_dir, month))


MONTH_ROW_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({MONTH_ROWS_SQL})"


def file_order_page(
    spark: SparkSession,
    data_dir: str,
    start: int = browsing.ROWS_PER_PAGE,
    length: int = browsing.ROWS_PER_PAGE,
) -> DataFrame:
    """Return a page of all transactions ordered by ``row_id``. Defaults to the second page."""
    return browsing.paginate(transactions(spark, data_dir), ["row_id"], start, length)


FILE_ORDER_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS row_no, * FROM card_transactions
QUALIFY row_no BETWEEN 51 AND 100"""


def sorted_page(spark: SparkSession, data_dir: str, length: int = 1000) -> DataFrame:
    """Return the middle page of all transactions, sorted newest first."""
    df = transactions(spark, data_dir).drop("terminal_id", "tx_fraud", "memo")
    return browsing.middle_page(df, [descending("tx_datetime"), "row_id"], length)


SORTED_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY tx_datetime DESC NULLS LAST, row_id) AS row_no,
       row_id, dataset_id, transaction_id, tx_datetime, customer_id, tx_amount
FROM card_transactions
QUALIFY row_no - 1000 * (count(*) OVER () // 2000) BETWEEN 1 AND 1000"""


def numbered_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all transactions in timestamp order, nulls first."""
    return browsing.with_row_numbers(
        transactions(spark, data_dir), ["tx_datetime", "row_id"]
    )


NUMBERED_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY tx_datetime NULLS FIRST, row_id) AS row_no, *
FROM card_transactions"""


def number_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row and page numbers per dataset and per customer within each dataset."""
    pagination_columns = ["row_no", "page_no", "customer_row_no", "customer_page_no"]
    df = transactions(spark, data_dir).select("row_id", "dataset_id", "customer_id")
    return browsing.with_page_numbers(df).select(*df.columns, *pagination_columns)


NUMBER_ALL_ROWS_SQL = """
SELECT row_id, dataset_id, customer_id,
       row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) AS row_no,
       (row_no + 49) // 50 AS page_no,
       CASE WHEN customer_id IS NOT NULL THEN
            row_number() OVER (PARTITION BY dataset_id, customer_id ORDER BY row_id)
       END AS customer_row_no,
       (customer_row_no + 49) // 50 AS customer_page_no
FROM card_transactions"""
