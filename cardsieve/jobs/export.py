"""Export transactions as CSV files that can be re-ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.functions.times import TIME_FORMAT
from cardsieve.operators.browse import filter_month, parse_month
from cardsieve.sources.outputs import replace_output

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 1_000_000

# Match the upload dialect. Spark's defaults would trim memos and escape quotes with backslashes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}


def export_month_csv(
    transactions: DataFrame, month: str, destination: str
) -> DataFrame:
    """Write one ``MM-yyyy`` month as CSV files to ``destination``, overwriting any previous export.

    Returns the exported rows, read back with their original schema. The round trip is lossless,
    except that timestamps are truncated to seconds and empty memos become null.
    """
    parse_month(month)
    month_df = filter_month(transactions, month).drop("tx_month")
    return replace_output(month_df, destination, "csv", CSV_DIALECT)
