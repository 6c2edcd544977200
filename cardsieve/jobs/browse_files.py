"""Browse raw CSV files, each with its own schema, without ingesting them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL
from cardsieve.operators.browse import (
    ROWS_PER_PAGE,
    validate_pagination,
    filter_customer,
    filter_month,
    match_summary,
)
from cardsieve.operators.ordering import RangePartitionedOrder
from cardsieve.operators.uploads import (
    REQUIRED_BROWSE_COLUMNS,
    parse_lines_with_cells,
    split_by_required_columns,
)
from cardsieve.sources.scratch import materialize
from cardsieve.sources.uploads import Uploads, read_csv_uploads, build_submissions


@dataclass(frozen=True)
class UploadPages:
    """Paginated results for a set of uploads.

    ``cells`` has one row per matching line on a page and named column. ``summary`` has one row per
    upload and page, including empty pages, with the count and class distribution of all matches.
    ``left_out`` has the upload metadata and ``missing_columns`` of files that cannot be browsed.
    """

    cells: DataFrame
    summary: DataFrame
    left_out: DataFrame

    def side_by_side(self) -> DataFrame:
        """Join cells to their page summary. An empty page yields one row with null cell columns."""
        join_keys = ["upload_id", "page_start"]
        metric_cols = self.summary.drop(*join_keys).columns
        return self.cells.join(self.summary, join_keys, "right").select(
            *self.cells.columns, *metric_cols
        )


def browse_csv_files(
    spark: SparkSession,
    pattern: str,
    customer_id: int | str | None = None,
    month: str | None = None,
    start: int = 0,
    length: int = ROWS_PER_PAGE,
    multiline: bool = False,
) -> UploadPages:
    """Return one page from each CSV file matching ``pattern``."""
    uploads = read_csv_uploads(spark, build_submissions(spark, pattern, multiline))
    return browse_uploads(uploads, customer_id, month, [start], length)


def browse_uploads(
    uploads: Uploads,
    customer_id: int | str | None = None,
    month: str | None = None,
    offsets: Sequence[int] = (0,),
    length: int = ROWS_PER_PAGE,
) -> UploadPages:
    """Paginate each upload's matching lines at ``offsets``, in file order, using a single scan.

    Cells keep their raw text, except ``tx_datetime``, which is shown as a date. The filters and
    class distribution treat unparseable values as null.
    """
    validate_pagination(min(offsets), length)
    browsable, excluded = split_by_required_columns(
        uploads, REQUIRED_BROWSE_COLUMNS, "browsed"
    )
    lines = filter_month(
        filter_customer(parse_lines_with_cells(browsable), customer_id), month
    )
    matches = materialize(
        lines.select("upload_id", "line_id", "tx_datetime", LABEL, "cells")
    )
    page_start = F.explode(F.lit(list(offsets)).cast("array<bigint>")).alias(
        "page_start"
    )

    numbered = RangePartitionedOrder(matches, ["line_id"], ["upload_id"]).row_numbers()
    position = F.col("row_no") - F.col("page_start")
    page_rows = numbered.select("*", page_start).filter(position.between(1, length))
    is_datetime = F.lower("column_name") == "tx_datetime"
    text = F.when(is_datetime, F.to_date("tx_datetime").cast("string")).otherwise(
        F.col("cell_text")
    )
    cells = page_rows.select("*", F.inline("cells")).select(
        "upload_id", "page_start", "row_no", "column_name", text.alias("cell_text")
    )

    pages = browsable.forms.select("upload_id", page_start)
    summary = pages.join(match_summary(matches, by=["upload_id"]), "upload_id", "left")
    return UploadPages(cells, summary.fillna(0, ["n_matches"]), excluded)
