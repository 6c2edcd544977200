"""Process a log of browse requests in a single batch.

A request's *filter* consists of a dataset, an optional customer and an optional month. A
transaction matches at most four filters, so requests and transactions are equi-joined on the filter
instead of being compared pairwise. Each filter is computed once for all requests that share it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.csv_text import is_full_match
from cardsieve.functions.labels import LABEL, is_fraud, is_normal
from cardsieve.functions.numbers import percentage, truncating_divide
from cardsieve.functions.times import month_key, month_number, month_number_to_date
from cardsieve.operators.browse import (
    CUSTOMER_PATTERN,
    DEFAULT_PAGE_LENGTH,
    MONTH_PATTERN,
    ROWS_PER_PAGE,
    browse,
)
from cardsieve.operators.membership import prefilter_by_ids
from cardsieve.operators.ordering import SLICE, RangePartitionedOrder
from cardsieve.operators.profile import chart_slices
from cardsieve.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    fanout_join,
    salted_join,
)
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.session import side_by_side
from cardsieve.sources.scratch import materialize

# Join keys that encode a filter. They are never null, because null keys don't match in an equi-join.
FILTER = ["for_dataset", "any_customer", "for_customer", "for_month"]
_ANY_MONTH = -(2**31)

_CHUNK = ROWS_PER_PAGE

# Up to this many row ids take only a few megabytes, so they are numbered without range partitioning.
MAX_UNSLICED_ROWS = 1_000_000


def validate_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each request's ``status``, filter keys and pagination values with defaults applied.

    The status is the first failed check among ``no_dataset``, ``bad_customer``, ``bad_month`` and
    ``bad_page``, or ``ok`` if all checks pass.
    """
    customer_text = F.col("customer_text")
    month_text = F.col("month_text")
    month_start = F.concat_ws(
        "-", month_text.substr(4, 4), month_text.substr(1, 2)
    ).try_cast("date")
    customer_id = customer_text.try_cast("long")
    parsed_columns = {
        "customer_id": F.when(
            is_full_match(customer_text, CUSTOMER_PATTERN), customer_id
        ),
        "month_no": F.when(
            is_full_match(month_text, MONTH_PATTERN), month_number(month_start)
        ),
    }
    status = (
        F.when(F.col("has_record").isNull(), "no_dataset")
        .when((customer_text != "") & F.col("customer_id").isNull(), "bad_customer")
        .when((month_text != "") & F.col("month_no").isNull(), "bad_month")
        .when((F.col("page_start") < 0) | (F.col("page_length") < 0), "bad_page")
        .otherwise("ok")
    )
    known_datasets = records.select("dataset_id", F.lit(True).alias("has_record"))
    joined_df = salted_join(
        requests, known_datasets, ["dataset_id"], "left", spread_by="request_id"
    )
    return joined_df.withColumns(parsed_columns).select(
        "request_id",
        status.alias("status"),
        *_filter_key_columns(F.col("customer_id"), F.col("month_no")),
        F.coalesce("page_start", F.lit(0)).alias("page_start"),
        F.coalesce("page_length", F.lit(DEFAULT_PAGE_LENGTH)).alias("page_length"),
    )


def count_matches(
    requests: DataFrame, records: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and ``n_matches``, which is 0 unless the status is ``ok``."""
    validated_requests = materialize(validate_requests(requests, records))
    counts = _totals_by_filter(
        transactions, {"n_rows": F.count("*")}, validated_requests
    )
    joined_df = salted_join(
        validated_requests, counts, FILTER, "left", spread_by="request_id"
    )
    n_matches = F.coalesce(F.when(F.col("status") == "ok", F.col("n_rows")), F.lit(0))
    return joined_df.select("request_id", "status", n_matches.alias("n_matches"))


def label_distribution_by_request(
    requests: DataFrame, records: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each valid request's fraud chart slices, computed over all its labelled matches."""
    valid_requests = materialize(_valid_requests(requests, records))
    labelled_df = require_and_drop_nulls(transactions, LABEL)
    counts = _totals_by_filter(
        labelled_df, {"n_rows": F.count("*")}, valid_requests, also_by=[LABEL]
    )
    joined_df = salted_join(
        valid_requests, chart_slices(counts, by=FILTER), FILTER, spread_by="request_id"
    )
    return joined_df.select(
        "request_id", LABEL, "slice_no", "label_name", "n_rows", "pct"
    )


def paginate_requests(
    requests: DataFrame, records: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each valid request's page of matching rows in file order, numbered by ``row_no``.

    Matches are counted per filter and range partition, then numbered only in partitions that overlap
    a requested page. Both steps read only the filter columns; full rows are fetched just for the
    pages. Pages and rows are then joined on small buckets of row numbers (*chunks*), so a request is
    compared with few rows beyond those it returns, no matter how many requests share its filter.
    """
    keys_df = transactions.select("row_id", "dataset_id", "customer_id", "tx_datetime")
    join_keys = [*FILTER, "chunk"]
    n_rows = keys_df.count()
    page_end = F.least(F.try_add("page_start", "page_length"), F.lit(n_rows))
    pages = _valid_requests(requests, records).withColumn("page_end", page_end)
    pages = pages.filter(F.col("page_start") < F.col("page_end"))
    page_chunks = materialize(
        pages.withColumn(
            "chunk", _explode_row_buckets("page_start", "page_end", _CHUNK)
        )
    )

    def find_candidate_rows() -> DataFrame:
        matches = _number_matches(keys_df, n_rows, page_chunks)
        matches = matches.withColumn(
            "chunk", truncating_divide(F.col("row_no") - 1, _CHUNK)
        )
        requested_matches = matches.join(
            _semi_join_keys(page_chunks, join_keys), join_keys, "left_semi"
        )
        return materialize(requested_matches.select(*join_keys, "row_no", "row_id"))

    candidates, hot_chunks = side_by_side(
        keys_df.sparkSession,
        find_candidate_rows,
        lambda: find_hot_keys(page_chunks, join_keys),
    )
    source_df = (
        transactions
        if is_broadcastable(candidates)
        else prefilter_by_ids(transactions, candidates, "row_id")
    )

    full_rows = source_df.join(candidates, "row_id")
    joined_df = fanout_join(page_chunks, full_rows, join_keys, "request_id", hot_chunks)
    on_page = (F.col("row_no") > F.col("page_start")) & (
        F.col("row_no") <= F.col("page_end")
    )
    return browse(
        joined_df.filter(on_page).select("request_id", "row_no", *transactions.columns)
    )


def filter_cube(transactions: DataFrame) -> DataFrame:
    """Return counts and the fraud percentage for every filter with matches. Null keys mean unset."""
    aggregations = {
        "n_rows": F.count("*"),
        "n_labelled": F.count(LABEL),
        "n_fraud": F.count_if(is_fraud()),
        "n_normal": F.count_if(is_normal()),
    }
    month = month_number_to_date(F.nullif("for_month", F.lit(_ANY_MONTH)))
    return _totals_by_filter(transactions, aggregations).select(
        F.col("for_dataset").alias("dataset_id"),
        F.when(~F.col("any_customer"), F.col("for_customer")).alias("customer_id"),
        month_key(month).alias("tx_month"),
        *aggregations,
        percentage(F.col("n_fraud"), F.col("n_labelled")).alias("fraud_pct"),
    )


def _filter_key_columns(customer: Column, month_no: Column) -> list[Column]:
    """Build filter keys from the row's dataset and the given customer and month (null if unset)."""
    keys = [
        F.col("dataset_id"),
        customer.isNull(),
        F.coalesce(customer.cast("long"), F.lit(0)),
        F.coalesce(month_no, F.lit(_ANY_MONTH)),
    ]
    return [key.alias(name) for key, name in zip(keys, FILTER)]


def _valid_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    return (
        validate_requests(requests, records)
        .filter(F.col("status") == "ok")
        .drop("status")
    )


def _explode_row_buckets(start_col: str, end_col: str, length: int) -> Column:
    """Explode the offset range [start, end) into one row per overlapping bucket of ``length`` rows."""
    first = truncating_divide(F.col(start_col), length)
    last = truncating_divide(F.col(end_col) - 1, length)
    return F.explode(F.sequence(first, last))


def _mask_unrequested_customers(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Null out customer ids that appear in no request, to avoid computing totals for them."""
    requested_customers = requests.select(
        F.col("for_dataset").alias("dataset_id"), "for_customer"
    ).distinct()
    lookup_df = requested_customers.withColumn("customer_id", F.col("for_customer"))
    joined_df = df.join(lookup_df, ["dataset_id", "customer_id"], "left")
    return joined_df.drop("customer_id").withColumnRenamed(
        "for_customer", "customer_id"
    )


def _explode_matching_filters(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching filter. Requires a ``month_no`` column."""
    customer = F.col("customer_id")
    month_no = F.col("month_no")
    by_customer = F.col("boxes") % 2 == 1
    by_month = F.col("boxes") >= 2
    return (
        df.withColumn("boxes", F.explode(F.lit([0, 1, 2, 3])))
        .filter(
            (~by_customer | customer.isNotNull()) & (~by_month | month_no.isNotNull())
        )
        .select(
            "*",
            *_filter_key_columns(
                F.when(by_customer, customer), F.when(by_month, month_no)
            ),
        )
    )


def _totals_by_filter(
    transactions: DataFrame,
    counts: Mapping[str, Column],
    requests: DataFrame | None = None,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``counts`` for every filter, or for at least those in ``requests`` if given.

    Rows are pre-aggregated by customer and month, and only the partial counts are exploded by filter.
    If ``requests`` is small enough to broadcast, it is applied first, leaving far fewer groups.
    """
    require_columns(transactions, "dataset_id", "customer_id", "tx_datetime")

    def pre_aggregate(df: DataFrame) -> DataFrame:
        month_no = month_number("tx_datetime").alias("month_no")
        return df.groupBy("dataset_id", "customer_id", month_no, *also_by).agg(
            *(agg_expr.alias(name) for name, agg_expr in counts.items())
        )

    if requests is None:
        partial_counts = pre_aggregate(transactions)
    elif is_broadcastable(requests):
        partial_counts = pre_aggregate(
            _mask_unrequested_customers(transactions, requests)
        )
    else:
        partial_counts = _mask_unrequested_customers(
            pre_aggregate(transactions), requests
        )
    by_filter = _explode_matching_filters(partial_counts).groupBy(*FILTER, *also_by)
    return by_filter.agg(*(F.sum(name).alias(name) for name in counts))


def _find_page_partitions(
    order: RangePartitionedOrder, page_chunks: DataFrame
) -> DataFrame:
    """Find the range partitions each filter's pages may overlap, with match offsets in ``n_before``.

    A filter's pages are first merged within large buckets of row numbers (*blocks*), so each
    partition is compared with a few blocks instead of every page.
    """
    chunks_per_block = math.isqrt(order.n_rows) // _CHUNK + 1
    block = truncating_divide(F.col("chunk"), chunks_per_block).alias("block")
    block_bounds = page_chunks.groupBy(*FILTER, block).agg(
        F.min("page_start").alias("low"), F.max("page_end").alias("high")
    )
    partition_counts = _totals_by_filter(
        order.with_slice(), {"n_rows": F.count("*")}, page_chunks, [SLICE]
    )
    cumulative_window = Window.partitionBy(FILTER).orderBy(SLICE)
    return (
        partition_counts.withColumn(
            "n_through", F.sum("n_rows").over(cumulative_window)
        )
        .withColumn("n_before", F.col("n_through") - F.col("n_rows"))
        .withColumn(
            "block",
            _explode_row_buckets("n_before", "n_through", chunks_per_block * _CHUNK),
        )
        .join(block_bounds, [*FILTER, "block"])
        .filter(
            (F.col("n_through") > F.col("low")) & (F.col("n_before") < F.col("high"))
        )
        .select(*FILTER, SLICE, "n_before")
        .distinct()
    )


def _number_matches(
    keys_df: DataFrame, n_rows: int, page_chunks: DataFrame
) -> DataFrame:
    """Assign ``row_no`` to each requested filter's matches, covering at least the requested pages."""
    keys_df = keys_df.withColumn("month_no", month_number("tx_datetime"))
    if n_rows <= MAX_UNSLICED_ROWS:
        requested_filters = _semi_join_keys(page_chunks, FILTER)
        matches = _explode_matching_filters(keys_df).join(
            requested_filters, FILTER, "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy(FILTER).orderBy("row_id"))
        return matches.withColumn("row_no", row_number.cast("long"))
    order = RangePartitionedOrder(keys_df, ["row_id"], n_rows=n_rows)
    page_partitions = materialize(_find_page_partitions(order, page_chunks))
    matches = _explode_matching_filters(order.with_slice()).join(
        page_partitions, [SLICE, *FILTER]
    )
    row_number = F.row_number().over(
        Window.partitionBy(SLICE, *FILTER).orderBy("row_id")
    )
    return matches.withColumn("row_no", F.col("n_before") + row_number)


def _semi_join_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Select keys for the right side of a semi join, deduplicating only if it must be shuffled."""
    return (
        df.select(*join_keys)
        if is_broadcastable(df)
        else df.select(*join_keys).distinct()
    )
