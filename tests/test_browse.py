"""Tests for reading, filtering and paginating a single table."""

from __future__ import annotations

from datetime import date

import pytest

from cardsieve.operators.browse import (
    MAX_TOP_K,
    browse,
    browse_file,
    browse_page,
    drop_index_column,
    filter_customer,
    filter_month,
    with_row_numbers,
    paginate,
    record_count,
)
from cardsieve.operators.features import with_time_features, scale_to_unit_stddev
from cardsieve.operators.ordering import descending
from cardsieve.plans.browsing import browse_transactions
from cardsieve.schema import MissingColumnsError
from cardsieve.sources.csv_files import list_columns, read_transactions
from tests.comparing import get_physical_plan, collect_sorted_rows


def ids(df):
    return [
        transaction_id
        for (transaction_id,) in collect_sorted_rows(df, "transaction_id")
    ]


def test_types_are_inferred_and_listed_in_file_order(small):
    assert collect_sorted_rows(list_columns(small)) == [
        (0, "_c0", "int"),
        (1, "TRANSACTION_ID", "int"),
        (2, "TX_DATETIME", "timestamp_ntz"),
        (3, "CUSTOMER_ID", "int"),
        (4, "TX_AMOUNT", "double"),
        (5, "TX_FRAUD", "int"),
    ]


def test_index_column_is_dropped_if_present(small):
    no_index_df = drop_index_column(small)
    assert (
        no_index_df.columns
        == small.columns[1:]
        == drop_index_column(no_index_df).columns
    )


@pytest.mark.parametrize(
    ("customer", "n_rows"), [(0, 1), ("0", 1), (" +1 ", 4), (-3, 0), (None, 8), ("", 8)]
)
def test_customer_filter(small, customer, n_rows):
    assert collect_sorted_rows(record_count(filter_customer(small, customer))) == [
        (n_rows,)
    ]


@pytest.mark.parametrize(
    "customer", ["seven", "7.0", 7.5, " ", "1_0", "٧", "7\n", 2**63, True]
)
def test_customer_must_be_an_integer(small, customer):
    with pytest.raises(ValueError, match="integer"):
        filter_customer(small, customer)


def test_month_filter_includes_boundaries_and_distinguishes_years(small):
    assert ids(filter_month(small, "01-2025")) == [100, 101, 102, 103]
    assert ids(filter_month(small, "12-9999")) == []
    assert filter_month(small, "").count() == 8


@pytest.mark.parametrize(
    "month", ["1-2025", "13-2024", "2025-01", "01-2025 ", "01-2025\n"]
)
def test_month_must_be_well_formed(small, month):
    with pytest.raises(ValueError, match="MM-yyyy"):
        filter_month(small, month)


def test_browse_shows_dates_and_months(small):
    assert collect_sorted_rows(browse(small, 1, "02-2025")) == [
        (104, date(2025, 2, 1), 1, 40.0, 0, "02-2025")
    ]


def test_unparseable_values_become_null_and_match_no_filter(spark, csv_file):
    text = "TX_DATETIME,CUSTOMER_ID\n2025-02-03 04:05:06,1\ngarbage,1\n2025-02-30 00:00:00,guest\n"
    df = read_transactions(spark, csv_file(text))
    assert collect_sorted_rows(browse(df), "tx_month") == [
        (None,),
        (None,),
        ("02-2025",),
    ]
    assert browse(df, 1).count() == 2
    assert collect_sorted_rows(browse(df, month="02-2025"), "tx_date") == [
        (date(2025, 2, 3),)
    ]


def test_header_only_file_returns_empty_page(spark, csv_file):
    df = read_transactions(spark, csv_file("TX_DATETIME,CUSTOMER_ID,TX_FRAUD\n"))
    assert browse_page(df, 1, "01-2025", order_by=["customer_id"]).collect() == []


def test_page_row_numbers_continue_from_offset(small):
    page = paginate(small, ["transaction_id"], start=3, length=3)
    assert page.columns == ["row_no", *small.columns]
    assert [(r.row_no, r.TRANSACTION_ID) for r in page.collect()] == [
        (4, 103),
        (5, 104),
        (6, 105),
    ]


@pytest.mark.parametrize(("start", "length"), [(8, 10), (0, 0), (5000, 0), (2**70, 1)])
def test_empty_pages(small, start, length):
    assert paginate(small, ["transaction_id"], start, length).collect() == []


@pytest.mark.parametrize(("start", "length"), [(-1, 10), (0, -1)])
def test_negative_start_or_length_is_rejected(small, start, length):
    with pytest.raises(ValueError, match="negative"):
        paginate(small, ["transaction_id"], start, length)


def test_pages_are_contiguous_across_top_k_threshold(odd_transactions):
    sort_keys = [descending("tx_amount"), "row_id"]
    length = MAX_TOP_K * 2 // 5
    pages = [
        paginate(odd_transactions, sort_keys, start, length)
        for start in range(0, 1600, length)
    ]
    paged_rows = [
        tuple(row)
        for page in pages
        for row in page.select("row_no", "row_id").collect()
    ]
    sorted_rows = odd_transactions.orderBy(sort_keys[0].order(), "row_id").collect()
    assert paged_rows == [
        (row_no, row.row_id) for row_no, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("start", [10, MAX_TOP_K + 200])
def test_browse_file_preserves_source_order_and_columns(
    spark, csv_file, set_conf, start
):
    set_conf("spark.sql.files.maxPartitionBytes", 20_000)
    fees = [i * 7919 % 3001 for i in range(3000)]
    lines = [f"0,2025-01-04 03:00:00,{i % 2},0,{fee}" for i, fee in enumerate(fees)]
    path = csv_file("\n".join([",TX_DATETIME,CUSTOMER_ID,TX_FRAUD,Fee", *lines]))
    page = browse_file(spark, path, 1, "01-2025", start, length=5)
    expected = [(i, fee, 1500) for i, fee in enumerate(fees[1::2], start=1)]
    assert (
        collect_sorted_rows(page, "row_no", "Fee", "n_matches") == expected[start:][:5]
    )


def test_rows_can_be_numbered_from_an_offset(small):
    numbered_df = with_row_numbers(small, [descending("tx_amount")], start=50)
    assert collect_sorted_rows(numbered_df, "row_no", "transaction_id")[:2] == [
        (51, 105),
        (52, 101),
    ]


def test_page_statistics_cover_all_labelled_matches(small):
    page = browse_page(small, length=1, order_by=["transaction_id"])
    assert collect_sorted_rows(page, "n_matches", "fraud_pct", "not_fraud_pct") == [
        (8, 200 / 7, 500 / 7)
    ]


def test_error_lists_all_missing_columns(small):
    with pytest.raises(MissingColumnsError, match="customer_id, tx_fraud"):
        browse_page(small.drop("customer_id", "tx_fraud"))


def test_error_names_column_missing_from_stored_table(
    spark, odd_transactions, tmp_path
):
    odd_transactions.drop("tx_fraud").write.parquet(
        str(tmp_path / "card_transactions.parquet")
    )
    with pytest.raises(MissingColumnsError, match="tx_fraud"):
        browse_transactions(spark, str(tmp_path))


def test_plan_uses_predicate_pushdown_and_top_k(spark, odd_dir):
    plan = get_physical_plan(browse_transactions(spark, odd_dir))
    for predicate in (
        "EqualTo(dataset_id,9)",
        "EqualTo(customer_id,7)",
        "LessThan(tx_datetime,",
    ):
        assert predicate in plan
    assert "TakeOrderedAndProject" in plan


def test_weekend_and_night_flags(small):
    rows = collect_sorted_rows(
        with_time_features(small), "transaction_id", "tx_is_weekend", "tx_is_night"
    )
    assert [weekend for _, weekend, _ in rows] == [0, 1, 1, 0, 1, 0, 0, 0]
    assert [night for _, _, night in rows] == [1, 1, 0, 0, 1, 0, 0, 0]


def test_constant_feature_scales_to_zero(small):
    single_row_df = scale_to_unit_stddev(
        filter_customer(small, 0), {"tx_amount": "scaled"}
    )
    assert collect_sorted_rows(single_row_df, "scaled") == [(0.0,)]
    constant_df = scale_to_unit_stddev(
        filter_customer(small, 2), {"customer_id": "scaled"}
    )
    assert collect_sorted_rows(constant_df, "scaled") == [(0.0,), (0.0,)]
