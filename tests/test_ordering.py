"""Range-partitioned ordering matches a single window without sending a whole group to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsieve.operators.ordering import (
    SLICE,
    RangePartitionedOrder,
    SortKey,
    descending,
)
from tests.comparing import get_physical_plan, collect_sorted_rows


def with_window_row_number(df, keys, group_by=()):
    window = Window.partitionBy(*group_by).orderBy(*(key.order() for key in keys))
    return df.withColumn("row_no", F.row_number().over(window))


@pytest.mark.parametrize(
    ("value", "is_descending"),
    [
        ("tx_amount", False),
        ("tx_amount", True),
        ("customer_id", True),
        ("tx_datetime", False),
        ("tx_datetime", True),
        ("memo", False),
        ("memo", True),
        ("CAST(tx_datetime AS date)", True),
        ("CAST(tx_datetime AS timestamp)", False),
        ("CAST(tx_datetime AS timestamp)", True),
        ("TRY_CAST(tx_amount AS decimal(12, 2))", True),
        ("tx_fraud = 1", True),
    ],
)
def test_row_numbers_match_window_across_types_and_directions(
    odd_transactions, value, is_descending
):
    df = odd_transactions.selectExpr("row_id", f"{value} AS value")
    keys = [SortKey("value", is_descending), SortKey("row_id")]
    actual = RangePartitionedOrder(df, keys, n_slices=32).row_numbers()
    expected = with_window_row_number(df, keys)
    assert collect_sorted_rows(actual, "row_id", "row_no") == collect_sorted_rows(
        expected, "row_id", "row_no"
    )


@pytest.mark.parametrize("n_slices", [1, 2, 64, 4096])
def test_running_totals_carry_across_range_partitions(odd_transactions, n_slices):
    group_by = ["dataset_id", "customer_id"]
    amount = F.coalesce("terminal_id", F.lit(0))
    order = RangePartitionedOrder(odd_transactions, ["row_id"], group_by, n_slices)
    total = F.sum(amount).over(Window.partitionBy(*group_by).orderBy("row_id"))
    expected = odd_transactions.select("row_id", total)
    assert collect_sorted_rows(
        order.running_totals({"total": amount}), "row_id", "total"
    ) == collect_sorted_rows(expected)


def test_skewed_sort_key_is_partitioned_evenly(spark):
    df = spark.range(200_000).selectExpr("id", "IF(id % 3 > 0, 0, hash(id)) AS value")
    sizes = (
        RangePartitionedOrder(df, ["value", "id"]).with_slice().groupBy(SLICE).count()
    )
    assert max(size for _, size in sizes.collect()) < 200_000 / 12


def test_pagination_supports_any_offset_and_limit(odd_transactions):
    keys = [descending("tx_datetime"), SortKey("row_id")]
    order = RangePartitionedOrder(odd_transactions, keys, n_slices=256)
    expected = collect_sorted_rows(
        with_window_row_number(odd_transactions, keys), "row_no", "row_id"
    )
    for offset, limit in [(0, 1), (5, 0), (6, 700), (1499, 50), (1500, 1), (0, 10**20)]:
        assert (
            collect_sorted_rows(order.page(offset, limit), "row_no", "row_id")
            == expected[offset:][:limit]
        )


@pytest.mark.parametrize(
    "key", [SortKey("tx_datetime"), SortKey("memo"), descending("tx_amount")]
)
def test_pagination_near_both_ends_with_null_sort_keys(odd_transactions, key):
    keys = [key, SortKey("row_id")]
    order = RangePartitionedOrder(odd_transactions, keys, n_slices=256)
    expected = collect_sorted_rows(
        with_window_row_number(odd_transactions, keys), "row_no", "row_id"
    )
    for offset in (8, 1450):
        assert (
            collect_sorted_rows(order.page(offset, 40), "row_no", "row_id")
            == expected[offset:][:40]
        )


def test_deep_pagination_pushes_down_range_filter(odd_transactions):
    plan = get_physical_plan(
        RangePartitionedOrder(odd_transactions, ["row_id"], n_slices=64).page(700, 50)
    )
    assert "GreaterThanOrEqual(row_id," in plan and "LessThanOrEqual(row_id," in plan


@pytest.mark.parametrize(("n_tiles", "n_slices"), [(7, 128), (100, 4), (5000, 16)])
def test_tiles_are_assigned_by_row_number(odd_transactions, n_tiles, n_slices):
    keys = [descending("tx_amount"), SortKey("row_id")]
    tiled_df = RangePartitionedOrder(odd_transactions, keys, n_slices=n_slices).tiles(
        n_tiles, "tile"
    )
    numbered_rows = collect_sorted_rows(
        with_window_row_number(odd_transactions, keys), "row_id", "row_no"
    )
    expected = [
        (row_id, n_tiles * (row_no - 1) // len(numbered_rows) + 1)
        for row_id, row_no in numbered_rows
    ]
    assert collect_sorted_rows(tiled_df, "row_id", "tile") == expected


@pytest.mark.parametrize(("n_tiles", "n_slices"), [(7, 64), (100, 4)])
def test_weighted_tiles_are_assigned_by_start_offset(spark, n_tiles, n_slices):
    df = spark.range(1, 300).selectExpr("id", "id AS size")
    tiled_df = RangePartitionedOrder(
        df, ["id"], n_slices=n_slices, weight="size"
    ).tiles(n_tiles, "tile")
    expected = [
        (i, n_tiles * sum(range(i)) // sum(range(300)) + 1) for i in range(1, 300)
    ]
    assert collect_sorted_rows(tiled_df, "id", "tile") == expected


def test_pagination_rejects_grouped_order(odd_transactions):
    with pytest.raises(ValueError, match="without groups"):
        RangePartitionedOrder(odd_transactions, ["row_id"], ["dataset_id"]).page(0, 1)
