"""Tests for the dataset profile and class distribution of a single table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardsieve.functions.labels import format_percentage
from cardsieve.operators.browse import drop_index_column, filter_month
from cardsieve.operators.profile import (
    class_balance,
    class_distribution,
    dataset_profile,
    dataset_shape,
    distinct_labels,
    has_nulls,
    with_percent_label,
)
from cardsieve.schema import MissingColumnsError
from tests.comparing import collect_sorted_rows, create_dataframe


def test_class_distribution_excludes_null_labels(small):
    assert collect_sorted_rows(with_percent_label(class_distribution(small))) == [
        (0, 1, "Not Fraud", 5, 500 / 7, "71.43%", "0: 71.43%"),
        (1, 2, "Fraud", 2, 200 / 7, "28.57%", "1: 28.57%"),
    ]


def test_class_distribution_includes_unknown_labels_and_breaks_ties_by_label(spark):
    df = create_dataframe(spark, "tx_fraud int", [(10,), (2,), (1,), (1,)])
    slices = collect_sorted_rows(class_distribution(df), "slice_no", "label_name")
    assert slices == [(1, "Fraud"), (2, "2"), (3, "10")]


def test_format_percentage_rounds_half_up(spark):
    counts_df = create_dataframe(
        spark, "n bigint, total bigint", [(1, 800), (201, 20_000), (10**13, 10**13)]
    )
    formatted_df = counts_df.select(format_percentage(F.col("n"), F.col("total")))
    assert collect_sorted_rows(formatted_df) == [("0.13%",), ("1.01%",), ("100.00%",)]


def test_dataset_profile_and_individual_metrics(small):
    df = drop_index_column(small)
    assert collect_sorted_rows(dataset_profile(df)) == [
        (8, 5, "0 1", 2, 5, 25.0, 62.5, True)
    ]
    assert collect_sorted_rows(dataset_shape(df)) == [(8, 5)]
    assert collect_sorted_rows(distinct_labels(df)) == [(0,), (1,)]
    assert collect_sorted_rows(class_balance(df)) == [(2, 5, 25.0, 62.5)]
    assert collect_sorted_rows(has_nulls(filter_month(df, "01-2025"))) == [(False,)]


def test_dataset_profile_handles_empty_input(small):
    assert collect_sorted_rows(dataset_profile(small.limit(0))) == [
        (0, 6, "", 0, 0, None, None, False)
    ]


@pytest.mark.parametrize(("fee", "expected"), [(math.nan, True), (math.inf, False)])
def test_nan_counts_as_null_but_empty_string_does_not(spark, fee, expected):
    df = create_dataframe(spark, "fee double, memo string", [(fee, "")]).toDF(
        "fee (p.a.)", "memo"
    )
    assert collect_sorted_rows(has_nulls(df)) == [(expected,)]


def test_error_names_missing_label_column(small):
    with pytest.raises(MissingColumnsError, match="tx_fraud"):
        class_distribution(small.drop("tx_fraud"))
