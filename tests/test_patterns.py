"""Test fraud groups against a brute-force reference, and anomaly scores on injected outliers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from cardsieve.operators.anomalies import anomaly_scores
from cardsieve.operators.graphs import connected_components
from cardsieve.plans import patterns
from cardsieve.plans.inputs import transactions
from tests.comparing import run_duckdb_query, collect_sorted_rows, create_dataframe


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_linked_fraud_groups_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    frauds = run_duckdb_query(
        data_dir,
        """SELECT customer_id, terminal_id || strftime(tx_datetime, ' %Y-%m') AS site
           FROM card_transactions
           WHERE tx_fraud = 1 AND customer_id IS NOT NULL AND site IS NOT NULL""",
    ).to_pylist()
    customers_by_terminal_month = defaultdict(set)
    for fraud in frauds:
        customers_by_terminal_month[fraud["site"]].add(fraud["customer_id"])
    groups = []
    for customers in customers_by_terminal_month.values():
        merged_group = customers.union(
            *(group for group in groups if group & customers)
        )
        groups = [group for group in groups if not group & customers] + [merged_group]
    fraud_counts = Counter(fraud["customer_id"] for fraud in frauds)
    expected = [
        (
            customer,
            min(group),
            len(group),
            sum(fraud_counts[member] for member in group),
        )
        for group in groups
        for customer in group
    ]
    assert collect_sorted_rows(patterns.linked_fraud_groups(spark, data_dir)) == sorted(
        expected
    )


def test_long_chain_and_large_star_form_two_components(spark):
    chain = spark.range(300).selectExpr("id AS node", "id + 1 AS neighbour")
    star = spark.range(1000, 21_000).selectExpr("id AS node", "5000L AS neighbour")
    components = connected_components(chain.union(star))
    assert collect_sorted_rows(components.groupBy("component").count(), "count") == [
        (301,),
        (20_000,),
    ]


def test_anomaly_scores_use_per_customer_baselines(spark):
    rng = random.Random(0)
    baselines = {1: (20, 13), 2: (2000, 2)}
    rows = [
        (customer, datetime(2025, 1, 1, hour), amount * rng.uniform(0.8, 1.2))
        for customer, (amount, hour) in baselines.items()
        for _ in range(200)
    ]
    lunchtime = datetime(2025, 1, 1, 13)
    amount_outlier = (1, lunchtime, 2000.0)
    time_outlier = (2, lunchtime, 2000.0)
    rows.append((None, lunchtime, 200.0))
    invalid_rows = [(1, None, 1.0), (1, lunchtime, math.nan)]
    numbered_rows = [
        (i, *row)
        for i, row in enumerate([amount_outlier, time_outlier, *rows, *invalid_rows])
    ]
    schema = (
        "row_id bigint, customer_id bigint, tx_datetime timestamp_ntz, tx_amount double"
    )
    ranked_rows = collect_sorted_rows(
        anomaly_scores(create_dataframe(spark, schema, numbered_rows)),
        "anomaly_rank",
        "row_id",
    )
    assert ranked_rows[:2] == [(1, 0), (2, 1)]
    assert [rank for rank, _ in ranked_rows] == list(range(1, 404))


def test_top_unsupervised_anomalies_have_elevated_fraud_rate(spark, sample_dir):
    df = transactions(spark, sample_dir)
    ranked_df = anomaly_scores(df.drop("tx_fraud")).join(
        df.select("row_id", "tx_fraud"), "row_id"
    )
    is_fraud = [
        label == 1
        for _, label in collect_sorted_rows(ranked_df, "anomaly_rank", "tx_fraud")
    ]
    top_percentile = is_fraud[: len(is_fraud) // 100]
    assert sum(top_percentile) / len(top_percentile) > 5 * sum(is_fraud) / len(is_fraud)


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_anomaly_scores_are_finite(spark, request, data):
    scores = patterns.unlabelled_anomaly_scores(spark, request.getfixturevalue(data))
    assert all(
        math.isfinite(score)
        for (score,) in collect_sorted_rows(scores, "anomaly_score")
    )
