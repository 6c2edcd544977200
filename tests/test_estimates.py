"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from __future__ import annotations

import pytest

from cardsieve.operators.estimates import approx_active_customers
from cardsieve.plans import estimates
from cardsieve.plans.inputs import SQL_ALL_SCORES, sql_with_features
from tests.comparing import run_duckdb_query, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""SELECT dataset_id, month, count(*),
                   count(DISTINCT customer_id), count(DISTINCT terminal_id)
            FROM (SELECT *, unnest([month_key, 'all']) AS month FROM {sql_with_features()})
            WHERE month IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.03, abs=min(n, 1)) for n in row[3:]))
        for row in zip(*exact_counts.to_pydict().values())
    ]
    assert (
        collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
        == expected
    )


def test_distinct_counts_with_high_cardinality_and_all_null_columns(spark):
    df = spark.range(500_000).selectExpr(
        "1 AS dataset_id",
        "CAST(NULL AS timestamp_ntz) AS tx_datetime",
        "id AS customer_id",
        "CAST(NULL AS bigint) AS terminal_id",
    )
    expected = (1, "all", 500_000, pytest.approx(500_000, rel=0.03), 0)
    assert collect_sorted_rows(approx_active_customers(df)) == [expected]


def test_amount_quantiles(spark, data_dir):
    quantiles = estimates.approx_amount_quantiles(spark, data_dir)
    actual = {row[:3]: row[3:] for row in collect_sorted_rows(quantiles)}
    reference_pdf = run_duckdb_query(
        data_dir, f"FROM {sql_with_features()} WHERE complete"
    ).to_pandas()
    for (month, label), amounts in reference_pdf.groupby(
        ["month_key", "tx_fraud"]
    ).tx_amount:
        for percentile in (25, 50, 75, 95, 99):
            n_rows, amount = actual.pop((month, label, percentile))
            assert n_rows == len(amounts) and (amounts == amount).any()
            assert (amounts < amount).sum() <= (percentile / 100 + 0.001) * n_rows + 1
            assert (amounts <= amount).sum() >= (percentile / 100 - 0.001) * n_rows - 1
    assert not actual


def test_alert_cutoffs(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_alert_cutoffs(spark, data_dir))
    }
    reference_pdf = run_duckdb_query(
        data_dir, f"SELECT model_name, z FROM {SQL_ALL_SCORES}"
    ).to_pandas()
    for model_name, scores in reference_pdf.groupby("model_name").z:
        for alerts_per_thousand in (1, 5, 10, 50):
            n_scored, cutoff = actual.pop((model_name, alerts_per_thousand))
            alert_budget = n_scored * alerts_per_thousand / 1000
            assert n_scored == len(scores)
            assert (scores > cutoff + 1e-9).sum() <= 1.1 * alert_budget + 1
            assert (scores >= cutoff - 1e-9).sum() >= 0.9 * alert_budget - 1
    assert not actual
