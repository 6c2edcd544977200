"""Tests for ties and boundary conditions on small inputs with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from cardsieve.operators import (
    evaluation,
    risk,
    skew,
    terminals,
    timeliness,
    trends,
    versions,
)
from cardsieve.operators.requests import paginate_requests
from cardsieve.schema import TABLE_SCHEMAS
from cardsieve.sources.tables import create_small_df
from tests.comparing import collect_sorted_rows, create_dataframe

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
DAY = timedelta(days=1)
SCORED_SCHEMA = (
    f"{TABLE_SCHEMAS['card_transactions']}, "
    "log_odds double, fraud_probability double, prediction int"
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds transactions from a subset of columns, numbering rows from 1."""

    def build_transactions(column_names, *values):
        defaults = {
            "dataset_id": 1,
            "tx_datetime": JANUARY,
            "terminal_id": 1,
            "tx_amount": 10.0,
        }
        records = [
            {"row_id": row_id, **defaults, **dict(zip(column_names.split(), row))}
            for row_id, row in enumerate(values, start=1)
        ]
        return create_small_df(spark, records, SCORED_SCHEMA)

    return build_transactions


def test_probability_equal_to_threshold_does_not_alert(rows):
    scored_df = rows(
        "fraud_probability tx_fraud", (0.29, 1), (0.3, 0), (1.0, 1), (0.0, 0), (0.9, 2)
    )
    assert collect_sorted_rows(
        evaluation.threshold_sweep(scored_df).filter("threshold_pct IN (28, 29, 30)")
    ) == [
        (28, 3, 2, 20.0, 2 / 3, 1.0, 0.75),
        (29, 2, 1, 10.0, 0.5, 0.5, 0.5),
        (30, 1, 1, 10.0, 1.0, 0.5, 0.75),
    ]


def test_gains_break_ties_by_row_id(rows):
    scored_df = rows(
        "log_odds tx_fraud", (2.0, 1), (1.0, 0), (1.0, 1), (-1.0, 1), (9.0, None)
    )
    gains = collect_sorted_rows(evaluation.score_gains(scored_df, n_bands=2))
    assert gains == [(1, 2, 1, 1.0, 100 / 3), (2, 2, 2, -1.0, 100.0)]


def test_score_drift_for_two_months_in_opposite_bins(rows):
    scored_df = rows("tx_datetime log_odds", *[(JANUARY, 0.0), (FEBRUARY, 1.0)] * 2)
    # Each month has smoothed bin proportions of 3/4 and 1/4, versus 1/2 and 1/2 overall.
    expected_psi = pytest.approx(math.log(3) / 4)
    drift = collect_sorted_rows(evaluation.score_drift(scored_df, n_bins=2))
    assert drift == [("01-2025", 2, expected_psi), ("02-2025", 2, expected_psi)]


def test_probability_of_one_falls_in_top_calibration_band(rows):
    scored_df = rows(
        "fraud_probability tx_fraud", (0.0, 0), (0.5, 1), (1.0, 0), (0.5, -1)
    )
    bands = collect_sorted_rows(evaluation.score_calibration(scored_df, n_bands=2))
    assert bands == [(0, 1, 0, 0.0, 0.0, 0.0), (1, 2, 1, 0.75, 0.5, 0.625)]


def test_precision_is_null_for_month_without_alerts(rows):
    january_end = FEBRUARY - timedelta(microseconds=1)
    january_rows = [
        (january_end, 1, 1),
        (JANUARY, 1, 0),
        (JANUARY, 1, 0),
        (JANUARY, 0, 1),
    ]
    scored_df = rows(
        "tx_datetime prediction tx_fraud",
        *january_rows,
        (FEBRUARY, 0, 0),
        (FEBRUARY, 1, 2),
    )
    assert collect_sorted_rows(evaluation.monthly_confusion(scored_df)) == [
        ("01-2025", 1, 2, 1, 0, 1 / 3, 0.5),
        ("02-2025", 0, 0, 0, 1, None, None),
    ]


def test_review_queue_deduplicates_customers_and_breaks_ties_by_id(rows):
    values = [(9, 3.0, 1), (9, 3.0, 0), (8, 3.0, 0), (7, 1.0, 1), (None, 5.0, 1)]
    scored_df = rows(
        "customer_id log_odds tx_fraud fraud_probability", *[(*v, 0.5) for v in values]
    )
    queue_df = risk.daily_review_queue(scored_df, per_day=2)
    assert collect_sorted_rows(queue_df, "queue_no", "customer_id", "row_id") == [
        (1, 8, 3),
        (2, 9, 1),
    ]
    precision = collect_sorted_rows(risk.review_queue_precision(scored_df, per_day=2))
    assert precision == [(date(2025, 1, 1), 2, 2, 1, 0.5, 0.5)]


def test_fraud_expires_from_terminal_window_after_28_days(rows):
    values = [(0, 5, 1), (1, 5, 1), (1, 6, 1), (28, 7, 0), (29, 7, 0)]
    transactions_df = rows(
        "tx_datetime customer_id tx_fraud",
        *[(JANUARY + d * DAY, *v) for d, *v in values],
    )
    windows = collect_sorted_rows(trends.terminal_fraud_windows(transactions_df))
    assert [window[2:5] for window in windows] == [
        (1, 1, 1),
        (3, 3, 2),
        (3, 2, 2),
        (2, 0, 0),
    ]


def test_label_is_available_only_after_seven_full_days(rows):
    end_of_day = JANUARY + DAY - timedelta(seconds=1)
    later_rows = [(JANUARY + days * DAY, None) for days in (7, 8, 35, 36)]
    transactions_df = rows("tx_datetime tx_fraud", (end_of_day, 1), *later_rows)
    fraud_counts = collect_sorted_rows(
        terminals.with_known_terminal_fraud(transactions_df),
        "row_id",
        "terminal_frauds",
    )
    assert [n_frauds for _, n_frauds in fraud_counts] == [0, 0, 1, 1, 0]


def test_points_of_compromise_flags_skimming_but_not_high_volume_terminal(rows):
    skimming_id = 1
    high_volume_id = 2
    direct_fraud_id = 3
    cash_out_id = 4
    customers = {
        skimming_id: range(12),
        high_volume_id: range(100, 400),
        direct_fraud_id: range(500, 512),
    }
    victims = {
        cash_out_id: [*range(9), *range(100, 120)],
        direct_fraud_id: range(500, 512),
    }
    visits = [
        (JANUARY, terminal_id, customer_id, 0)
        for terminal_id in customers
        for customer_id in customers[terminal_id]
    ]
    frauds = [
        (FEBRUARY, terminal_id, customer_id, 1)
        for terminal_id in victims
        for customer_id in victims[terminal_id]
    ]
    transactions_df = rows(
        "tx_datetime terminal_id customer_id tx_fraud", *visits, *frauds
    )
    (actual,) = terminals.points_of_compromise(transactions_df).collect()
    assert actual[:5] == (
        skimming_id,
        date(2025, 1, 1),
        12,
        9,
        pytest.approx(12 * 29 / 324),
    )


def test_refund_is_unmatched_without_earlier_purchase_at_same_terminal(rows):
    values = [
        (JANUARY, 1, -5.0),
        (FEBRUARY, 1, 5.0),
        (FEBRUARY, 1, -5.0),
        (FEBRUARY, 2, -5.0),
    ]
    transactions_df = rows(
        "tx_datetime terminal_id tx_amount customer_id", *[(*v, 7) for v in values]
    )
    assert collect_sorted_rows(
        terminals.unbacked_refunds(transactions_df), "row_id"
    ) == [(1,), (4,)]


def test_reupload_is_compared_with_most_recent_prior_version(rows):
    original_rows = [
        (1, 10, 1.0, 1),
        (1, 10, math.nan, None),
        (1, 11, 2.0, 0),
        (1, None, 2.0, 0),
    ]
    reuploaded_rows = [
        (2, 10, math.nan, None),
        (5, 10, 3.0, 0),
        (5, 11, 2.0, 1),
        (5, None, 2.0, 0),
    ]
    transactions_df = rows(
        "dataset_id transaction_id tx_amount tx_fraud", *original_rows, *reuploaded_rows
    )
    assert collect_sorted_rows(versions.reupload_changes(transactions_df)) == [
        (2, 1, 1, 0, 0, 0, 1),
        (5, 1, 1, 1, 0, 0, 0),
        (5, 2, 1, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "min_hot_rows", [1, 4, 1000], ids=["all_hot", "some_hot", "none_hot"]
)
def test_reuploads_with_duplicates_and_null_ids(
    rows, set_conf, monkeypatch, min_hot_rows
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    duplicates = [
        (9, 1, 10, 0.0),
        (8, 1, 10, 5.0),
        (1, 2, 10, -0.0),
        (None, 2, 10, 7.0),
    ] * 2
    null_row_id_pair = [(None, 1, 11, 1.0), (2, 3, 11, 1.0)]
    null_dataset_id_pair = [(3, None, 12, 1.0), (4, 4, 12, 1.0)]
    transactions_df = rows(
        "row_id dataset_id transaction_id tx_amount",
        *duplicates,
        *null_row_id_pair,
        *null_dataset_id_pair,
    )
    expected = [(2, 1, 1, 0, 0, 0, 1), (3, 1, 1, 0, 1, 1, 0)]
    assert collect_sorted_rows(versions.reupload_changes(transactions_df)) == expected
    assert (
        collect_sorted_rows(versions.reupload_changes(transactions_df.limit(0))) == []
    )


def test_pagination_numbers_matching_rows_per_request(spark, rows):
    values = [(7, JANUARY), (0, JANUARY), (7, FEBRUARY), (7, None), (7, JANUARY)]
    transactions_df = rows("customer_id tx_datetime", *values)
    request_params = [
        (1, " 7", "", 1, 2),
        (1, "7", "01-2025", 1, 50),
        (1, "0", None, None, None),
    ]
    request_params += [
        (1, "", "", 5, 1),
        (1, "7.0", "", 0, 1),
        (2, "", "", 0, 1),
        (1, "", "", 0, 0),
    ]
    requests = [
        (request_id, *params) for request_id, params in enumerate(request_params)
    ]
    requests = create_dataframe(spark, TABLE_SCHEMAS["browse_requests"], requests)
    pages_df = paginate_requests(
        requests, create_dataframe(spark, "dataset_id bigint", [(1,)]), transactions_df
    )
    expected = [(0, 2, 3), (0, 3, 4), (1, 2, 5), (2, 1, 2)]
    assert collect_sorted_rows(pages_df, "request_id", "row_no", "row_id") == expected


def test_verdict_delay_uses_first_non_null_verdict(spark, rows):
    verdicts = [
        (1, 10, JANUARY + DAY, None),
        (2, 10, JANUARY + 3 * DAY, 1),
        (3, 10, FEBRUARY, 0),
    ]
    reports_df = create_dataframe(
        spark, TABLE_SCHEMAS["label_reports"], [*verdicts, (4, 11, FEBRUARY, 1)] * 2
    )
    delays_df = timeliness.verdict_delays(
        rows("transaction_id", (10,), (10,), (11,), (12,)), reports_df
    )
    assert collect_sorted_rows(delays_df) == [(1, 3, 1, 50.0), (1, 31, 1, 100.0)]


def test_message_is_late_only_when_delay_exceeds_one_hour(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    event_times = [
        FEBRUARY - hour,
        FEBRUARY - hour - microsecond,
        FEBRUARY + microsecond,
        None,
    ]
    messages = [
        (message_id, FEBRUARY, 1, event_time, 7, 1, 5.0)
        for message_id, event_time in enumerate(event_times)
    ]
    feed_df = create_dataframe(
        spark, TABLE_SCHEMAS["transaction_feed"], [*messages, messages[1]]
    )
    assert collect_sorted_rows(timeliness.feed_health(feed_df)) == [
        (date(2025, 2, 1), 4, 1, 1, 1, 1)
    ]
