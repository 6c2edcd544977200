"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.models.registry import load_model
from cardsieve.plans import streams
from cardsieve.plans.catalog import get_reference_sql
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.tables import stream_table
from cardsieve.sources.uploads import read_upload_tables
from cardsieve.streaming import feed, labels, loading
from cardsieve.streaming.batches import DeduplicatedTable
from tests.comparing import assert_matches_sql, collect_sorted_rows, create_dataframe
from tests.made_up import generate_edge_case_tables, write_table
from tests.plain_fit import (
    ReferenceLogisticRegression,
    load_valid_transactions,
    get_term_values,
)
from tests.stopping import run_with_simulated_crashes, stopping_after

N_FILES = 3


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    """Stream the edge-case tables, one shuffled file per batch, with duplicates across files."""
    source_dir = tmp_path_factory.mktemp("arrivals")
    for name, rows in generate_edge_case_tables().items():
        for part in range(N_FILES):
            write_table(
                source_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                rows[part::N_FILES],
            )
    return lambda name: stream_table(
        spark, str(source_dir), name, max_bytes_per_batch=1
    )


@pytest.fixture(scope="module")
def model(spark, models_path):
    return load_model(spark, models_path)


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def finished(arriving, model, tmp_path_factory):
    """Run the jobs concurrently, simulating a crash after every commit.

    Yields a function that waits for a job and returns its output directory.
    """
    messages_df = arriving("transaction_feed")
    reports_df = arriving("label_reports")
    job_inputs = {
        labels.start_label_match: [messages_df, reports_df, model],
        feed.start_customer_bursts: [messages_df, model],
        feed.start_hourly_alerts: [messages_df, model],
        feed.start_customer_risk: [messages_df, model],
        feed.start_scoring: [messages_df, model],
        labels.start_current_labels: [reports_df],
        loading.start_class_distribution: [arriving("card_transactions")],
    }

    def run_job(start, output_dir):
        job = partial(start, *job_inputs[start], output_dir)
        _, n_crashes = run_with_simulated_crashes(
            lambda: job().awaitTermination(), output_dir
        )
        assert n_crashes >= N_FILES - 1
        return output_dir

    with ThreadPoolExecutor(len(job_inputs)) as pool:
        futures = {
            job: pool.submit(run_job, job, str(tmp_path_factory.mktemp("out")))
            for job in job_inputs
        }
        yield lambda start: futures[start].result()


@pytest.mark.parametrize(
    ("start", "read", "query"),
    [
        (feed.start_scoring, feed.read_predictions, streams.stream_score_feed),
        (
            feed.start_customer_risk,
            feed.read_customer_risk,
            streams.stream_customer_risk,
        ),
        (
            feed.start_hourly_alerts,
            feed.read_hourly_alerts,
            streams.stream_hourly_alerts,
        ),
        (
            feed.start_customer_bursts,
            feed.read_customer_bursts,
            streams.stream_customer_bursts,
        ),
        (
            labels.start_current_labels,
            labels.read_current_labels,
            streams.stream_current_labels,
        ),
        (
            labels.start_label_match,
            labels.read_label_matches,
            streams.stream_label_match,
        ),
        (
            loading.start_class_distribution,
            loading.read_class_distribution,
            streams.stream_class_distribution,
        ),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, finished, odd_dir, start, read, query
):
    assert_matches_sql(read(spark, finished(start)), odd_dir, get_reference_sql(query))


def test_late_messages_are_recorded_exactly_once(spark, finished):
    output_dir = finished(feed.start_hourly_alerts)
    late_ids = collect_sorted_rows(
        feed.read_late_messages(spark, output_dir), "message_id"
    )
    hourly_alerts = feed.read_hourly_alerts(spark, output_dir).collect()
    assert (
        len(late_ids) == len(set(late_ids)) == sum(row.n_late for row in hourly_alerts)
    )


def test_late_message_merges_two_bursts_across_midnight(
    spark, model, destination, tmp_path
):
    midnight = datetime(2025, 4, 2)

    def process_messages(*minute_offsets):
        rows = [
            (m, midnight, m, midnight + timedelta(minutes=m), 7, 1, 1.0)
            for m in minute_offsets
        ]
        file_path = (
            tmp_path / "transaction_feed.parquet" / f"from_{minute_offsets[0]}.parquet"
        )
        write_table(file_path, "transaction_feed", rows)
        messages_df = stream_table(spark, str(tmp_path), "transaction_feed")
        feed.start_customer_bursts(messages_df, model, destination).awaitTermination()
        bursts_df = feed.read_customer_bursts(spark, destination)
        return [burst.n_messages for burst in bursts_df.collect()]

    assert process_messages(-13, -12, -11, 9, 10, 11) == [3, 3]
    assert process_messages(-1) == [7]
    assert process_messages(21, 32) == [8]


def test_online_model_converges_to_batch_optimum(spark, arriving, odd_dir, destination):
    def run_job():
        loading.start_online_model(
            arriving("card_transactions"), destination
        ).awaitTermination()

    with pytest.raises(StreamingQueryException), stopping_after(3, destination):
        run_job()
    run_job()
    transactions_pdf = load_valid_transactions(odd_dir)
    terms_df = loading.read_online_weights(spark, destination)
    expected = ReferenceLogisticRegression(transactions_pdf)
    assert get_term_values(terms_df) == pytest.approx(
        expected.weights * expected.scales, rel=1e-5
    )
    assert set(get_term_values(terms_df, "n_rows")) == {len(transactions_pdf)}
    assert (
        load_model(spark, f"{destination}/model").intercept
        == get_term_values(terms_df)[0]
    )


def test_online_model_returns_no_rows_for_empty_input(spark, empty_dir):
    assert streams.stream_online_model(spark, empty_dir).collect() == []


def test_ingest_is_idempotent_on_batch_replay(spark, arriving, odd_dir, tmp_path):
    uploads = replace(
        read_upload_tables(spark, odd_dir), lines=arriving("upload_lines")
    )
    loading.start_ingest(uploads, str(tmp_path)).awaitTermination()
    for last_commit in list(
        (tmp_path / "checkpoint" / "commits").glob(f"*{N_FILES - 1}*")
    ):
        last_commit.unlink()
    loading.start_ingest(uploads, str(tmp_path)).awaitTermination()
    ingested_df = loading.read_ingested(spark, str(tmp_path))
    actual_df = ingested_df.select(
        "line_id", "upload_id", *TRANSACTION_COLUMNS, "tx_month"
    )
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_INGEST_UPLOADS_SQL)


@pytest.mark.parametrize("max_ids", [0, 100], ids=["large_batches", "small_batches"])
def test_deduplicated_table_reads_only_candidate_duplicates(
    spark, destination, monkeypatch, max_ids
):
    monkeypatch.setattr("cardsieve.operators.membership.MAX_BROADCAST_IDS", max_ids)

    def create_batch(*ids):
        return create_dataframe(spark, "id bigint", [(value,) for value in ids])

    dedup_table = DeduplicatedTable(spark, destination, "id")
    dedup_table.admit(create_batch(1, 2, 3, 50_000_000), 0)
    assert collect_sorted_rows(
        dedup_table.near(create_batch(2, 3), before_batch=1)
    ) == [(2,), (3,)]
    for _ in range(2):
        assert collect_sorted_rows(dedup_table.admit(create_batch(3, 4, 4), 1)) == [
            (4,)
        ]
        dedup_table.table.compact()
    with pytest.raises(RuntimeError, match="checkpoint"):
        dedup_table.admit(create_batch(5), 0)


def test_deduplicated_table_compacts_small_files_incrementally(
    spark, destination, monkeypatch
):
    monkeypatch.setattr("cardsieve.sources.versioned.FOLDERS_PER_MERGE", 2)
    dedup_table = DeduplicatedTable(spark, destination, "id")
    for batch_id in range(4):
        assert collect_sorted_rows(
            dedup_table.admit(spark.range(batch_id + 1), batch_id)
        ) == [(batch_id,)]
        assert len(dedup_table.table.folders()) == 1 + batch_id.bit_count()
    assert collect_sorted_rows(dedup_table.read()) == [(0,), (1,), (2,), (3,)]
