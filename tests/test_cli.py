"""End-to-end CLI tests, from CSV ingestion to dataset deletion."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from cardsieve.cli import main
from tests.comparing import collect_sorted_rows
from tests.made_up import write_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def result_of(run, spark, tmp_path):
    """Provide a function that runs a command and returns its full output as a DataFrame."""
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_command(*args):
        output_path = next(output_paths)
        run("--output", output_path, *args)
        return spark.read.parquet(output_path)

    return run_command


def test_dataset_lifecycle(run, spark, small_csv, tmp_path):
    store = tmp_path / "store"
    models = tmp_path / "models"
    assert "dataset 1" in run(
        "ingest", store, small_csv, "small", "--description", "Eight rows."
    )
    assert "Eight rows." in run("datasets", store)
    assert "62.5" in run("profile", store)
    page = run(
        "browse", store, 1, "--customer", "1", "--month", "01-2025", "--start", 2
    )
    assert "2025-01-31" in page and "2025-01-05" not in page
    assert re.search(
        r"\| +4\| +25.0\|", run("browse", store, 1, "--customer", 1, "--start", 50)
    )
    assert re.search(r"\| +8\|", run("browse-csv", small_csv, "--start", 50))
    assert "TX_AMOUNT" in run("describe", store)

    assert "amount" in run("train", store, models, "--penalty", 0.1)
    assert "prediction" in run("score", store, 1, models, tmp_path / "predictions")
    assert "prediction" in run("score-csv", small_csv, models)
    run("--output", tmp_path / "risk", "risk", store, 1, models)
    assert spark.read.parquet(str(tmp_path / "risk")).count() == 3
    assert list(
        Path(run("export", store, "01-2025", tmp_path / "export").strip()).glob("*.csv")
    )

    assert "deleted" in run("delete", store, 1)
    assert "no dataset 1" in run("browse", store, 1, status=1)


def test_files_can_be_validated_before_ingestion(result_of, csv_file, tmp_path):
    # Synthetic data: the second record is intentionally malformed.
    path = csv_file(
        "TX_DATETIME,TX_AMOUNT\n2025-01-04 03:00:00,9\n2025-01-04 03:00:00,nine\n"
    )
    validation_df = result_of("validate", path)
    assert collect_sorted_rows(
        validation_df, "file_name", "can_browse", "can_score"
    ) == [("upload.csv", False, True)]
    assert collect_sorted_rows(result_of("columns", path), "data_type") == [
        ("string",),
        ("timestamp",),
    ]
    assert collect_sorted_rows(
        result_of("profile-csv", path), "n_rows", "n_columns"
    ) == [(2, 2)]
    quarantined_df = result_of("quarantine", path, tmp_path / "lines")
    assert collect_sorted_rows(quarantined_df, "reason", "bad_column") == [
        ("bad_value", "TX_AMOUNT")
    ]


def test_dataset_ids_are_stable_for_unchanged_inbox_files(
    result_of, csv_file, models_path, tmp_path
):
    def write_csv_and_report(file_name, customer):
        csv_file(
            f"TX_DATETIME,CUSTOMER_ID,TX_AMOUNT\n2025-01-04 03:00:00,{customer},9\n",
            file_name,
        )
        risk_df = result_of(
            "report", tmp_path / "*.csv", models_path, tmp_path / "flow"
        )
        return collect_sorted_rows(risk_df, "dataset_id", "customer_id", "n_scored")

    assert write_csv_and_report("b.csv", customer=20) == [(1, 20, 1)]
    assert write_csv_and_report("a.csv", customer=10) == [(1, 20, 1), (2, 10, 1)]
    assert write_csv_and_report("b.csv", customer=300) == [(2, 10, 1), (3, 300, 1)]


def test_corrections_to_stored_datasets(
    run, result_of, small_csv, models_path, tmp_path
):
    store = tmp_path / "store"
    reports = tmp_path / "reports.parquet"
    for name in ("first", "again"):
        run("ingest", store, small_csv, name)
    latest_df = result_of("merge", store, tmp_path / "merged")
    assert collect_sorted_rows(latest_df, "dataset_id", "n_versions") == [(2, 2)] * 8
    risk_df = result_of("refresh-risk", store, models_path, tmp_path / "risk")
    assert collect_sorted_rows(risk_df, "customer_id", "n_scored") == [
        (0, 1),
        (1, 4),
        (2, 2),
    ]
    write_table(reports, "label_reports", [(1, 100, datetime(2025, 2, 1), 1)])
    relabelled_df = result_of("label", store, reports, tmp_path / "labelled")
    assert (
        collect_sorted_rows(relabelled_df, "transaction_id", "old_label", "tx_fraud")
        == [(100, 0, 1)] * 2
    )
    assert set(
        collect_sorted_rows(result_of("accuracy", store, models_path), "n_rows")
    ) == {(7,)}


def test_stream_resumes_from_state_in_output_dir(run, result_of, tmp_path):
    def process_report(report_id, label):
        report = (report_id, 100, datetime(2025, 2, report_id), label)
        report_path = tmp_path / "label_reports.parquet" / f"{report_id}.parquet"
        write_table(report_path, "label_reports", [report])
        labels_df = result_of(
            "stream", "stream_current_labels", tmp_path, tmp_path / "job"
        )
        report_path.unlink()
        return collect_sorted_rows(labels_df, "tx_fraud", "n_reports")

    assert process_report(1, label=0) == [(0, 1)]
    assert "write=" in run("compact", tmp_path / "job" / "reports")
    assert process_report(2, label=1) == [(1, 2)]


def test_runs_predefined_query(run, odd_dir):
    assert "1500" in run("query", "overall_shape", odd_dir)


def test_invalid_input_prints_error_message(run, small_csv, tmp_path):
    assert "bad_name" in run("ingest", tmp_path / "store", small_csv, "", status=1)
    assert "no model" in run("score-csv", small_csv, tmp_path / "models", status=1)
    assert "does not exist" in run("browse-csv", tmp_path / "absent.csv", status=1)
