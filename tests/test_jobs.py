"""Jobs that write tables are idempotent across crashes and reruns."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardsieve.jobs import merge
from cardsieve.jobs.arrivals import get_pending_batches
from cardsieve.jobs.export import export_month_csv
from cardsieve.jobs.ingest import ingest_dataset
from cardsieve.jobs.merge import copy_for_labelling, merge_late_labels, merge_reuploads
from cardsieve.jobs.predictions import write_predictions
from cardsieve.jobs.risk_report import refresh_customer_risk, upload_to_risk_report
from cardsieve.models.registry import load_model
from cardsieve.models.scoring import score
from cardsieve.operators.risk import customer_risk
from cardsieve.plans.scoring import REFRESH_CUSTOMER_RISK_SQL, SCORE_DATASETS_SQL
from cardsieve.plans.upkeep import (
    EXPORT_MONTH_CSV_SQL,
    MERGE_LATE_LABELS_SQL,
    MERGE_REUPLOADS_SQL,
)
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.tables import read_table
from cardsieve.sources.uploads import Submission
from cardsieve.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    with_read_counter,
    collect_sorted_rows,
    create_dataframe,
)
from tests.made_up import EDGE_CASE_AMOUNTS, EDGE_CASE_MEMOS
from tests.stopping import Stopped, run_with_simulated_crashes, stopping_after


def test_rerun_overwrites_predictions(odd_transactions, odd_dir, models_path, tmp_path):
    write_predictions(odd_transactions, models_path, str(tmp_path), "candidate")
    predictions = write_predictions(odd_transactions, models_path, str(tmp_path))
    assert_matches_sql(predictions, odd_dir, SCORE_DATASETS_SQL)
    parquet_df = predictions.sparkSession.read.parquet(
        str(tmp_path), recursiveFileLookup=True
    )
    assert_matches_sql(parquet_df, odd_dir, SCORE_DATASETS_SQL)


def test_directory_with_unrelated_files_is_not_overwritten(
    odd_transactions, models_path, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone's own")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_predictions(odd_transactions, models_path, str(tmp_path))


def test_rerun_overwrites_export(spark, odd_transactions, odd_dir, tmp_path):
    for month in ("12-2024", "01-2025"):
        export = export_month_csv(odd_transactions, month, str(tmp_path / "export"))
    assert_matches_sql(export, odd_dir, EXPORT_MONTH_CSV_SQL)
    ingest_dataset(
        spark, str(tmp_path / "export"), str(tmp_path / "store"), "x", multiline=True
    )
    assert (
        DatasetStore(spark, str(tmp_path / "store")).transactions().count()
        == export.count()
    )


@pytest.mark.parametrize("month", [None, "", "1-2025"])
def test_export_rejects_invalid_month(odd_transactions, tmp_path, month):
    with pytest.raises(ValueError, match="MM-yyyy"):
        export_month_csv(odd_transactions, month, str(tmp_path))


def test_export_round_trips_through_read_and_ingest(spark, tmp_path):
    amounts = [*EDGE_CASE_AMOUNTS, 0.1 + 0.2, 5e-324, 1.7e308]
    memos = [*EDGE_CASE_MEMOS, "\r", "\n", "a\0b", '\\"', "\N{BYTE ORDER MARK}"]
    df = create_dataframe(
        spark,
        "transaction_id bigint, tx_datetime timestamp_ntz, tx_amount double, memo string",
        [
            (i, datetime(2025, 3, 9, 2, 30), amounts[i % len(amounts)], memo)
            for i, memo in enumerate(memos)
        ],
    )
    expected = df.withColumn("memo", F.nullif("memo", F.lit(""))).toArrow()
    export = export_month_csv(df, "03-2025", str(tmp_path / "export"))
    assert_same_table(export.toArrow(), expected)

    export_dir = str(tmp_path / "export")
    ingest_dataset(spark, export_dir, str(tmp_path / "store"), "again", multiline=True)
    stored_df = DatasetStore(spark, str(tmp_path / "store")).transactions()
    assert_same_table(stored_df.select(df.columns).toArrow(), expected)


def test_merge_reuploads_is_idempotent_after_crash(
    spark, odd_transactions, odd_dir, tmp_path
):
    def run_job():
        return merge_reuploads(odd_transactions, str(tmp_path), datasets_per_step=4)

    with pytest.raises(Stopped), stopping_after(3, tmp_path):
        run_job()
    run_job()
    with stopping_after(0, tmp_path):
        latest_df = run_job()
    actual = latest_df.select(
        *TRANSACTION_COLUMNS, "tx_month", "dataset_id", "row_id", "n_versions"
    )
    assert_matches_sql(actual, odd_dir, MERGE_REUPLOADS_SQL)
    quarantined_df = VersionedTable(spark, str(tmp_path / "set_aside")).read()
    null_id_df = odd_transactions.filter("transaction_id IS NULL")
    assert collect_sorted_rows(quarantined_df, "row_id") == collect_sorted_rows(
        null_id_df, "row_id"
    )


def test_timestamp_update_moves_row_without_rewriting_other_partitions(spark, tmp_path):
    df = create_dataframe(
        spark,
        "row_id bigint, dataset_id bigint, transaction_id bigint, tx_datetime timestamp_ntz",
        [
            (1, 1, 10, datetime(2025, 1, 1)),
            (2, 1, 11, datetime(2025, 3, 1)),
            (3, 2, 10, None),
        ],
    )
    table_path = str(tmp_path / "latest")
    merge_reuploads(df.filter("dataset_id = 1"), str(tmp_path))
    march_partition = VersionedTable(spark, table_path).partition_folders()["03-2025"]
    latest_df = merge_reuploads(df.filter("dataset_id = 2"), str(tmp_path))
    expected = [(10, None, 2), (11, "03-2025", 1)]
    assert (
        collect_sorted_rows(latest_df, "transaction_id", "tx_month", "n_versions")
        == expected
    )
    assert (
        VersionedTable(spark, table_path).partition_folders()["03-2025"]
        == march_partition
    )


def test_merge_scans_input_twice_plus_once_per_batch(
    spark, odd_transactions, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", 0)
    df = odd_transactions.filter("dataset_id IN (1, 3, 5) AND month(tx_datetime) = 11")
    n_read = spark.sparkContext.accumulator(0)
    merge_reuploads(with_read_counter(df, n_read), str(tmp_path), datasets_per_step=1)
    assert n_read.value == (2 + 3) * df.count()


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_merge_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", max_broadcast_ids)
    march = datetime(2025, 3, 1)
    initial_rows = [(1, 1, 10, march), (2, 1, 11, None), (3, 1, None, None)]
    incremental_rows = [(4, 2, None, march), (5, 3, 12, None)] * 2
    df = create_dataframe(
        spark,
        "row_id bigint, dataset_id bigint, transaction_id bigint, tx_datetime timestamp_ntz",
        initial_rows + incremental_rows,
    )

    def get_table(name):
        return VersionedTable(spark, str(tmp_path / name))

    assert collect_sorted_rows(merge_reuploads(df.limit(0), str(tmp_path))) == []
    assert collect_sorted_rows(get_table("set_aside").read()) == []
    merge_reuploads(df.filter("dataset_id = 1"), str(tmp_path))
    march_partition = get_table("latest").partition_folders()["03-2025"]
    latest_df = merge_reuploads(df, str(tmp_path))
    expected = [(10, "03-2025", 1), (11, None, 1), (12, None, 2)]
    assert (
        collect_sorted_rows(latest_df, "transaction_id", "tx_month", "n_versions")
        == expected
    )
    assert collect_sorted_rows(get_table("set_aside").read(), "row_id") == [
        (3,),
        (4,),
        (4,),
    ]
    assert get_table("latest").notes["datasets"] == [1, 2, 3]
    assert get_table("latest").partition_folders()["03-2025"] == march_partition


def test_merge_late_labels_is_order_independent_and_idempotent(
    spark, odd_transactions, odd_dir, tmp_path
):
    reports = read_table(spark, odd_dir, "label_reports")
    table = copy_for_labelling(odd_transactions, str(tmp_path))
    is_recent = F.col("reported_at") > F.lit("2025-03-20").cast("timestamp_ntz")
    merge_late_labels(table, reports.filter(is_recent))
    merge_late_labels(table, reports.filter(~is_recent))
    with stopping_after(0, tmp_path):
        updated_df = merge_late_labels(table, reports)
    label_columns = [
        "row_id",
        "transaction_id",
        "old_label",
        "tx_fraud",
        "report_id",
        "changed",
    ]
    assert_matches_sql(updated_df.select(label_columns), odd_dir, MERGE_LATE_LABELS_SQL)
    unlabelled_df = odd_transactions.drop("tx_fraud")
    assert_same_table(
        updated_df.select(unlabelled_df.columns).toArrow(), unlabelled_df.toArrow()
    )


def test_copy_for_labelling_appends_new_datasets_once(odd_transactions, tmp_path):
    copy_for_labelling(odd_transactions.filter("dataset_id < 9"), str(tmp_path))
    copy_for_labelling(odd_transactions, str(tmp_path))
    with stopping_after(0, tmp_path):
        table = copy_for_labelling(odd_transactions, str(tmp_path))
    assert collect_sorted_rows(table.read(), "row_id") == collect_sorted_rows(
        odd_transactions, "row_id"
    )


def test_backlog_is_one_batch_unless_batch_size_is_limited(spark, tmp_path):
    incoming_df = create_dataframe(
        spark, "dataset_id bigint", [(4,), (1,), (9,), (4,), (2,)]
    )
    table = VersionedTable(spark, str(tmp_path))
    assert get_pending_batches(table, incoming_df) == [[1], [2, 4, 9]]
    assert get_pending_batches(table, incoming_df, datasets_per_step=3) == [
        [1, 2, 4],
        [9],
    ]
    table.replace(incoming_df, datasets=[2])
    assert get_pending_batches(table, incoming_df) == [[1, 4, 9]]
    assert get_pending_batches(table, incoming_df.filter("dataset_id = 2")) == []


def test_risk_refresh_processes_each_dataset_once(
    spark, odd_transactions, odd_dir, models_path, tmp_path
):
    model = load_model(spark, models_path)
    refresh_customer_risk(
        odd_transactions.filter("dataset_id = 5"), model, str(tmp_path)
    )
    remaining_df = odd_transactions.filter("dataset_id <> 5")
    risk_df, n_crashes = run_with_simulated_crashes(
        lambda: refresh_customer_risk(
            remaining_df, model, str(tmp_path), datasets_per_step=5
        ),
        tmp_path,
    )
    assert n_crashes == 3
    assert_matches_sql(risk_df, odd_dir, REFRESH_CUSTOMER_RISK_SQL)
    with pytest.raises(ValueError, match="another model"):
        refresh_customer_risk(
            remaining_df, load_model(spark, models_path, "pilot"), str(tmp_path)
        )


def test_pipeline_reuses_completed_stages(
    spark, small, small_csv, models_path, tmp_path
):
    def run_job(n_uploads=1, model_name="live"):
        submissions = [Submission(i, small_csv, "small") for i in range(n_uploads)]
        return upload_to_risk_report(
            spark, submissions, models_path, str(tmp_path), model_name
        )

    def get_data_dirs(stage):
        return set(VersionedTable(spark, str(tmp_path / stage)).folders())

    def assert_risk_matches_model(model_name, report):
        cast_df = small.withColumn("customer_id", F.col("customer_id").cast("long"))
        expected = customer_risk(
            score(cast_df, load_model(spark, models_path, model_name))
        )
        assert_same_table(report.drop("dataset_id").toArrow(), expected.toArrow())

    with pytest.raises(Stopped), stopping_after(3, tmp_path):
        run_job()
    store_dirs = get_data_dirs("store/rows")
    prediction_dirs = get_data_dirs("predictions")
    with stopping_after(1, tmp_path):
        assert_risk_matches_model("live", run_job())

    assert_risk_matches_model("live", run_job(n_uploads=2).filter("dataset_id = 1"))
    assert store_dirs < get_data_dirs("store/rows") and prediction_dirs < get_data_dirs(
        "predictions"
    )
    assert_risk_matches_model(
        "pilot", run_job(n_uploads=2, model_name="pilot").filter("dataset_id = 0")
    )
