"""Tests for CSV parsing, file uploads and the dataset store. All input files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.functions.csv_text import split_fields
from cardsieve.jobs.ingest import (
    UploadRejectedError,
    ingest_dataset,
    ingest_uploads,
    quarantine_bad_lines,
)
from cardsieve.operators.browse import browse_page, filter_month
from cardsieve.operators.uploads import infer_column_types, parse_transactions
from cardsieve.sources.store import DatasetStore, UnknownDatasetError
from cardsieve.sources.uploads import Submission, read_csv_uploads, read_upload_tables
from tests.comparing import get_physical_plan, collect_sorted_rows, create_dataframe
from tests.stopping import Stopped, run_with_simulated_crashes, stopping_after

FIELDS = st.lists(st.text('ab ,"\\\n\r\té🧾', max_size=6), min_size=1, max_size=5)


@pytest.fixture
def store_path(tmp_path):
    return str(tmp_path / "store")


@given(records=st.lists(FIELDS, min_size=30, max_size=60), quote_all=st.booleans())
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_split_fields_round_trips_standard_csv_quoting(spark, records, quote_all):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_dataframe(
        spark, "line string", [(to_csv_line(fields),) for fields in records]
    )
    assert [
        fields for (fields,) in lines_df.select(split_fields(F.col("line"))).collect()
    ] == records


def test_ingest_partitions_by_month_and_records_metadata(spark, small_csv, store_path):
    dataset_id = ingest_dataset(spark, small_csv, store_path, "small", "Eight rows.")
    store = DatasetStore(spark, store_path)
    (record,) = store.records.read().collect()
    assert (record.file_name, record.description) == ("small", "Eight rows.")
    assert record.actual_file == small_csv
    months = {
        partition_dir.name.partition("=")[2]
        for partition_dir in Path(record.location).iterdir()
    }
    assert months == {"01-2024", "02-2024", "01-2025", "02-2025"}

    dataset_df = store.dataset(dataset_id)
    page_df = browse_page(dataset_df, start=5)
    assert collect_sorted_rows(page_df, "row_no", "transaction_id") == [
        (6, 105),
        (7, 106),
        (8, 107),
    ]
    january_df = filter_month(dataset_df, "01-2025")
    assert "PartitionFilters: [isnotnull(tx_month" in get_physical_plan(january_df)


def test_each_file_is_parsed_with_its_own_header(spark, csv_file, store_path, tmp_path):
    windows_csv = csv_file(
        "\N{BYTE ORDER MARK}tx_amount,Fee Rate,x,x\r\n1.5,2,a,b\r\n", "a b%.csv"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b",TX_DATETIME\n0,2025-03-09 02:30:00\n")
    )
    submissions = [
        Submission(1, windows_csv, "same"),
        Submission(2, str(tmp_path / "b.csv.gz"), "same"),
        Submission(3, None, "nothing attached"),
        Submission(4, csv_file("", "empty.csv"), "empty file"),
        Submission(5, str(tmp_path / "gone.csv"), "missing file"),
    ]
    store = DatasetStore(spark, store_path)
    statuses = ingest_uploads(read_csv_uploads(spark, submissions), store)
    assert statuses == {1: "ok", 2: "ok", 3: "no_file", 4: "no_file", 5: "no_file"}
    stored_df = store.transactions().where("row_id IS NOT NULL")
    assert collect_sorted_rows(stored_df, "dataset_id", "tx_datetime", "tx_amount") == [
        (1, None, 1.5),
        (2, datetime(2025, 3, 9, 2, 30), None),
    ]
    assert collect_sorted_rows(store.dataset(1), "Fee Rate", "x", "x#3") == [
        (2, "a", "b")
    ]


def test_uploads_with_overlapping_paths_share_one_scan(spark, csv_file, tmp_path):
    part_path = csv_file("TRANSACTION_ID\n1\n", "parts/a.csv")
    csv_file("TRANSACTION_ID\n2\n", "parts/b.csv")
    glob_like_path = csv_file("TRANSACTION_ID\n3\n", "[copy] {1}*.csv")
    paths = [part_path, str(tmp_path / "parts"), part_path, glob_like_path]
    parsed_df = parse_transactions(
        read_csv_uploads(spark, [Submission(*args) for args in enumerate(paths)])
    )
    assert collect_sorted_rows(parsed_df, "upload_id", "transaction_id") == [
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert len(set(collect_sorted_rows(parsed_df, "line_id"))) == 5
    assert get_physical_plan(parsed_df).count(") Scan text") == 1


@pytest.mark.parametrize("multiline", [False, True])
def test_header_is_read_from_first_non_empty_part_file(
    spark, csv_file, tmp_path, multiline
):
    for name, text in {
        "a": "",
        "b": "MEMO,TX_FRAUD\n",
        "c": "the longest part\nx,1\n",
    }.items():
        csv_file(text, f"parts/{name}.csv")
    submission = Submission(1, str(tmp_path / "parts"), multiline=multiline)
    parsed_df = parse_transactions(read_csv_uploads(spark, [submission]))
    assert collect_sorted_rows(parsed_df, "memo", "tx_fraud") == [
        ("the longest part", None),
        ("x", 1),
    ]


def test_large_compressed_file_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardsieve.sources.uploads.MAX_UNSPLIT_BYTES", 1000)
    path, n_rows = tmp_path / "large.csv.gz", 200_000
    path.write_bytes(
        gzip.compress("\n".join(map(str, ["TERMINAL_ID", *range(n_rows)])).encode())
    )
    parsed_df = parse_transactions(read_csv_uploads(spark, [Submission(1, str(path))]))
    parsed_pdf = parsed_df.select(
        "line_id", "terminal_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert parsed_pdf.sort_values("line_id").terminal_id.tolist() == list(range(n_rows))
    assert parsed_pdf.task.value_counts().max() < n_rows / 2


def test_many_large_part_files_are_read_without_shuffle(
    spark, csv_file, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardsieve.sources.uploads.MAX_UNSPLIT_BYTES", 10)
    part_ids = range(2 * spark.sparkContext.defaultParallelism)
    for part_id in part_ids:
        csv_file(
            f'TERMINAL_ID,MEMO\n{part_id},"two\nlines"\n', f"parts/{part_id:04d}.csv"
        )
    submission = Submission(1, str(tmp_path / "parts"), multiline=True)
    parsed_df = parse_transactions(read_csv_uploads(spark, [submission]))
    assert "hashpartitioning" not in get_physical_plan(parsed_df)
    ordered_rows = [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "line_id", "terminal_id", "memo")
    ]
    assert ordered_rows == [(part_id, "two\nlines") for part_id in part_ids]


def test_partition_count_scales_with_file_size(spark, csv_file, monkeypatch):
    monkeypatch.setattr("cardsieve.sources.uploads.MAX_UNSPLIT_BYTES", 10)
    monkeypatch.setattr("cardsieve.sources.uploads.HANDED_BYTES_PER_TASK", 10)
    submission = Submission(
        1, csv_file("MEMO\n" + "some text\n" * 1000), multiline=True
    )
    assert read_csv_uploads(spark, [submission]).lines.rdd.getNumPartitions() == 1000


def test_row_ids_are_unique_across_separate_ingests(spark, small_csv, store_path):
    for name in "ab":
        ingest_dataset(spark, small_csv, store_path, name)
    stored_rows = collect_sorted_rows(
        DatasetStore(spark, store_path).transactions(), "row_id", "dataset_id"
    )
    assert len({row_id for row_id, _ in stored_rows}) == 16
    assert [dataset_id for _, dataset_id in stored_rows] == [1] * 8 + [2] * 8


def test_row_order_is_preserved_across_splits_and_part_files(
    spark, csv_file, store_path, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", 3000)
    set_conf("spark.sql.files.openCostInBytes", 1)
    for name, transaction_ids in {
        "a": range(50),
        "b": range(50, 2900),
        "c": range(2900, 3000),
    }.items():
        csv_file(
            "\n".join(["TRANSACTION_ID", *map(str, transaction_ids)]),
            f"parts/{name}.csv",
        )
    ingest_dataset(spark, str(tmp_path / "parts"), store_path, "parts")
    stored_rows = collect_sorted_rows(
        DatasetStore(spark, store_path).transactions(), "row_id", "transaction_id"
    )
    assert [transaction_id for _, transaction_id in stored_rows] == list(range(3000))
    assert len({row_id for row_id, _ in stored_rows}) == 3000


@pytest.mark.parametrize(
    ("name", "description", "reason"),
    [
        ("", None, "bad_name"),
        ("n" * 51, None, "bad_name"),
        ("n", "d" * 401, "bad_description"),
    ],
)
def test_invalid_upload_metadata_is_rejected(
    spark, small_csv, store_path, name, description, reason
):
    with pytest.raises(UploadRejectedError, match=reason):
        ingest_dataset(spark, small_csv, store_path, name, description)
    assert DatasetStore(spark, store_path).dataset_ids == set()


def test_missing_file_is_rejected(spark, store_path):
    with pytest.raises(UploadRejectedError, match="no_file"):
        ingest_dataset(spark, f"{store_path}.csv", store_path, "absent")


def test_ingest_is_atomic_and_idempotent_across_crashes_and_reruns(
    spark, small_csv, store_path
):
    def run_job():
        return ingest_dataset(spark, small_csv, store_path, "small")

    with pytest.raises(Stopped), stopping_after(1, store_path):
        run_job()
    assert DatasetStore(spark, store_path).transactions().count() == 0
    assert run_job() == run_job() == 1
    assert DatasetStore(spark, store_path).rows.read().count() == 8


def test_interrupted_delete_completes_on_retry_and_ids_are_not_reused(
    spark, small_csv, store_path
):
    retained_id, deleted_id = (
        ingest_dataset(spark, small_csv, store_path, name) for name in "ab"
    )
    files_before = DatasetStore(spark, store_path).dataset(retained_id).inputFiles()
    _, n_crashes = run_with_simulated_crashes(
        lambda: DatasetStore(spark, store_path).delete(deleted_id), store_path
    )
    assert n_crashes == 1

    store = DatasetStore(spark, store_path)
    assert sorted(store.rows.read().inputFiles()) == sorted(files_before)
    with pytest.raises(UnknownDatasetError):
        store.dataset(deleted_id)
    assert ingest_dataset(spark, small_csv, store_path, "b") > deleted_id


def test_dataset_stays_in_catalog_until_deleted(spark, small_csv, store_path):
    dataset_id = ingest_dataset(spark, small_csv, store_path, "small", "Eight rows.")
    DatasetStore(spark, store_path).register(dataset_id, "small_dataset")
    assert (
        spark.sql("SELECT * FROM small_dataset WHERE tx_month = '01-2025'").count() == 4
    )
    assert spark.catalog.getTable("small_dataset").description == "Eight rows."

    DatasetStore(spark, store_path).register(dataset_id, "taken_over")
    spark.sql("DROP TABLE taken_over")
    spark.range(3).write.saveAsTable("taken_over")
    DatasetStore(spark, store_path).delete(dataset_id)
    assert not spark.catalog.tableExists("small_dataset")
    assert spark.table("taken_over").count() == 3


def test_bad_lines_are_quarantined_with_reasons(spark, odd_dir, tmp_path):
    uploads = read_upload_tables(spark, odd_dir)
    result = quarantine_bad_lines(uploads, str(tmp_path))
    quarantined_rows = collect_sorted_rows(
        result.bad.where("upload_id = 1"), "line_id", "reason", "bad_column"
    )
    assert [column or reason for _, reason, column in quarantined_rows] == [
        "TX_DATETIME",
        "TX_DATETIME",
        "TRANSACTION_ID",
        "TX_FRAUD",
        "CUSTOMER_ID",
        "TX_DATETIME",
        "too_few_fields",
        "too_many_fields",
        "too_many_fields",
        "too_few_fields",
    ]
    valid_df = result.good.where("upload_id = 1 AND transaction_id IN (2, 3, 4)")
    assert collect_sorted_rows(valid_df, "transaction_id", "tx_amount", "memo") == [
        (2, 100.0, 'a, "b", c'),
        (3, 0.5, "  padded "),
        (4, 5.0, None),
    ]
    assert result.n_good + result.n_bad + result.n_skipped == uploads.lines.count()


def test_single_incompatible_value_widens_inferred_type(spark, csv_file):
    text = (
        ",a,b,c,d,e,f,g\n"
        "0,1,1,2025-01-01 00:00:00,true,1,,2025-01-01 00:00:00\n"
        "1,2147483648,1e3,,FALSE,true,,2025-02-30 00:00:00,surplus\n"
    )
    column_types_df = infer_column_types(
        read_csv_uploads(spark, [Submission(1, csv_file(text))])
    )
    assert [
        f"{name} {data_type}"
        for _, _, name, data_type in collect_sorted_rows(column_types_df)
    ] == [
        "_c0 int",
        "a bigint",
        "b double",
        "c timestamp",
        "d boolean",
        "e string",
        "f string",
        "g string",
    ]
