"""Tests that CSV ingestion loses no values. All input files are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from cardsieve.jobs.browse_files import browse_csv_files
from cardsieve.jobs.ingest import quarantine_bad_lines
from cardsieve.jobs.predictions import score_file
from cardsieve.operators.browse import browse_file
from cardsieve.operators.uploads import parse_transactions, validate_uploads
from cardsieve.sources.csv_files import read_records, read_transactions
from cardsieve.sources.uploads import (
    MAX_LINE_ID,
    compute_line_id_offsets,
    read_csv_uploads,
    build_submissions,
    with_line_id_ranges,
)
from tests.comparing import collect_sorted_rows

HEADER = "TX_DATETIME,CUSTOMER_ID,TX_AMOUNT,TX_FRAUD,MEMO"


@pytest.mark.parametrize("schema", [None, "tx_datetime timestamp_ntz"])
def test_only_timezone_aware_timestamps_are_converted_to_utc(spark, csv_file, schema):
    timestamps = "2025-01-04T03:00:00.000Z\n2025-01-05 03:00:00+02:00\n2025-03-09 02:30:00.000001\n"
    assert collect_sorted_rows(
        read_transactions(spark, csv_file(f"TX_DATETIME\n{timestamps}"), schema)
    ) == [
        (datetime(2025, 1, 4, 3),),
        (datetime(2025, 1, 5, 1),),
        (datetime(2025, 3, 9, 2, 30, 0, 1),),
    ]


def test_quoted_newline_does_not_split_record(spark, csv_file, models_path):
    path = csv_file(f'{HEADER}\n2025-01-04T03:00:00Z,7,900,1,"two\nlines"\n')
    scored_df = score_file(spark, path, models_path, multiline=True)
    assert collect_sorted_rows(scored_df, "MEMO", "prediction") == [("two\nlines", 1)]
    page = browse_file(spark, path, multiline=True)
    assert collect_sorted_rows(page, "MEMO", "n_matches") == [("two\nlines", 1)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_read_verbatim(spark, csv_file, line_end):
    records = [
        'a,"b\nc"',
        '"1",2,3,,',
        "x",
        '""',
        "  ",
        '5" disk,é',
        f'"{"long, " * 400_000}\n",1',
    ]
    path = csv_file(line_end.join([*records, "last"]))
    assert [line for (line,) in read_records(spark, [path], True).collect()] == [
        *records,
        "last",
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_quarantine_results_do_not_depend_on_multiline(
    spark, csv_file, tmp_path, multiline
):
    short_line = '2025-01-04 03:00:00,"7"'
    long_line = "2025-01-04 03:00:00,7,9,0,memo,more"
    path = csv_file(
        f"{HEADER}\n2025-01-04 03:00:00,7,9,0,memo\n{short_line}\n{long_line}\n"
    )
    uploads = read_csv_uploads(spark, build_submissions(spark, path, multiline))
    result = quarantine_bad_lines(uploads, str(tmp_path / "lines"))
    assert result.n_good == 1
    quarantined_rows = collect_sorted_rows(result.bad, "reason", "line_text")
    assert quarantined_rows == [
        ("too_few_fields", short_line),
        ("too_many_fields", long_line),
    ]


def test_overlong_file_name_is_rejected_not_truncated(spark, csv_file):
    uploads = read_csv_uploads(
        spark, build_submissions(spark, csv_file(HEADER, f"{'n' * 47}.csv"))
    )
    assert collect_sorted_rows(validate_uploads(uploads), "status") == [("bad_name",)]


def test_reads_part_files_with_auto_broadcast_disabled(
    spark, csv_file, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    for i in range(40):
        csv_file(f"TERMINAL_ID\n{i}\n", f"parts é/{i // 10}/{i:02d}.csv")
    (tmp_path / "parts é" / "0" / "0.csv.gz").write_bytes(gzip.compress(b""))
    df = parse_transactions(
        read_csv_uploads(spark, build_submissions(spark, str(tmp_path / "parts é")))
    )
    assert [
        terminal for _, terminal in collect_sorted_rows(df, "line_id", "terminal_id")
    ] == list(range(40))


def test_row_ids_do_not_overflow_for_1000_uploads_of_100_tb(spark):
    # Synthetic file sizes: one million part files of 100 MB each.
    parts = spark.range(10**6).selectExpr(
        "1 AS upload_id", "id AS path", "100000000L AS length"
    )
    (n_ids,) = (
        with_line_id_ranges(parts).selectExpr("max(n_ids_before + n_ids)").first()
    )
    assert (
        n_ids > 10**14 and compute_line_id_offsets([n_ids] * 1000, 0)[-1] <= MAX_LINE_ID
    )
    with pytest.raises(OverflowError, match="row ids"):
        compute_line_id_offsets([n_ids], MAX_LINE_ID - 1)


def test_browse_csv_files_preserves_source_columns(spark, csv_file, tmp_path):
    lines = [
        "2025-01-04 03:00:00,7,09,1,",
        '2025-01-05 03:00:00,+7,x,no,"a,b"',
        "soon,7,1,0,m",
    ]
    csv_file("\n".join([HEADER, *lines, "2025-01-06 03:00:00,7,1,0"]), "a.csv")
    csv_file("TX_DATETIME,TX_AMOUNT\n2025-01-04 03:00:00,9\n", "b.csv")
    result = browse_csv_files(
        spark, f"{tmp_path}/*.csv", 7, "01-2025", start=1, length=1
    )
    cells = dict(collect_sorted_rows(result.cells, "column_name", "cell_text"))
    assert cells == dict(zip(HEADER.split(","), ["2025-01-05", "+7", "x", "no", "a,b"]))
    assert collect_sorted_rows(result.left_out, "missing_columns") == [
        ("CUSTOMER_ID,TX_FRAUD",)
    ]

    out_of_range_page = browse_csv_files(
        spark, f"{tmp_path}/a.csv", 7, "01-2025", start=50
    )
    assert collect_sorted_rows(out_of_range_page.side_by_side()) == [
        (1, 50, None, None, None, 3, 50.0, 50.0)
    ]
    for invalid_kwargs in (
        {"customer_id": "7.5"},
        {"month": "1-2025"},
        {"start": -1},
        {"length": -1},
    ):
        with pytest.raises(ValueError):
            browse_csv_files(spark, f"{tmp_path}/a.csv", **invalid_kwargs)
