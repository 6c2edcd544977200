"""Stored datasets preserve the columns of their source files. All test files are synthetic."""

from __future__ import annotations

import pytest

from cardsieve.jobs.describe import describe_columns, profile_store
from cardsieve.jobs.ingest import ingest_uploads
from cardsieve.models.scoring import score
from cardsieve.models.training import train_model
from cardsieve.operators.browse import browse_page
from cardsieve.schema import MissingColumnsError
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.uploads import read_csv_uploads, build_submissions
from tests.comparing import collect_sorted_rows

NINE_COLUMN_CSV = """\
TRANSACTION_ID,TX_DATETIME,CUSTOMER_ID,TERMINAL_ID,TX_AMOUNT,TX_FRAUD,Distance,Shop Type,online
1,2025-01-04 03:00:00,7,1,9.5,1,900,fuel,true
2,2025-01-05 13:00:00,7,1,12.5,0,2,food,false
3,2025-01-06 14:00:00,8,2,11.5,0,4,food,FALSE
4,2025-02-07 15:00:00,8,2,10.5,1,694,fuel,true
"""
EDGE_CASE_COLUMNS_CSV = """\
,row_id,customer_id,MEMO,memo,a.b
0,x,7,007,1,
1,y,7.0,8,2,-0.0
2,y,8,8,3,0.0
"""


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("own")
    (base_dir / "1.csv").write_text(NINE_COLUMN_CSV)
    (base_dir / "2.csv").write_text(EDGE_CASE_COLUMNS_CSV)
    uploads = read_csv_uploads(spark, build_submissions(spark, f"{base_dir}/*.csv"))
    ingest_uploads(uploads, DatasetStore(spark, f"{base_dir}/store"))
    return DatasetStore(spark, f"{base_dir}/store")


def test_stored_files_have_no_unexpected_columns(spark, store):
    location = store.records.read().filter("dataset_id = 1").first().location
    names, types = zip(*spark.read.parquet(location).dtypes)
    assert list(names) == [
        "row_id",
        *NINE_COLUMN_CSV.splitlines()[0].split(","),
        "tx_month",
    ]
    assert (
        " ".join(types[1:-1])
        == "int timestamp_ntz int int double int int string boolean"
    )


def test_profile_counts_source_columns_and_detects_nulls(store):
    report = collect_sorted_rows(
        profile_store(store), "dataset_id", "n_columns", "has_null", "n_fraud"
    )
    assert report == [(1, 9, False, 2), (2, 5, True, 0)]


def test_describe_columns_uses_source_schema(store):
    assert collect_sorted_rows(
        describe_columns(store).filter("dataset_id = 2").drop("dataset_id")
    ) == [
        (1, "row_id", "string", 3, 0, 2, None),
        (2, "customer_id", "double", 3, 0, 2, 22 / 3),
        (3, "MEMO", "int", 3, 0, 2, 23 / 3),
        (4, "memo", "int", 3, 0, 3, 2.0),
        (5, "a.b", "double", 3, 1, 1, 0.0),
    ]


def test_standard_columns_are_parsed_with_standard_schema(store):
    expected = [(None, "8", None), (7, "007", None), (8, "8", None)]
    assert (
        collect_sorted_rows(store.transactions([2]), "customer_id", "memo", "tx_amount")
        == expected
    )


def test_extra_column_supports_browsing_training_and_scoring(store):
    page = browse_page(store.dataset(1), customer_id=8, month="01-2025")
    assert collect_sorted_rows(page, "Distance", "Shop Type", "online") == [
        (4, "food", False)
    ]

    fit = train_model(
        store.transactions(features=["distance"]), ["distance"], penalty=0.01
    )
    predictions = collect_sorted_rows(
        score(store.dataset(1), fit.model), "Shop Type", "prediction"
    )
    assert predictions == [("food", 0)] * 2 + [("fuel", 1)] * 2
    with pytest.raises(MissingColumnsError, match="Shop Type"):
        train_model(store.transactions(features=["Shop Type"]), ["Shop Type"])
