"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest

from cardsieve.session import build_session
from cardsieve.sources import files
from cardsieve.sources.csv_files import read_transactions
from cardsieve.sources.tables import read_table, table_path
from tests.made_up import generate_edge_case_tables, write_tables
from tests.stopping import publish_or_stop

# On tables this small, the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)

# Synthetic data: an index column, customer 0, month and night boundaries, null label and customer.
SMALL_CSV = """\
,TRANSACTION_ID,TX_DATETIME,CUSTOMER_ID,TX_AMOUNT,TX_FRAUD
0,100,2025-01-01 00:00:00,0,10.0,0
1,101,2025-01-04 06:59:59,1,250.0,1
2,102,2025-01-05 07:00:00,1,20.0,0
3,103,2025-01-31 23:59:59,1,30.0,0
4,104,2025-02-01 00:00:00,1,40.0,0
5,105,2025-02-10 12:00:00,2,300.0,1
6,106,2024-01-15 12:00:00,2,50.0,
7,107,2024-02-29 18:30:00,,60.0,0
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with mock.patch.object(files, "publish_text", publish_or_stop):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_transactions(spark, odd_dir):
    return read_table(spark, odd_dir, "card_transactions")


@pytest.fixture(scope="session")
def models_path(odd_dir):
    return table_path(odd_dir, "saved_models")


@pytest.fixture(scope="session")
def small_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "small.csv"
    path.write_text(SMALL_CSV)
    return str(path)


@pytest.fixture(scope="session")
def small(spark, small_csv):
    return read_transactions(spark, small_csv)


@pytest.fixture
def csv_file(tmp_path):
    """Provide a function that writes a CSV file and returns its path."""

    def write_csv(text: str, name: str = "upload.csv") -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_csv


@pytest.fixture
def set_conf(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
