"""The online model stays within its loss tolerance, and small batches do not scan the history."""

from __future__ import annotations

import math

import pytest

from cardsieve.models.registry import load_model
from cardsieve.sources.versioned import VersionedTable
from cardsieve.streaming import loading
from tests.comparing import collect_sorted_rows
from tests.stopping import run_with_simulated_crashes


def test_refit_is_deferred_until_potential_gain_exceeds_tolerance(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    destination = str(tmp_path / "out")

    def process_batch(n_rows, label_expr):
        """Stream rows that differ only in their label and return the predicted fraud rate."""
        df = spark.range(n_rows).selectExpr(
            "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS tx_datetime",
            "10D AS tx_amount",
            f"int({label_expr}) AS tx_fraud",
        )
        df.write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(df.schema).parquet(input_dir)
        run_with_simulated_crashes(
            lambda: loading.start_online_model(stream, destination).awaitTermination(),
            destination,
        )
        return 1 / (1 + math.exp(-load_model(spark, f"{destination}/model").intercept))

    def get_row_counts():
        return set(
            collect_sorted_rows(
                loading.read_online_weights(spark, destination), "n_rows"
            )
        )

    assert process_batch(20_000, "id % 10 = 0") == pytest.approx(0.1)
    # Each fraud row adds ln 10 to the log loss; the tolerance allows a total of 10 across all rows.
    assert process_batch(3, "true") == pytest.approx(0.1) and get_row_counts() == {
        (20_003,)
    }
    last_write_df = VersionedTable(spark, f"{destination}/examples").read_last_write()
    assert collect_sorted_rows(last_write_df, "n_fraud", "n_normal") == [(3, 0)]
    assert process_batch(3, "true") == pytest.approx(
        2006 / 20_006
    ) and get_row_counts() == {(20_006,)}
