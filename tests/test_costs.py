"""Tests that tasks are not skewed and that update cost scales with the update, not the history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import membership, versions
from cardsieve.operators.requests import paginate_requests
from cardsieve.sources import versioned
from cardsieve.sources.keyed import AggregateTable
from cardsieve.sources.tables import read_table
from cardsieve.sources.versioned import VersionedTable
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_hot_page_does_not_cause_partition_skew(
    spark, odd_dir, odd_transactions, set_conf, broadcast_bytes
):
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    requests = spark.range(200_000).selectExpr(
        "id AS request_id",
        "9L AS dataset_id",
        "'' AS customer_text",
        "'' AS month_text",
        "0L AS page_start",
        "50 AS page_length",
    )
    pages = paginate_requests(
        requests, read_table(spark, odd_dir, "dataset_records"), odd_transactions
    )
    partition_sizes = [
        size for _, size in pages.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 10_000_000
        and max(partition_sizes) <= 2 * sum(partition_sizes) / 16
    )


@pytest.mark.parametrize(
    "max_words", [10**6, 1000], ids=["one_filter", "three_filters"]
)
def test_prefilter_by_large_id_set_avoids_shuffle_join(spark, monkeypatch, max_words):
    monkeypatch.setattr(membership, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", max_words)
    candidates_df = membership.prefilter_by_ids(
        spark.range(10**6), spark.range(0, 10**6, 100), "id"
    )
    assert "SortMergeJoin" not in get_physical_plan(candidates_df)
    n_matches, n_candidates = candidates_df.agg(
        F.count_if(F.col("id") % 100 == 0), F.count("*")
    ).first()
    assert n_matches == 10_000 and n_candidates < 20_000


def test_reuploads_are_compared_in_one_shuffle(odd_transactions):
    plan = get_physical_plan(versions.reupload_changes(odd_transactions))
    assert (
        plan.count("hashpartitioning(transaction_id") == 1
        and plan.count(") Sort\n") == 1
    )


def test_hot_transaction_is_deduplicated_before_version_comparison(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(100_000).selectExpr(
        "IF(id % 5 = 0, -1, id) AS transaction_id",
        "id % 3 AS dataset_id",
        "id AS row_id",
        "0 AS tx_fraud",
        "DOUBLE(id) AS tx_amount",
        "TIMESTAMP_NTZ '2025-01-01' AS tx_datetime",
    )
    assert "partial_max_by" in get_physical_plan(versions.reupload_changes(skewed_df))
    deduplicated_df = versions._deduplicate_hot_transactions(skewed_df)
    assert deduplicated_df.count() == 80_003
    latest_rows = collect_sorted_rows(
        deduplicated_df.filter("transaction_id = -1"), "dataset_id", "tx_amount"
    )
    assert latest_rows == [(0, 99_990), (1, 99_985), (2, 99_995)]


def test_upsert_writes_only_changed_keys(spark, tmp_path):
    totals = AggregateTable(spark, str(tmp_path), "id", {"n": F.sum})
    totals.upsert(spark.range(500).withColumn("n", F.lit(1)))
    totals.upsert(spark.range(1).withColumn("n", F.lit(5)))
    assert collect_sorted_rows(totals.table.read_last_write()) == [(0, 5)]
    assert collect_sorted_rows(totals.read().filter("id < 2")) == [(0, 6), (1, 1)]


def test_appends_use_size_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 3)
    table = VersionedTable(spark, str(tmp_path))
    for i in range(14):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        9,
        3,
        1,
        1,
    ]
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(14)]
