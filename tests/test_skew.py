"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.activity import customer_spend_windows
from cardsieve.operators.skew import two_sided_salted_join, find_hot_keys, salted_join
from cardsieve.plans.features import CUSTOMER_SPEND_WINDOWS_SQL
from cardsieve.streaming.batches import build_stream_writer
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    create_dataframe,
)

N_ROWS = 30_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(N_ROWS).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(N_ROWS // 2).select(
        F.col("id").alias("key"), F.hash("id").alias("value")
    )


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_plan(request, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_salted_join_broadcasts_only_within_threshold(facts, lookup, set_conf):
    def get_plan():
        return get_physical_plan(salted_join(facts, lookup, ["key"], spread_by="id"))

    assert "BroadcastHashJoin" in get_plan() and "_salt" not in get_plan()
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "BroadcastHashJoin" not in get_plan() and "_salt" in get_plan()


def test_hot_keys_include_null(facts):
    assert len(find_hot_keys(facts, ["key"])) == 2
    assert find_hot_keys(facts, ["id"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("either_plan")
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = salted_join(facts, lookup, ["key"], how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, ["key"], how)
    )


def test_two_sided_salted_join_handles_skew_on_either_or_both_sides(spark):
    left_df = spark.range(9000).selectExpr("id AS a", "IF(id < 8990, id % 2, 2) AS key")
    right_df = spark.range(9000).selectExpr(
        "id AS b", "IF(id < 8990, id % 2 + 1, 0) AS key"
    )
    assert (
        len(find_hot_keys(left_df, ["key"]))
        == len(find_hot_keys(right_df, ["key"]))
        == 2
    )
    key_counts_df = (
        two_sided_salted_join(left_df, right_df, ["key"], spread_by=("a", "b"))
        .groupBy("key")
        .count()
    )
    assert collect_sorted_rows(key_counts_df) == [
        (0, 4495 * 10),
        (1, 4495 * 4495),
        (2, 10 * 4495),
    ]


def test_salted_join_splits_hot_keys_across_partitions(facts, lookup, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(facts, lookup, ["key"], "left", spread_by="id")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id(), "key").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 3 / 2


def test_streaming_salted_join_splits_hot_keys_across_partitions(
    spark, facts, lookup, set_conf, tmp_path
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    facts.write.parquet(str(tmp_path / "facts"))
    stream_df = spark.readStream.schema(facts.schema).parquet(str(tmp_path / "facts"))
    joined_df = salted_join(stream_df, lookup, ["key"], "left", spread_by="id")
    writer = build_stream_writer(
        joined_df.withColumn("task", F.spark_partition_id()), str(tmp_path), None
    )
    writer.start(str(tmp_path / "rows"), "parquet").awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "rows"))
    assert collect_sorted_rows(output_df.drop("task")) == collect_sorted_rows(
        facts.join(lookup, ["key"], "left")
    )
    assert (
        output_df.groupBy("task", "key").count().agg(F.max("count")).first()[0]
        < N_ROWS / 3 / 2
    )


def test_salted_join_rejects_mismatched_key_types(facts, lookup):
    int_key_df = lookup.withColumn("key", F.col("key").cast("int"))
    with pytest.raises(TypeError, match="same types"):
        salted_join(facts, int_key_df, ["key"], spread_by="id")


@pytest.mark.parametrize("busy_rows", [0, 30])
@pytest.mark.usefixtures("either_plan")
def test_spend_windows_match_reference_sql_for_high_volume_customers(
    odd_transactions, odd_dir, busy_rows
):
    windows_df = customer_spend_windows(odd_transactions, busy_rows=busy_rows)
    assert_matches_sql(windows_df, odd_dir, CUSTOMER_SPEND_WINDOWS_SQL)


@pytest.mark.parametrize("busy_rows", [0, 1000])
def test_spend_windows_keep_precision_after_outlier_leaves_window(spark, busy_rows):
    start = datetime(2025, 1, 1, 12, 30)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    transactions_df = create_dataframe(
        spark,
        "row_id bigint, customer_id bigint, tx_datetime timestamp_ntz, tx_amount double",
        [
            (1, 7, start, 1e200),
            (2, 7, start + day - microsecond, 1.0),
            (3, 7, start + day, 2.0),
        ],
    )
    windows_df = customer_spend_windows(
        transactions_df, periods=[1], busy_rows=busy_rows
    )
    assert collect_sorted_rows(windows_df) == [
        (1, 7, 1, 1e200),
        (2, 7, 2, 5e199),
        (3, 7, 2, 1.5),
    ]
