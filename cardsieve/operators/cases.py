"""Grouping defrauded customers into cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, is_fraud
from cardsieve.functions.times import month_start
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_and_drop_nulls
from cardsieve.sources.scratch import materialize


def linked_fraud_groups(transactions: DataFrame) -> DataFrame:
    """Assign each defrauded customer to a case using connected components.

    Customers are linked if they were defrauded at the same terminal in the same month. Each gets an
    edge only to the lowest customer ID for that terminal and month, which yields the same
    components as linking all pairs. ``group_id`` is the lowest customer ID in the case.
    """
    join_keys = ["terminal_id", "month"]
    valid_df = require_and_drop_nulls(
        transactions, "customer_id", "terminal_id", "tx_datetime", LABEL
    )
    fraud_counts_df = materialize(
        valid_df.filter(is_fraud())
        .groupBy(
            "terminal_id", month_start("tx_datetime").alias("month"), "customer_id"
        )
        .agg(F.count("*").alias("n_frauds"))
    )
    min_customer_df = fraud_counts_df.groupBy(*join_keys).agg(
        F.min("customer_id").alias("neighbour")
    )
    edges_df = salted_join(
        fraud_counts_df, min_customer_df, join_keys, spread_by="customer_id"
    )
    components_df = connected_components(
        edges_df.select(F.col("customer_id").alias("node"), "neighbour")
    )

    customers_df = fraud_counts_df.groupBy(F.col("customer_id").alias("node")).agg(
        F.sum("n_frauds").alias("n_frauds")
    )
    members_df = materialize(
        customers_df.join(components_df, "node", "left").select(
            F.col("node").alias("customer_id"),
            F.coalesce("component", "node").alias("component"),
            "n_frauds",
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("n_frauds").alias("group_frauds"),
    )
    joined_df = salted_join(
        members_df, groups_df, ["component"], spread_by="customer_id"
    )
    return joined_df.select("customer_id", "group_id", "group_size", "group_frauds")
