"""Connected components of graphs of any size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import find_keys_to_salt, salted_join
from cardsieve.sources.scratch import materialize, materialized


def connected_components(df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    ``df`` holds undirected edges as ``node`` and ``neighbour``. Each iteration contracts every node
    into a nearby *leader* and continues on the smaller graph of leaders. Choosing leaders by hash
    randomizes the ID order, so even a long path shrinks to about a third per iteration.
    Each iteration is materialized, so losing an executor costs at most one iteration. Intermediate
    results are deleted at the end.
    """
    with ExitStack() as stack:

        def checkpoint(intermediate_df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(intermediate_df))

        bidirectional_df = df.select("node", "neighbour").union(
            df.select("neighbour", "node")
        )
        edges_df = checkpoint(_deduplicate_edges(bidirectional_df))
        leader_dfs = []
        while not edges_df.isEmpty():
            hot_keys = find_keys_to_salt(edges_df, ["node"])
            leader_dfs.append(checkpoint(_choose_leaders(edges_df, hot_keys)))
            edges_df = checkpoint(
                _deduplicate_edges(_contract_edges(edges_df, leader_dfs[-1], hot_keys))
            )

        components_df = (leader_dfs.pop() if leader_dfs else edges_df).toDF(
            "node", "component"
        )
        for leaders_df in reversed(leader_dfs):
            lookup_df = components_df.withColumnRenamed("node", "leader")
            joined_df = salted_join(
                leaders_df, lookup_df, ["leader"], "left", spread_by="node"
            )
            component = F.coalesce("component", "leader").alias("component")
            components_df = joined_df.select("node", component)
        return materialize(components_df)


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(F.col("node") != F.col("neighbour")).distinct()


def _choose_leaders(edges_df: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Point each node at the lowest hash among itself and its neighbours, then pointer-jump once."""
    neighbour_has_lower_hash = F.xxhash64("neighbour") < F.xxhash64("node")
    candidate = F.when(neighbour_has_lower_hash, F.col("neighbour")).otherwise(
        F.col("node")
    )
    parents_df = edges_df.groupBy("node").agg(
        F.min_by(candidate, F.xxhash64(candidate)).alias("pick")
    )
    grandparents_df = parents_df.toDF("pick", "leader")
    joined_df = salted_join(
        parents_df, grandparents_df, ["pick"], spread_by="node", hot_keys=hot_keys
    )
    return joined_df.select("node", "leader")


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    for join_key, salt_col in (("node", "neighbour"), ("neighbour", "node")):
        lookup_df = leaders_df.toDF(join_key, f"{join_key}_leader")
        edges_df = salted_join(
            edges_df, lookup_df, [join_key], spread_by=salt_col, hot_keys=hot_keys
        )
    return edges_df.select("node_leader", "neighbour_leader").toDF("node", "neighbour")
