"""Proportional allocation of a total by weight: capped fractional shares and integer quotas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(df: DataFrame, total: Column) -> DataFrame:
    """Add each row's ``target`` allocation and an ``is_capped`` flag.

    ``total`` is allocated in proportion to ``weight``. Shares are limited to ``cap``, and the
    excess is redistributed until no row exceeds its cap. The capped rows are those with the lowest
    cap-to-weight ratio, so a single sort replaces iterative redistribution.
    """
    weight = F.col("weight")
    cap = F.col("cap")
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last())
    remaining_weight = F.sum(weight).over(global_window) - F.sum(weight).over(
        cumulative_window
    )
    reaches_cap = (
        total - F.sum(cap).over(cumulative_window)
    ) * weight >= cap * remaining_weight
    flagged = df.withColumn("is_capped", (weight > 0) & reaches_cap)

    is_capped = F.col("is_capped")
    remaining_total = total - F.sum(F.when(is_capped, cap).otherwise(0)).over(
        global_window
    )
    uncapped_weight = F.sum(F.when(is_capped, 0).otherwise(weight)).over(global_window)
    share = F.coalesce(
        F.try_divide(remaining_total * weight, uncapped_weight), F.lit(0.0)
    )
    return flagged.withColumn("target", F.when(is_capped, cap).otherwise(share))


def allocate_sainte_lague(
    df: DataFrame, group_by: Sequence[str], tiebreakers: Sequence[Column]
) -> DataFrame:
    """Allocate each group's ``seats`` by ``votes`` (Sainte-Laguë), adding a ``quota`` per row.

    Each seat goes to the highest quotient ``votes / (2 * seats won + 1)``, with ties ordered by
    ``tiebreakers``. Rounding shifts the sum of quotas by at most half a seat per row. This bounds
    each quota to within a few seats, so only about three quotients per row need to be ranked.
    All rows in a group must have the same ``seats``, and rows must be unique.
    """
    window = Window.partitionBy(*group_by)
    votes = F.col("votes")
    share = F.coalesce(F.try_divide(votes, F.sum(votes).over(window)), F.lit(0.0))
    slack = F.count("*").over(window) / 2 + 1
    bounds = df.withColumns(
        {
            "_sure": F.greatest(
                F.floor(share * (F.col("seats") - slack) + 0.5), F.lit(0)
            ),
            "_most": F.floor(share * (F.col("seats") + slack) + 0.5),
        }
    )
    exploded = bounds.withColumn(
        "_open", F.col("seats") - F.sum("_sure").over(window)
    ).withColumn("_won", F.explode(F.sequence("_sure", "_most")))
    rank = F.row_number().over(
        window.orderBy(F.desc(votes / (2 * F.col("_won") + 1)), *tiebreakers)
    )
    allocated = exploded.withColumn("_wins", (rank <= F.col("_open")) & (votes > 0))
    quota = F.min("_sure") + F.count_if("_wins")
    return (
        allocated.groupBy(*df.columns).agg(quota.alias("quota")).drop("votes", "seats")
    )
