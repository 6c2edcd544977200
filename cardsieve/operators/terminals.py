"""Terminal risk indicators: known fraud, card skimming and unmatched refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.labels import LABEL, is_fraud, is_normal
from cardsieve.functions.numbers import is_finite, trailing_count
from cardsieve.functions.times import epoch_days, month_start
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.scratch import materialize


def with_known_terminal_fraud(
    transactions: DataFrame, n_days: int = 28, label_delay_days: int = 7
) -> DataFrame:
    """Add point-in-time fraud features for each transaction's terminal.

    Labels arrive late, so training on recent ones would leak information unavailable in production.
    The lookback window is ``n_days`` long, with a gap of ``label_delay_days`` full days before the
    transaction date. Adds the counts ``terminal_labelled`` and ``terminal_frauds``, and
    ``terminal_fraud_rate``, which is 0 if the window has no labels. Rows without a terminal or a
    timestamp are kept, with null features.
    """
    require_columns(transactions, "row_id", "terminal_id", "tx_datetime", LABEL)
    df = transactions.withColumn("day", epoch_days("tx_datetime"))
    join_keys = ["terminal_id", "day"]
    daily_counts = (
        require_and_drop_nulls(df, *join_keys)
        .groupBy(join_keys)
        .agg(
            F.count(LABEL).alias("n_labelled"), F.count_if(is_fraud()).alias("n_fraud")
        )
    )
    # Each window partition has one row per day, regardless of the terminal's volume.
    terminal_window = Window.partitionBy("terminal_id").orderBy("day")
    n_labelled = trailing_count(
        "n_labelled", terminal_window, n_days, label_delay_days + 1
    )
    n_fraud = trailing_count("n_fraud", terminal_window, n_days, label_delay_days + 1)
    history = daily_counts.select(
        *join_keys,
        n_labelled.alias("terminal_labelled"),
        n_fraud.alias("terminal_frauds"),
        (n_fraud / F.greatest(n_labelled, F.lit(1))).alias("terminal_fraud_rate"),
    )
    return salted_join(df, history, join_keys, "left", spread_by="row_id").drop("day")


def points_of_compromise(
    transactions: DataFrame, significance: float = 0.01
) -> DataFrame:
    """Find terminal-months whose customers were later defrauded significantly more than expected.

    A skimming terminal shows no fraud itself; its customers are defrauded later and elsewhere. A
    victim is therefore a customer with a legitimate transaction at the terminal in one month and a
    fraud at another terminal in the next. ``expected_victims`` uses that month's baseline rate over
    all terminals' customers, and ``excess`` is the z-score of the victim count. ``p_value`` is the
    Chernoff bound on the probability of at least that many victims, which also holds for terminals
    with few customers. Only rows with ``p_value <= significance`` are returned.
    """
    require_columns(transactions, "customer_id", "terminal_id", "tx_datetime", LABEL)
    df = require_and_drop_nulls(
        transactions, "customer_id", "terminal_id", "tx_datetime"
    )
    df = df.withColumn("month_start", month_start("tx_datetime"))
    join_keys = ["customer_id", "month_start"]
    terminal_id = F.col("terminal_id")
    visits = materialize(
        df.filter(is_normal()).select(terminal_id, *join_keys).distinct()
    )
    next_month_frauds = (
        df.filter(is_fraud())
        .groupBy("customer_id", F.add_months("month_start", -1).alias("month_start"))
        .agg(
            F.min(terminal_id).alias("lowest_hit"),
            F.max(terminal_id).alias("highest_hit"),
        )
    )
    has_fraud_elsewhere = (F.col("lowest_hit") != terminal_id) | (
        F.col("highest_hit") != terminal_id
    )
    terminal_counts = materialize(
        salted_join(
            visits, next_month_frauds, join_keys, "left", spread_by="terminal_id"
        )
        .groupBy(terminal_id, "month_start")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(has_fraud_elsewhere).alias("n_victims"),
        )
    )
    n_customers = F.col("n_customers")
    n_victims = F.col("n_victims")
    rate = F.col("rate")
    baseline_rates = terminal_counts.groupBy("month_start").agg(
        (F.sum(n_victims) / F.sum(n_customers)).alias("rate")
    )
    expected = n_customers * rate
    n_unaffected = n_customers - n_victims
    log_likelihood_ratio = n_victims * F.ln(n_victims / expected) + F.when(
        n_unaffected > 0, n_unaffected * F.ln(n_unaffected / (n_customers - expected))
    ).otherwise(0)
    stat_cols = {
        "expected_victims": expected,
        "excess": F.try_divide(n_victims - expected, F.sqrt(expected * (1 - rate))),
        "p_value": F.when(n_victims > expected, F.exp(-log_likelihood_ratio)),
    }
    joined = salted_join(
        terminal_counts, baseline_rates, ["month_start"], spread_by="terminal_id"
    )
    suspect_terminals = joined.withColumns(stat_cols).filter(
        F.col("p_value") <= significance
    )
    return suspect_terminals.select(*terminal_counts.columns, *stat_cols)


def unbacked_refunds(transactions: DataFrame) -> DataFrame:
    """Return refunds with no earlier or simultaneous purchase by that customer at that terminal."""
    join_keys = ["customer_id", "terminal_id"]
    require_columns(transactions, "row_id", *join_keys, "tx_datetime", "tx_amount")
    df = require_and_drop_nulls(transactions, *join_keys, "tx_datetime").filter(
        is_finite("tx_amount")
    )
    purchases = df.filter(F.col("tx_amount") > 0).groupBy(join_keys)
    first_purchases = purchases.agg(F.min("tx_datetime").alias("first_purchase"))
    refunds = df.filter(F.col("tx_amount") < 0)
    joined = salted_join(
        refunds, first_purchases, join_keys, "left", spread_by="row_id"
    )
    has_prior_purchase = F.coalesce(
        F.col("first_purchase") <= F.col("tx_datetime"), F.lit(False)
    )
    return joined.filter(~has_prior_purchase).select(transactions.columns)
