"""Model evaluation metrics.

These operators expect only scored rows, as returned by ``score_complete_rows`` and
``score_with_each_model``. Metrics that need labels use only the rows labelled 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import nested_literal
from cardsieve.functions.labels import (
    FRAUD,
    LABEL,
    class_counts,
    is_valid_label,
    is_fraud,
    is_normal,
)
from cardsieve.functions.numbers import percentage, truncating_divide, sum_if
from cardsieve.functions.times import month_key, month_start
from cardsieve.operators.features import with_declared_types
from cardsieve.operators.ordering import RangePartitionedOrder, descending
from cardsieve.operators.quantiles import with_cumulative_rank, value_at_rank
from cardsieve.schema import require_and_drop_nulls
from cardsieve.sources.scratch import materialize

# Assigning tiles takes three or four scans. Pre-aggregating takes one scan plus a tiling of the
# distinct scores, and is worthwhile while the distinct score count and the reduced row count stay
# below these fractions of the total row count.
MAX_LEVELS_SHARE = 1 / 4
MAX_KEPT_SHARE = 1 / 2


@dataclass(frozen=True)
class ScoreCounts:
    """Label counts per score: ``n_rows`` labelled rows aggregated into ``n_levels`` rows."""

    counts: DataFrame
    n_levels: int
    n_rows: int


def model_accuracy(
    scored: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute model accuracy and the baseline accuracy of never predicting fraud."""
    labelled_df = _filter_labelled(scored, "prediction", label=label).filter(
        F.col("prediction").isNotNull()
    )
    n_rows = F.count("*")
    n_correct = F.count_if(F.col("prediction") == F.col(label))
    return labelled_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_rows).alias("accuracy"),
        F.try_divide(F.count_if(is_normal(label)), n_rows).alias("baseline_accuracy"),
    )


def monthly_confusion(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision and recall per month."""
    is_flagged = F.col("prediction") == FRAUD
    conditions = {
        "true_pos": is_flagged & is_fraud(),
        "false_pos": is_flagged & is_normal(),
        "false_neg": ~is_flagged & is_fraud(),
        "true_neg": ~is_flagged & is_normal(),
    }
    counts_df = (
        _filter_labelled(scored, "prediction", "tx_datetime")
        .groupBy(*by, month_start("tx_datetime").alias("month"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    true_pos = F.col("true_pos")
    return counts_df.select(
        *by,
        month_key("month").alias("tx_month"),
        *conditions,
        F.try_divide(true_pos, true_pos + F.col("false_pos")).alias("precision_rate"),
        F.try_divide(true_pos, true_pos + F.col("false_neg")).alias("recall_rate"),
    )


def compare_predictions(scored: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Count rows, labels and distinct customers for each combination of model predictions."""
    per_customer_df = scored.groupBy(*prediction_cols, "customer_id").agg(
        F.count("*").alias("n_rows"), *class_counts()
    )
    return per_customer_df.groupBy(*prediction_cols).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_fraud", "n_normal")),
        F.count("customer_id").alias("n_customers"),
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute alerts, true positives, precision, recall and accuracy at thresholds of 1% to 99%.

    Each row is counted once, in the bin of the highest threshold it exceeds. Cumulative sums over
    the 100 bins in descending order then give the metrics for every threshold.
    """
    probability = F.col("fraud_probability")
    floor_pct = F.floor(probability * 100)
    threshold_bin = F.greatest(
        floor_pct - (probability <= floor_pct / 100).cast("int"), F.lit(0)
    )
    counts_df = (
        _filter_labelled(scored, "fraud_probability", "tx_amount")
        .groupBy(threshold_bin.alias("id"))
        .agg(
            *class_counts(),
            sum_if(is_fraud(), F.col("tx_amount")).alias("fraud_amount"),
        )
    )
    thresholds_df = scored.sparkSession.range(100, numPartitions=1).join(
        counts_df, "id", "left"
    )
    running_window = Window.orderBy(F.desc("id"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_pos = F.sum("n_fraud").over(running_window)
    false_pos = F.sum("n_normal").over(running_window)
    total_fraud = F.sum("n_fraud").over(full_window)
    total_normal = F.sum("n_normal").over(full_window)
    metrics_df = thresholds_df.fillna(0).select(
        F.col("id").cast("int").alias("threshold_pct"),
        (true_pos + false_pos).alias("n_flagged"),
        true_pos.alias("n_caught"),
        F.sum("fraud_amount").over(running_window).alias("caught_amount"),
        F.try_divide(true_pos, true_pos + false_pos).alias("precision_rate"),
        F.try_divide(true_pos, total_fraud).alias("recall_rate"),
        F.try_divide(
            true_pos + total_normal - false_pos, total_fraud + total_normal
        ).alias("accuracy"),
    )
    return metrics_df.filter(F.col("threshold_pct") > 0)


def count_labels_by_score(scored: DataFrame, by: Sequence[str] = ()) -> ScoreCounts:
    """Materialize ``n_fraud`` and ``n_normal`` per ``log_odds`` for reuse across reports."""
    labelled_df = _filter_labelled(scored, "log_odds")
    counts_df = materialize(labelled_df.groupBy(*by, "log_odds").agg(*class_counts()))
    return ScoreCounts(
        counts_df, *counts_df.agg(F.count("*"), _total_row_count()).first()
    )


def ranking_quality(
    scored: DataFrame, by: Sequence[str] = (), levels: ScoreCounts | None = None
) -> DataFrame:
    """Compute exact ROC AUC and average precision, which are null unless both classes occur.

    Pass ``levels`` to reuse a :func:`count_labels_by_score` result for the same rows and grouping.
    """
    levels = levels or count_labels_by_score(scored, by)
    return ranking_quality_from_counts(levels.counts, by, levels.n_levels)


def ranking_quality_from_counts(
    levels: DataFrame, by: Sequence[str] = (), n_levels: int | None = None
) -> DataFrame:
    """Compute :func:`ranking_quality` from ``n_fraud`` and ``n_normal`` counts per ``log_odds``.

    A running total in descending score order counts the fraud rows ranked above each score, which
    avoids pairwise comparisons. ``levels`` is scanned several times, so materialize it first.
    """
    fraud_count = F.col("n_fraud")
    normal_count = F.col("n_normal")
    ranked_df = RangePartitionedOrder(
        levels, [descending("log_odds")], by, n_rows=n_levels
    ).running_totals(
        {"frauds_so_far": fraud_count, "rows_so_far": fraud_count + normal_count}
    )
    u_statistic = F.sum(normal_count * (F.col("frauds_so_far") - fraud_count / 2))
    precision_sum = F.sum(fraud_count * (F.col("frauds_so_far") / F.col("rows_so_far")))
    total_fraud = F.sum(fraud_count)
    total_normal = F.sum(normal_count)
    return ranked_df.groupBy(*by).agg(
        total_fraud.alias("n_fraud"),
        total_normal.alias("n_normal"),
        F.try_divide(u_statistic, total_fraud.cast("double") * total_normal).alias(
            "roc_auc"
        ),
        F.when(total_normal > 0, F.try_divide(precision_sum, total_fraud)).alias(
            "average_precision"
        ),
    )


def score_calibration(
    scored: DataFrame, by: Sequence[str] = (), n_bands: int = 10
) -> DataFrame:
    """Compare mean probability with the observed fraud rate in equal-width bands (0-based)."""
    probability = F.col("fraud_probability")
    band = F.least(F.floor(probability * n_bands), F.lit(n_bands - 1)).cast("int")
    error = probability - F.col(LABEL)
    return (
        _filter_labelled(scored, "fraud_probability")
        .groupBy(*by, band.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_fraud()).alias("n_fraud"),
            F.avg(probability).alias("mean_probability"),
            F.avg(LABEL).alias("fraud_rate"),
            F.avg(error * error).alias("mean_squared_error"),
        )
    )


def score_gains(
    scored: DataFrame, n_bands: int = 100, levels: ScoreCounts | None = None
) -> DataFrame:
    """Compute cumulative gains over equal-frequency bands, with the highest scores in band 1.

    Pass ``levels`` to reuse a :func:`count_labels_by_score` result for the same rows, with any
    grouping. If enough scores are tied, the input is then scanned only once.
    """
    labelled_df = _filter_labelled(scored, "log_odds", "row_id").select(
        "log_odds",
        "row_id",
        F.lit(1).alias("n_rows"),
        is_fraud().cast("int").alias("n_fraud"),
    )
    banded_df = _gains_order(labelled_df, levels, n_bands).tiles(n_bands, "band")
    band_stats_df = banded_df.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_fraud")),
        F.min("log_odds").alias("min_log_odds"),
    )
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_fraud = F.sum("n_fraud")
    return band_stats_df.withColumn(
        "found_pct", percentage(n_fraud.over(running_window), n_fraud.over(full_window))
    )


def score_drift(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute each month's population stability index (PSI) against all months, without labels.

    Bin edges are exact quantiles of all scores. Add-one smoothing keeps the index finite when a
    bin is empty.
    """
    month = month_start("tx_datetime").alias("month")
    monthly_counts_df = materialize(
        scored.groupBy(month, "log_odds").agg(F.count("*").alias("n_equal"))
    )
    counts_df = materialize(
        monthly_counts_df.groupBy("log_odds").agg(F.sum("n_equal").alias("n_equal"))
    )
    ranked_df = with_cumulative_rank(counts_df, "log_odds").withColumn(
        "n", counts_df.agg(F.sum("n_equal")).scalar()
    )
    edge_ranks = [
        truncating_divide(F.col("n") * k + n_bins - 1, n_bins) for k in range(1, n_bins)
    ]
    bin_edges = ranked_df.agg(
        *(value_at_rank(rank, "log_odds") for rank in edge_ranks)
    ).first()

    bin_no = sum((F.col("log_odds") > F.lit(edge)).cast("int") for edge in bin_edges)
    bin_cols = [f"bin_{i}" for i in range(n_bins)]
    bin_sizes = [sum_if(F.col("bin_no") == i, F.col("n_equal")) for i in range(n_bins)]
    histogram_df = (
        monthly_counts_df.withColumn("bin_no", bin_no)
        .groupBy("month")
        .agg(F.sum("n_equal"), *bin_sizes)
        .toDF("month", "n_scored", *bin_cols)
    )
    full_window = Window.partitionBy()

    def compute_psi_term(bin_col: str) -> Column:
        actual = (F.col(bin_col) + 1) / (F.col("n_scored") + n_bins)
        expected = (F.sum(bin_col).over(full_window) + 1) / (
            F.sum("n_scored").over(full_window) + n_bins
        )
        return (actual - expected) * F.log(actual / expected)

    return histogram_df.select(
        month_key("month").alias("tx_month"),
        "n_scored",
        sum(map(compute_psi_term, bin_cols)).alias("stability_index"),
    )


def _gains_order(
    df: DataFrame, levels: ScoreCounts | None, n_bands: int
) -> RangePartitionedOrder:
    """Order ``df`` by descending score, pre-aggregating with ``levels`` when that is cheaper.

    Tie-breaking matters only for scores on a band boundary. The rows of any other score can be
    replaced by a single row of counts.
    """
    sort_keys = [descending("log_odds"), "row_id"]
    if levels is None:
        return RangePartitionedOrder(df, sort_keys)
    if levels.n_levels >= MAX_LEVELS_SHARE * levels.n_rows:
        return RangePartitionedOrder(df, sort_keys, n_rows=levels.n_rows)

    agg_exprs = _total_row_count().alias("n_rows"), F.sum("n_fraud").alias("n_fraud")
    counts_df = materialize(levels.counts.groupBy("log_odds").agg(*agg_exprs))
    score_order = RangePartitionedOrder(
        counts_df, [descending("log_odds")], weight="n_rows"
    )
    band_groups = require_and_drop_nulls(
        score_order.tiles(n_bands, "band"), "log_odds"
    ).groupBy("band")
    boundary_scores_df = band_groups.agg(
        F.min("log_odds"), F.min_by("n_rows", "log_odds")
    ).drop("band")
    boundary_counts = dict(boundary_scores_df.collect())
    n_reduced_rows = (
        score_order.n_rows - len(boundary_counts) + sum(boundary_counts.values())
    )
    if n_reduced_rows >= MAX_KEPT_SHARE * levels.n_rows:
        return RangePartitionedOrder(df, sort_keys, n_rows=levels.n_rows)

    # Unlike ``isin``, this is not pushed down to Parquet, whose filters can miss NaN and -0.0.
    score = F.col("log_odds")
    is_boundary = F.array_contains(
        nested_literal(list(boundary_counts), "array<double>"), score
    )
    boundary_df = df.filter(is_boundary | score.isNull())
    reduced_df = boundary_df.unionByName(
        counts_df.filter(~is_boundary), allowMissingColumns=True
    )
    return RangePartitionedOrder(
        materialize(reduced_df), sort_keys, n_rows=n_reduced_rows, weight="n_rows"
    )


def _total_row_count() -> Column:
    return F.coalesce(F.sum(F.col("n_fraud") + F.col("n_normal")), F.lit(0))


def _filter_labelled(
    scored: DataFrame, *required_cols: str, label: str = LABEL
) -> DataFrame:
    return with_declared_types(scored, label, *required_cols).filter(
        is_valid_label(label)
    )
