"""Comparison of algorithms and feature sets using out-of-time validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.labels import FRAUD, LABEL, NORMAL
from cardsieve.functions.numbers import sum_if
from cardsieve.functions.times import is_at_or_after
from cardsieve.models.examples import (
    class_totals,
    count_examples,
    example_row_count,
    filter_trainable_rows,
)
from cardsieve.models.fitting import GROUP, Fit, fit_groups
from cardsieve.models.logistic import DEFAULT_FEATURES, with_prediction
from cardsieve.models.scoring import score_with_each_model
from cardsieve.models.spark_ml import drop_training_summary
from cardsieve.models.training import train_model
from cardsieve.operators.evaluation import ranking_quality
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import materialize, materialized
from cardsieve.sources.tables import create_small_df

REGRESSION = "logistic_regression"
MIN_LEAF_ROWS = 10

_REPORT_SCHEMA = (
    "algorithm_name string, n_train bigint, n_test bigint, n_fraud bigint, "
    "n_flagged bigint, n_caught bigint, accuracy double"
)


def build_tree_classifiers(n_train: int) -> dict[str, Classifier]:
    """Build the default tree-based classifiers to compare against logistic regression.

    Fraud is concentrated in the top few percent of amounts, so the trees need fine-grained bins.
    The random forest subsamples features only: bootstrapping would drop all rows of an aggregated
    example at once.
    """
    min_leaf_fraction = MIN_LEAF_ROWS / max(n_train, 2 * MIN_LEAF_ROWS + 1)
    params = {"maxBins": 256, "minWeightFractionPerNode": min_leaf_fraction, "seed": 0}
    return {
        "decision_tree": DecisionTreeClassifier(maxDepth=4, **params),
        "random_forest": RandomForestClassifier(
            numTrees=10, maxDepth=5, bootstrap=False, **params
        ),
        "gradient_boosted_trees": GBTClassifier(
            maxIter=5, maxDepth=3, stepSize=0.3, **params
        ),
    }


def compare_algorithms(
    transactions: DataFrame,
    test_from: str,
    features: Sequence[str] = DEFAULT_FEATURES,
    classifiers: Mapping[str, Classifier] | None = None,
) -> DataFrame:
    """Train each algorithm on valid rows before the date ``test_from`` and evaluate on the rest.

    Returns one row per ``algorithm_name``, or an empty DataFrame if there are no test rows or the
    training set is missing a class.
    """
    spark = transactions.sparkSession
    is_test = is_at_or_after(test_from).alias("is_test")
    with materialized(count_examples(transactions, features, by=[is_test])) as examples:
        counts_df = examples.groupBy("is_test").agg(*class_totals())
        counts = {row.is_test: row for row in counts_df.collect()}
        if len(counts) < 2 or not (counts[False].n_fraud and counts[False].n_normal):
            return create_small_df(spark, [], _REPORT_SCHEMA)
        n_train, n_test = (
            counts[split].n_fraud + counts[split].n_normal for split in (False, True)
        )
        classifiers = (
            build_tree_classifiers(n_train) if classifiers is None else classifiers
        )
        train_df = examples.filter(~F.col("is_test"))
        test_df = examples.filter("is_test")

        def evaluate_algorithm(name: str) -> dict:
            if name == REGRESSION:
                predictions = _predict_by_regression(train_df, test_df, features)
            else:
                predictions = _predict_by_classifier(
                    train_df, test_df, features, classifiers[name]
                )
            is_flagged = F.col("prediction") == FRAUD
            n_flagged, n_true_positives = predictions.agg(
                sum_if(is_flagged, example_row_count()),
                sum_if(is_flagged, F.col("n_fraud")),
            ).first()
            n_errors = (n_flagged - n_true_positives) + (
                counts[True].n_fraud - n_true_positives
            )
            return {
                "algorithm_name": name,
                "n_train": n_train,
                "n_test": n_test,
                "n_fraud": counts[True].n_fraud,
                "n_flagged": n_flagged,
                "n_caught": n_true_positives,
                "accuracy": (n_test - n_errors) / n_test,
            }

        report = run_concurrently(spark, evaluate_algorithm, [REGRESSION, *classifiers])
    return create_small_df(spark, report, _REPORT_SCHEMA)


def compare_feature_sets(
    transactions: DataFrame, test_from: str, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit a logistic regression per feature set and evaluate it on rows from ``test_from`` onward.

    All models share the same training and test rows: those with valid features for every set.
    Returns each ``model_name`` with its exact ``roc_auc`` and ``average_precision``.
    """
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    valid_df = filter_trainable_rows(transactions, features, LABEL).select(
        "tx_datetime", LABEL, *features
    )
    staged_df = materialize(valid_df)
    is_test = is_at_or_after(test_from)

    def fit_feature_set(name: str) -> Fit | None:
        return train_model(staged_df.filter(~is_test), feature_sets[name], name=name)

    fits = run_concurrently(staged_df.sparkSession, fit_feature_set, feature_sets)
    scored_df = score_with_each_model(
        staged_df.filter(is_test), [fit.model for fit in fits if fit]
    )
    return ranking_quality(scored_df, by=["model_name"])


def _predict_by_regression(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    (fit,) = fit_groups(train_df.withColumn(GROUP, F.lit(0)), features)
    scored_df = test_df.withColumn("log_odds", fit.model.linear_score())
    return with_prediction(scored_df, F.lit(fit.model.threshold))


def _predict_by_classifier(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    classifier: Classifier,
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classes = F.stack(F.lit(2), F.lit(FRAUD), "n_fraud", F.lit(NORMAL), "n_normal")
    weighted_df = train_df.select(*features, classes.alias("label", "weight")).filter(
        "weight > 0"
    )
    model = (
        classifier.copy().setWeightCol("weight").fit(assembler.transform(weighted_df))
    )
    drop_training_summary(train_df.sparkSession, model)
    return model.transform(assembler.transform(test_df))
