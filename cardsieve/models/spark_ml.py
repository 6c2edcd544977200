"""Spark ML support for externally trained models and classifiers other than logistic regression."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.expressions import column_named
from cardsieve.functions.labels import FRAUD, LABEL, NORMAL, class_probability
from cardsieve.models.examples import filter_trainable_rows
from cardsieve.models.logistic import DEFAULT_FEATURES, DEFAULT_MODEL_NAME
from cardsieve.operators.features import has_valid_features


@dataclass(frozen=True)
class SparkMlModel:
    """Adapter that exposes a fitted ``PipelineModel`` through the common scoring interface."""

    stages: PipelineModel
    name: str = DEFAULT_MODEL_NAME

    @property
    def features(self) -> tuple[str, ...]:
        """The first stage's input columns if it is a ``VectorAssembler``.

        Otherwise empty, so all rows reach the pipeline without feature validation.
        """
        first_stage = self.stages.stages[0]
        return (
            tuple(first_stage.getInputCols())
            if isinstance(first_stage, VectorAssembler)
            else ()
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, if available, ``fraud_probability`` and ``log_odds``.

        ``VectorAssembler`` fails on missing features, so incomplete rows are zero-filled for the
        transform, then returned with their original values and null scores.
        """
        df = _match_column_case(df, self.features)
        is_complete = F.col("_given.complete")
        original_inputs = F.struct(
            has_valid_features(self.features).eqNullSafe(True).alias("complete"),
            *(F.col(name).alias(f"f{i}") for i, name in enumerate(self.features)),
        )
        imputed_cols = {
            name: F.when(is_complete, F.col(name)).otherwise(0)
            for name in self.features
        }
        scored_df = self.stages.transform(
            df.withColumn("_given", original_inputs).withColumns(imputed_cols)
        )

        score_cols = {"prediction": F.col("prediction").cast("int")}
        if "probability" in scored_df.columns:
            p_normal, p_fraud = map(class_probability, (NORMAL, FRAUD))
            epsilon = F.lit(sys.float_info.min)
            log_odds = F.ln(F.greatest(p_fraud, epsilon)) - F.ln(
                F.greatest(p_normal, epsilon)
            )
            score_cols = {
                "log_odds": log_odds,
                "fraud_probability": p_fraud,
                **score_cols,
            }
        restored_cols = {
            name: F.col(f"_given.f{i}") for i, name in enumerate(self.features)
        }
        masked_scores = {
            name: F.when(is_complete, value) for name, value in score_cols.items()
        }
        input_cols = [column_named(name) for name in df.drop(*score_cols).columns]
        return scored_df.withColumns(restored_cols | masked_scores).select(
            *input_cols, *score_cols
        )


def train_classifier(
    transactions: DataFrame,
    classifier: Classifier,
    features: Sequence[str] = DEFAULT_FEATURES,
    label: str = LABEL,
) -> SparkMlModel | None:
    """Fit a classifier on assembled, scaled features. Return None if there are no valid rows."""
    train_df = _match_column_case(
        filter_trainable_rows(transactions, features, label), [*features, label]
    )
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled_features"),
        classifier.copy().setFeaturesCol("scaled_features").setLabelCol(label),
    ]
    pipeline_model = Pipeline(stages=stages).fit(train_df)
    drop_training_summary(transactions.sparkSession, pipeline_model.stages[-1])
    return SparkMlModel(pipeline_model)


def _match_column_case(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Match column case to ``names``, as Spark ML, unlike Spark SQL, is partly case-sensitive."""
    return df.withColumnsRenamed({name: name for name in names})


def drop_training_summary(spark: SparkSession, model: Transformer) -> None:
    """Clear a newly fitted model's training summary to detach it from the training data.

    The summary references the session and would be serialized with the model into every scoring
    task. In Spark 4.1 that fails once the session has used an ``Observation``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
