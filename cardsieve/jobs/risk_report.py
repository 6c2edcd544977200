"""Customer risk jobs: an end-to-end CSV pipeline and an incrementally updated risk table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.jobs.arrivals import get_applied_datasets, get_pending_batches
from cardsieve.jobs.ingest import ingest_uploads, assign_dataset_ids
from cardsieve.models.logistic import DEFAULT_MODEL_NAME
from cardsieve.models.registry import Model, load_model
from cardsieve.models.scoring import score
from cardsieve.operators.membership import prefilter_by_ids
from cardsieve.operators.risk import INTERMEDIATE_COLUMNS, customer_risk
from cardsieve.operators.versions import VERSION_ORDER
from cardsieve.schema import require_columns, require_and_drop_nulls
from cardsieve.sources.keyed import AggregateTable
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.uploads import Submission, read_csv_uploads, build_submissions
from cardsieve.sources.versioned import VersionedTable

# Probabilities are summed as integer multiples of this unit, so retracting a score is exact.
_PROBABILITY_UNIT = 1e-14


def upload_to_risk_report(
    spark: SparkSession,
    submissions: Sequence[Submission],
    model_path: str,
    destination: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Ingest and score the submitted CSV files, then write and return customer risk per dataset.

    The stages are written to ``store``, ``predictions`` and ``risk`` under ``destination``. They
    track the datasets processed and the model used, so a rerun only computes missing or stale data.
    """
    model = load_model(spark, model_path, model_name)
    store = DatasetStore(spark, f"{destination}/store")
    predictions = VersionedTable(
        spark, f"{destination}/predictions", partition_by=["dataset_id"]
    )
    risk = VersionedTable(spark, f"{destination}/risk", partition_by=["dataset_id"])

    def predict(df: DataFrame) -> DataFrame:
        return score(df, model).drop(*set(INTERMEDIATE_COLUMNS) - {"fraud_probability"})

    def refresh_table(
        table: VersionedTable, compute: Callable[[set[int]], DataFrame]
    ) -> None:
        applied = set(get_applied_datasets(table))
        expected = store.dataset_ids
        valid = (
            applied & expected
            if table.notes.get("model") == _fingerprint(model)
            else set()
        )
        missing, stale = expected - valid, applied - valid
        if missing or stale or not table.exists:
            metadata = {"datasets": sorted(expected), "model": _fingerprint(model)}
            table.replace_partitions(compute(missing), stale, **metadata)

    stored_ids = store.dataset_ids
    pending = [
        submission
        for submission in submissions
        if submission.upload_id not in stored_ids
    ]
    ingest_uploads(read_csv_uploads(spark, pending, store.next_row_id), store)
    refresh_table(
        predictions, lambda ids: predict(store.transactions(ids, model.features))
    )
    refresh_table(
        risk, lambda ids: customer_risk(predictions.read(ids), by=["dataset_id"])
    )
    return risk.read()


def inbox_to_risk_report(
    spark: SparkSession,
    pattern: str,
    model_path: str,
    destination: str,
    model_name: str = DEFAULT_MODEL_NAME,
    multiline: bool = False,
) -> DataFrame:
    """Run :func:`upload_to_risk_report` on the files matching ``pattern``.

    Each dataset is named after its file. Scheduled runs ingest and score only new or changed files.
    """
    store = DatasetStore(spark, f"{destination}/store")
    submissions = assign_dataset_ids(
        build_submissions(spark, pattern, multiline), store
    )
    return upload_to_risk_report(
        spark, submissions, model_path, destination, model_name
    )


def refresh_customer_risk(
    transactions: DataFrame,
    model: Model,
    destination: str,
    datasets_per_step: int | None = None,
) -> DataFrame:
    """Incrementally update the risk table at ``destination/risk`` with new datasets and return it.

    Only a transaction's latest version counts. New datasets are scored once into the append-only
    ``destination/scores``. Their scores are added to the risk table and superseded scores are
    retracted, so earlier datasets are never rescored and can be omitted from the input. For
    ``datasets_per_step``, see :func:`get_pending_batches`.
    """
    require_columns(transactions, "transaction_id", "customer_id", *VERSION_ORDER)
    spark = transactions.sparkSession
    scores = VersionedTable(spark, f"{destination}/scores", partition_by=["dataset_id"])
    aggregations = dict.fromkeys(["n_scored", "n_flagged", "units"], F.sum)
    risk = AggregateTable(spark, f"{destination}/risk", "customer_id", aggregations)
    if scores.exists and scores.notes["model"] != _fingerprint(model):
        raise ValueError(
            f"{destination} was built with another model; use a new destination"
        )

    _merge_scores_into_risk(risk, scores)
    for batch in get_pending_batches(scores, transactions, datasets_per_step):
        scored = score(
            transactions.filter(F.col("dataset_id").isin(batch)), model
        ).select(
            "transaction_id",
            *VERSION_ORDER,
            "customer_id",
            "fraud_probability",
            "prediction",
        )
        scores.append(
            scored,
            datasets=get_applied_datasets(scores) + batch,
            model=_fingerprint(model),
        )
        _merge_scores_into_risk(risk, scores)

    fraud_pct = (
        F.col("units").cast("double") * _PROBABILITY_UNIT * 100 / F.col("n_scored")
    )
    current_risk = risk.read().filter(F.col("n_scored") > 0)
    return current_risk.select(
        "customer_id", "n_scored", "n_flagged", fraud_pct.alias("fraud")
    )


def _merge_scores_into_risk(risk: AggregateTable, scores: VersionedTable) -> None:
    """Merge the datasets in ``scores`` that have not yet been applied to ``risk``."""
    applied_ids = get_applied_datasets(risk.table)
    pending_ids = set(get_applied_datasets(scores)).difference(applied_ids)
    if not scores.exists or (risk.table.exists and not pending_ids):
        return
    changes = _compute_score_deltas(scores.read(pending_ids), scores.read(applied_ids))
    sign = F.col("sign")
    units = F.rint(F.col("fraud_probability") / _PROBABILITY_UNIT).cast("long")
    deltas = require_and_drop_nulls(changes, "customer_id", "fraud_probability").select(
        "customer_id",
        sign.alias("n_scored"),
        (sign * F.col("prediction")).alias("n_flagged"),
        (sign * units).cast("decimal(38, 0)").alias("units"),
    )
    risk.upsert(deltas, datasets=get_applied_datasets(scores))


def _compute_score_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the scores to add (``sign`` 1) and the superseded scores to retract (``sign`` -1)."""
    version = F.struct(*VERSION_ORDER, "customer_id", "fraud_probability", "prediction")
    prior = prefilter_by_ids(old, new, "transaction_id")
    combined = new.withColumn("is_new", F.lit(True)).union(
        prior.withColumn("is_new", F.lit(False))
    )
    changes = (
        require_and_drop_nulls(combined, "transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.max(version).alias("now"),
            F.max(F.when(~F.col("is_new"), version)).alias("before"),
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
    )
    deltas = changes.selectExpr("stack(2, now, 1L, before, -1L) AS (version, sign)")
    null_id_inserts = new.filter(F.col("transaction_id").isNull()).select(
        version, F.lit(1)
    )
    return deltas.union(null_id_inserts).select("version.*", "sign")


def _fingerprint(model: Model) -> str:
    return hashlib.sha256(repr(model).encode()).hexdigest()
