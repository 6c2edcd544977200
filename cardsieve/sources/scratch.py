"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/cardsieve-{label}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = _new_scratch_path(spark, label)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the ``with`` block exits."""
    scratch_dir = _new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, scratch_dir)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(
            rows.sparkSession, scratch_dir
        )
        file_system.delete(hadoop_path, True)
