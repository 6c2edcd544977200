"""Helpers for exactly-once micro-batch processing."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.operators.membership import prefilter_by_ids
from cardsieve.session import SHUFFLE_PARTITIONS
from cardsieve.sources.versioned import VersionedTable

# Ids differing only in these low bits share a file, so scans for recent ids skip most row groups.
_CLUSTER_BUCKET_BITS = 20


def build_stream_writer(
    stream_df: DataFrame, destination: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with trigger interval ``every``, or ``availableNow`` if unset."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{destination}/checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    destination: str,
    every: str | None,
    process_batch: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start a query that calls ``process_batch``. An incomplete batch is replayed on restart."""
    return (
        build_stream_writer(stream_df, destination, every)
        .foreachBatch(process_batch)
        .start()
    )


def start_streaming_aggregation(
    agg_df: DataFrame,
    destination: str,
    every: str | None,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int,
) -> StreamingQuery:
    """Start a low-cardinality aggregation, passing the complete result to ``write_batch`` per batch.

    A query creates one state store per shuffle partition on its first start and commits all of
    them in every batch. The session's setting is tuned for much larger shuffles, so the query runs
    in a separate session with the same config but only ``state_partitions`` shuffle partitions.
    """
    spark = agg_df.sparkSession
    view_name = f"cardsieve_{uuid.uuid4().hex}"
    query_session = spark.newSession()
    inherited_conf = query_session.conf.getAll
    for name, value in (
        spark.conf.getAll | {SHUFFLE_PARTITIONS: state_partitions}
    ).items():
        if inherited_conf.get(name) != value:
            query_session.conf.set(name, value)
    agg_df.createGlobalTempView(view_name)
    try:
        query_df = query_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    writer = build_stream_writer(query_df, destination, every)
    return writer.outputMode("complete").foreachBatch(write_batch).start()


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is newer than the last ``batch_id`` in the table's metadata."""
    last_batch_id = table.notes.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream; was its checkpoint lost?"
        )
    return batch_id > last_batch_id


class DeduplicatedTable:
    """A table of all distinct rows from a stream. Rows with the same ``key`` are duplicates.

    Files are sorted by the integer column ``cluster_by`` (default: the key), so a batch reads only
    the row groups covering its own values. Few of those rows are shuffled besides its duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, cluster_by: str | None = None
    ):
        self.table = VersionedTable(spark, path)
        self._key = key
        self._cluster_by = cluster_by or key

    def read(self) -> DataFrame:
        """Read all rows inserted so far."""
        return self.table.read().drop("batch_id")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch against the table, then insert and return the new rows.

        Idempotent: a batch replayed after a restart inserts nothing and returns the same rows.
        """
        if is_batch_pending(self.table, batch_id):
            new_df = batch_df.distinct()
            if self.table.exists:
                new_df = new_df.join(
                    self.near(batch_df, batch_id), self._key, "left_anti"
                )
            tagged_df = new_df.select(
                *batch_df.columns, F.lit(batch_id).alias("batch_id")
            )
            self.table.append(
                self._arranged(tagged_df), merge=self._arranged, batch_id=batch_id
            )
        return (
            self.table.read_last_write()
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def near(self, df: DataFrame, before_batch: int) -> DataFrame:
        """Return candidate rows from earlier batches that may match ``df`` on ``cluster_by``."""
        if before_batch == 0:
            return self.read().limit(0)
        history_df = (
            self.table.read().filter(F.col("batch_id") < before_batch).drop("batch_id")
        )
        return prefilter_by_ids(history_df, df, self._cluster_by)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Bucket and sort rows by id. Rebalancing splits oversized buckets, even for a hot key."""
        bucketed_df = df.withColumn(
            "_run", F.shiftright(self._cluster_by, _CLUSTER_BUCKET_BITS)
        )
        return (
            bucketed_df.hint("rebalance", "_run")
            .drop("_run")
            .sortWithinPartitions(self._cluster_by)
        )
