"""Keyed aggregate tables whose update cost scales with the size of the update."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from cardsieve.sources.versioned import VersionedTable

Aggregates = Mapping[str, Callable[[str], Column]]


class AggregateTable:
    """A merge-on-read table with one row per ``key``, stored as appended changes.

    ``aggregates`` maps each column to a function that can re-aggregate its own partial results,
    such as sum, min or max. Changes are also aggregated during compaction, so each key has only a
    few stored rows regardless of how often it is updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | Sequence[str],
        aggregates: Aggregates,
    ):
        self.table = VersionedTable(spark, path)
        self._key = [key] if isinstance(key, str) else list(key)
        self._aggregates = aggregates

    def read(self) -> DataFrame:
        """Return the current aggregates for each key."""
        return self._combine(self.table.read())

    def upsert(self, updates_df: DataFrame, **metadata: Any) -> None:
        """Aggregate ``updates_df`` to one row per key and append the result."""
        self.table.append(self._combine(updates_df), merge=self._combine, **metadata)

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self._aggregates.items()
        ]
        return df.groupBy(self._key).agg(*agg_exprs)
