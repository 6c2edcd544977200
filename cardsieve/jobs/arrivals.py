"""Track which datasets have been applied to a table for incremental processing."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from cardsieve.sources.versioned import VersionedTable


def get_applied_datasets(table: VersionedTable) -> list[int]:
    """Return the dataset ids recorded in the table's ``datasets`` metadata entry."""
    return list(table.notes.get("datasets", ()))


def get_pending_batches(
    table: VersionedTable,
    available: DataFrame | set[int],
    datasets_per_step: int | None = None,
) -> list[list[int]]:
    """Split unapplied dataset ids into batches in ascending order. A new table gets at least one.

    ``available`` is the transactions DataFrame or, to avoid a scan, the set of its dataset ids.

    Each batch may rewrite much of the table, so the entire backlog is one batch by default. A new
    table first processes the earliest dataset alone, to fail fast on configuration errors. Set
    ``datasets_per_step`` to use smaller batches and lose less work on interruption.
    """
    if isinstance(available, DataFrame):
        available = {
            row.dataset_id
            for row in available.select("dataset_id").distinct().collect()
        }
    pending_ids = sorted(available.difference(get_applied_datasets(table)))
    if datasets_per_step is None:
        offsets = [0] if table.exists else [0, 1]
    else:
        offsets = range(0, len(pending_ids), datasets_per_step)
    batches = [
        pending_ids[start:end] for start, end in pairwise([*offsets, len(pending_ids)])
    ]
    return [batch for batch in batches if batch] or ([] if table.exists else [[]])
