"""Versioned Parquet tables with atomic commits, used to store job state.

Overwriting a Parquet folder in place loses the old rows if the job fails midway. Instead, Spark
always writes to a new folder, and a small JSON manifest, committed last, lists the active folders::

    table/write=w3f9c.../tx_month=01-2025/part-00000.parquet
    table/_versions/000000000007.json

The manifest also stores job metadata (``notes``), such as the batches applied so far. Committing it
atomically with the data makes restarts idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.expressions import column_named
from cardsieve.session import run_concurrently
from cardsieve.sources import files
from cardsieve.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

WRITE_PREFIX = "write="
FOLDERS_PER_MERGE = 8

Rewrite = Callable[[DataFrame], DataFrame]

# Repeated in a write folder's name once per compaction of its rows, giving its compaction level.
_MERGED = "m"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_partition_value(value: object) -> str:
    """Format ``value`` as a partition string, using the Hive default partition for nulls."""
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _count_merges(folder: str) -> int:
    return folder.partition("/")[0].count(_MERGED)


class VersionedTable:
    """A versioned table at ``path``. *Partitions* are values of the first ``partition_by`` column.

    An existing table stores its partitioning in the manifest, so readers need only the path.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._latest_version()
        if self.exists:
            self._state = json.loads(
                files.read_text(spark, self._full(self._version_file()))
            )
        else:
            self._state = {
                "partition_by": list(partition_by),
                "folders": [],
                "notes": {},
            }
        self._made: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether at least one version has been committed."""
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """The job metadata committed with the data."""
        return self._state["notes"]

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return self._state["partition_by"]

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [self._full(folder) for folder in self._state["folders"]]

    def partition_folders(self) -> dict[str, str]:
        """Map each partition value, as a string, to its most recently written folder."""
        return {
            _parse_partition_value(folder): self._full(folder)
            for folder in self._state["folders"]
        }

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in ``df``."""
        counts_df = df.groupBy(F.col(self.partition_by[0]).cast("string")).count()
        return {
            format_partition_value(value): n_rows
            for value, n_rows in counts_df.collect()
        }

    def read(
        self,
        partitions: Iterable[object] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read all or selected partitions, using the last written schema by default."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        folders = self._state["folders"] if partitions is None else self._in(partitions)
        return self._load(folders, schema)

    def read_like(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but a missing table reads as empty, with the schema of ``df``."""
        return (
            self.read(partitions)
            if self.exists
            else create_empty_df(self.spark, df.schema)
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self._load(self._state["added"])

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self._write(df), self._state["folders"], df.schema, notes)

    def append(self, df: DataFrame, merge: Rewrite | None = None, **notes: Any) -> None:
        """Compact small folders from earlier appends using ``merge``, then append ``df``.

        Compaction is tiered: only folders at the same level are merged, so a row is rewritten
        once each time the number of appends grows by a factor of ``FOLDERS_PER_MERGE``.
        """
        while to_compact := self._due_for_merging():
            merged_df = (merge or self._rebalanced)(self._load(to_compact))
            self._publish(
                self._write(merged_df, _count_merges(to_compact[0]) + 1),
                to_compact,
                merged_df.schema,
                {},
            )
        self._publish(self._write(df), [], df.schema, notes)

    def replace_partitions(
        self,
        data: DataFrame | list[DataFrame],
        partitions: Iterable[object],
        **notes: Any,
    ) -> None:
        """Drop ``partitions``, including any with no rows in ``data``, and add ``data``.

        Multiple DataFrames are written concurrently and may differ in their non-partition columns.
        """
        dfs = data if isinstance(data, list) else [data]
        added = sum(run_concurrently(self.spark, self._write, dfs), [])
        self._publish(added, self._in(partitions), dfs[-1].schema, notes)

    def drop_partitions(self, partitions: Iterable[object]) -> None:
        """Drop ``partitions`` without reading or rewriting any rows."""
        dropped = self._in(partitions)
        if dropped:
            self._publish([], dropped, StructType.fromJson(self._state["schema"]), {})
            self._remove_own(keep=[*self._state["folders"], self._version_file()])

    def compact(self) -> None:
        """Rewrite the entire table into reasonably sized files."""
        self.replace(self._rebalanced(self.read()))

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier or interrupted runs, which readers no longer see.

        A job deletes only folders it wrote itself; these are left to the owner's retention policy.
        """
        write_dirs = [
            n
            for n in files.list_names(self.spark, self.path)
            if n.startswith(WRITE_PREFIX)
        ]
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return [
            self._full(folder)
            for folder in sorted(all_folders - set(self._state["folders"]))
        ]

    def _full(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, self._full("_versions"))
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(versions, default=0)

    def _version_file(self, step: int = 0) -> str:
        return f"_versions/{self.version + step:012d}.json"

    def _in(self, partitions: Iterable[object]) -> list[str]:
        requested = {format_partition_value(value) for value in partitions}
        return [
            folder
            for folder in self._state["folders"]
            if _parse_partition_value(folder) in requested
        ]

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = files.list_names(self.spark, self._full(write_dir))
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _due_for_merging(self) -> list[str]:
        """Return the lowest-level folders among (level, partition) groups big enough to compact."""
        groups = defaultdict(list)
        for folder in self._state["folders"]:
            groups[_count_merges(folder), folder.partition("/")[2]].append(folder)
        candidates = sum(
            (group for group in groups.values() if len(group) >= FOLDERS_PER_MERGE), []
        )
        min_level = min(map(_count_merges, candidates), default=0)
        return [folder for folder in candidates if _count_merges(folder) == min_level]

    def _load(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(self._state["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._full, folders))
        return df.select(*map(column_named, schema.names))

    def _write(self, df: DataFrame, compaction_level: int = 0) -> list[str]:
        write_dir = f"{WRITE_PREFIX}{_MERGED * compaction_level}w{uuid.uuid4().hex}"
        df.write.partitionBy(self.partition_by).parquet(self._full(write_dir))
        folders = self._folders_of(write_dir)
        self._made.update([write_dir, *folders])
        return folders

    def _publish(
        self,
        added: list[str],
        dropped: list[str],
        schema: StructType,
        notes: Mapping[str, Any],
    ) -> None:
        if self._latest_version() != self.version:
            raise FileExistsError(f"{self.path} was changed by another job")
        previous_paths = [*self._state["folders"], self._version_file()]
        manifest = {
            **self._state,
            "schema": schema.jsonValue(),
            "folders": sorted(set(self._state["folders"]) - set(dropped)) + added,
            "added": added,
            "notes": {**self.notes, **notes},
        }
        version_file = self._version_file(step=1)
        files.publish_text(self.spark, self._full(version_file), json.dumps(manifest))
        self._made.add(version_file)
        self._state, self.version = manifest, self.version + 1
        logger.info("%s is at version %d %s", self.path, self.version, dict(notes))
        # Retain the previous version for queries that are still reading it.
        self._remove_own(keep=[*previous_paths, *added, version_file])

    def _remove_own(self, keep: Iterable[str]) -> None:
        """Delete obsolete paths written by this instance. No other paths are ever deleted."""
        retained_paths = {
            name for path in keep for name in (path, path.partition("/")[0])
        }
        for stale_path in self._made - retained_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._full(stale_path)
            )
            file_system.delete(hadoop_path, True)
            self._made.discard(stale_path)
