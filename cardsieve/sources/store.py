"""The dataset store: a metadata table and a data table partitioned by dataset and month."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.expressions import all_of
from cardsieve.schema import TABLE_SCHEMAS, TRANSACTION_TYPES
from cardsieve.sources.layouts import (
    STANDARD_VALUES_COLUMN,
    as_transactions,
    numeric_column,
    standard_column,
)
from cardsieve.sources.tables import create_empty_df, create_small_df
from cardsieve.sources.versioned import VersionedTable

_RECORD_SCHEMA = f"{TABLE_SCHEMAS['dataset_records']}, file_stamp string, header_line string, location string"
_EMPTY_DATASET_SCHEMA = "row_id bigint, dataset_id bigint, tx_month string"
_LOCATION_PROPERTY = "cardsieve.location"


class UnknownDatasetError(LookupError):
    """Raised when the store has no metadata record for a dataset."""


class DatasetStore:
    """Stores datasets under ``path``, each with a name, a description and its source schema.

    A dataset exists if and only if it has a metadata record. Rows are written before the record and
    deleted after it, so a failure in between leaves only orphaned rows, which are invisible to
    readers and are replaced or purged on rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.records = VersionedTable(spark, f"{path}/records")
        self.rows = VersionedTable(
            spark, f"{path}/rows", partition_by=["dataset_id", "tx_month"]
        )

    @property
    def dataset_ids(self) -> set[int]:
        """The IDs of all datasets that have a metadata record."""
        return set(self.records.notes.get("dataset_ids", ()))

    @property
    def next_id(self) -> int:
        """The next available dataset ID. IDs of deleted datasets are never reused."""
        return self.records.notes.get("next_id", 1)

    @property
    def next_row_id(self) -> int:
        """The starting ``row_id`` for the next load, which keeps row IDs unique across files."""
        return self.rows.notes.get("next_row_id", 0)

    def dataset(self, dataset_id: int) -> DataFrame:
        """Read a dataset's source columns, plus ``row_id``, ``dataset_id`` and ``tx_month``."""
        if dataset_id not in self.dataset_ids:
            raise UnknownDatasetError(f"there is no dataset {dataset_id}")
        return self.by_layout([dataset_id])[dataset_id,].drop(STANDARD_VALUES_COLUMN)

    def by_layout(
        self, dataset_ids: Iterable[int] | None = None
    ) -> dict[tuple, DataFrame]:
        """Read the given datasets (default: all) into one DataFrame per distinct schema."""
        if not (self.records.exists or self.rows.exists):
            raise FileNotFoundError(f"no table at {self.records.path}")
        ids_by_schema = defaultdict(list)
        for dataset_id in sorted(
            self.dataset_ids if dataset_ids is None else dataset_ids
        ):
            ids_by_schema[self.rows.notes["schemas"][str(dataset_id)]].append(
                dataset_id
            )
        return {
            tuple(ids): self.rows.read(ids, StructType.fromJson(json.loads(schema)))
            for schema, ids in ids_by_schema.items()
        }

    def transactions(
        self, dataset_ids: Iterable[int] | None = None, features: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given datasets (default: all) with the standard transaction schema.

        Model ``features`` that are non-standard numeric columns in any dataset are also included,
        and are null for datasets that lack them.
        """
        dfs = list(self.by_layout(dataset_ids).values())
        dfs = dfs or [
            create_empty_df(self.spark, StructType.fromDDL(_EMPTY_DATASET_SCHEMA))
        ]
        numeric_features = [
            name
            for name in features
            if name.lower() not in TRANSACTION_TYPES
            if any(numeric_column(df, name) is not None for df in dfs)
        ]
        return reduce(
            DataFrame.union, (as_transactions(df, numeric_features) for df in dfs)
        )

    def find(self, **filters: str | None) -> int | None:
        """Return the ID of a dataset whose metadata record matches all ``filters``, or None."""
        if not self.records.exists:
            return None
        condition = all_of(
            F.col(name).eqNullSafe(value) for name, value in filters.items()
        )
        record = self.records.read().filter(condition).first()
        return record.dataset_id if record else None

    def add(
        self,
        records_df: DataFrame,
        dfs: Mapping[Collection[int], DataFrame],
        next_row_id: int = 0,
    ) -> None:
        """Write the data in ``dfs``, then the metadata in ``records_df`` with ``location`` added.

        ``dfs`` maps the IDs of datasets that share a schema to a DataFrame of their rows, which
        must include ``tx_month``.
        """
        schemas = {
            dataset_id: df.schema.json()
            for ids, df in dfs.items()
            for dataset_id in ids
        }
        if duplicate_ids := schemas.keys() & self.dataset_ids:
            raise ValueError(f"datasets {sorted(duplicate_ids)} are stored already")
        if dfs:
            # The writer sorts by partition anyway. Also sorting by customer enables data skipping.
            sorted_dfs = [
                df.sortWithinPartitions(
                    *self.rows.partition_by, standard_column(df, "customer_id")
                )
                for df in dfs.values()
            ]
            self.rows.replace_partitions(
                sorted_dfs,
                schemas,
                schemas=self.rows.notes.get("schemas", {})
                | {str(k): schemas[k] for k in schemas},
                next_row_id=max(next_row_id, self.next_row_id),
            )
        elif self.records.exists:
            return
        locations_df = create_small_df(
            self.spark,
            [
                {"dataset_id": int(dataset_id), "location": partition_dir}
                for dataset_id, partition_dir in self.rows.partition_folders().items()
            ],
            "dataset_id bigint, location string",
        )
        new_df = records_df.join(locations_df, "dataset_id", "left")
        existing_df = self.records.read_like(
            create_small_df(self.spark, [], _RECORD_SCHEMA)
        )
        self._set_records(
            existing_df.unionByName(new_df, allowMissingColumns=True),
            {*self.dataset_ids, *schemas},
        )

    def delete(self, dataset_id: int) -> bool:
        """Delete a dataset's catalog tables and metadata record, then purge all orphaned rows.

        Returns whether the dataset had a metadata record.
        """
        had_record = dataset_id in self.dataset_ids
        if had_record:
            for table_name in self._catalog_tables().get(str(dataset_id), ()):
                self._unregister(dataset_id, table_name)
            remaining_df = self.records.read().filter(F.col("dataset_id") != dataset_id)
            self._set_records(remaining_df, self.dataset_ids - {dataset_id})
        self.rows.drop_partitions(
            set(map(int, self.rows.partition_folders())) - self.dataset_ids
        )
        return had_record

    def register(self, dataset_id: int, table_name: str) -> DataFrame:
        """Register a dataset as an external Spark table, dropped when the dataset is deleted."""
        schema = self.dataset(dataset_id).drop("dataset_id").schema
        record = self.records.read().filter(F.col("dataset_id") == dataset_id).first()
        if record.location is None:
            raise ValueError(
                f"dataset {dataset_id} has no rows, and so no folder to register"
            )
        if "." not in table_name:
            table_name = f"{self.spark.catalog.currentDatabase()}.{table_name}"
        # Commit the name first, so a failure cannot leave a table that deletion would miss.
        tables = self._catalog_tables()
        tables[str(dataset_id)] = [*tables.get(str(dataset_id), ()), table_name]
        self.records.replace(self.records.read(), catalog_tables=tables)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
            "PARTITIONED BY (tx_month) LOCATION :location COMMENT :comment "
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = :location)",
            {
                "name": table_name,
                "location": record.location,
                "comment": record.description or "",
            },
        )
        self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name)

    def _catalog_tables(self) -> dict[str, list[str]]:
        return dict(self.records.notes.get("catalog_tables", {}))

    def _unregister(self, dataset_id: int, table_name: str) -> None:
        """Drop the catalog table, unless its name has since been reused for another table."""
        if self.spark.catalog.tableExists(table_name):
            sql_args = {"name": table_name}
            properties = self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", sql_args
            ).collect()
            if (
                _LOCATION_PROPERTY,
                self.rows.partition_folders()[str(dataset_id)],
            ) in properties:
                self.spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)

    def _set_records(self, records_df: DataFrame, dataset_ids: Iterable[int]) -> None:
        ids = sorted(dataset_ids)
        next_id = max([self.next_id, *(dataset_id + 1 for dataset_id in ids)])
        self.records.replace(records_df.coalesce(1), dataset_ids=ids, next_id=next_id)
