"""Commands for the dataset store and its derived tables."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cli.arguments import add_command, add_multiline_arg, add_browse_args
from cardsieve.jobs.describe import describe_columns, profile_store
from cardsieve.jobs.export import export_month_csv
from cardsieve.jobs.ingest import ingest_dataset
from cardsieve.jobs.merge import copy_for_labelling, merge_late_labels, merge_reuploads
from cardsieve.operators.browse import browse, match_summary, paginate
from cardsieve.operators.profile import dataset_catalog
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.versioned import VersionedTable


def add_commands(subparsers: Action) -> None:
    """Register the dataset subcommands."""
    ingest = add_command(subparsers, "ingest", _ingest, "store", "source", "name")
    ingest.add_argument("--description")
    add_multiline_arg(ingest)
    add_command(subparsers, "datasets", _list_datasets, "store")
    add_command(subparsers, "profile", _profile, "store")
    add_command(subparsers, "describe", _describe, "store")
    add_browse_args(add_command(subparsers, "browse", _browse, "store", "dataset"))
    add_command(subparsers, "export", _export, "store", "month", "destination")
    add_command(subparsers, "merge", _merge, "store", "destination")
    add_command(
        subparsers, "label", _apply_late_labels, "store", "reports", "destination"
    )
    add_command(subparsers, "delete", _delete, "store", "dataset")
    add_command(subparsers, "compact", _compact, "table")


def _ingest(spark: SparkSession, args: Namespace) -> str:
    """Store a CSV file, or a folder of parts, as a named dataset."""
    dataset_id = ingest_dataset(
        spark, args.source, args.store, args.name, args.description, args.multiline
    )
    return f"stored as dataset {dataset_id}"


def _list_datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored datasets."""
    store = DatasetStore(spark, args.store)
    return dataset_catalog(store.records.read(), store.transactions())


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every dataset's shape, labels, class balance and null check."""
    return profile_store(DatasetStore(spark, args.store))


def _describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each dataset's own columns with their types, nulls, distinct values and means."""
    return describe_columns(DatasetStore(spark, args.store)).orderBy(
        "dataset_id", "column_no"
    )


def _browse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of a dataset, with the match count and the fraud split."""
    dataset = DatasetStore(spark, args.store).dataset(args.dataset)
    matches = browse(dataset, args.customer, args.month)
    page = paginate(matches, ["row_id"], args.start, args.length)
    match_summary(matches).show()
    return page.drop("row_id", "dataset_id")


def _export(spark: SparkSession, args: Namespace) -> str:
    """Export one month of all datasets as CSV files, and name their folder."""
    export_month_csv(
        DatasetStore(spark, args.store).transactions(), args.month, args.destination
    )
    return args.destination


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new datasets into a table of each transaction's latest version."""
    return merge_reuploads(
        DatasetStore(spark, args.store).transactions(), args.destination
    )


def _apply_late_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply later verdicts to a copy of the stored rows, and show those whose label changed."""
    table = copy_for_labelling(
        DatasetStore(spark, args.store).transactions(), args.destination
    )
    return merge_late_labels(table, spark.read.parquet(args.reports)).filter("changed")


def _delete(spark: SparkSession, args: Namespace) -> str:
    """Delete a dataset, and list the folders that the store no longer uses."""
    store = DatasetStore(spark, args.store)
    status = "deleted" if store.delete(args.dataset) else "has no record"
    return "\n".join([f"dataset {args.dataset} {status}", *store.rows.unused_folders()])


def _compact(spark: SparkSession, args: Namespace) -> str:
    """Merge the small files of a stopped stream's table, and list the folders it no longer uses."""
    table = VersionedTable(spark, args.table)
    table.compact()
    return "\n".join(table.unused_folders())
