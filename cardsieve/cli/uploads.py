"""Commands for inspecting CSV files before ingestion."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cli.arguments import add_command, add_multiline_arg, add_browse_args
from cardsieve.jobs.ingest import quarantine_bad_lines
from cardsieve.operators.browse import browse, match_summary, paginate
from cardsieve.operators.uploads import (
    infer_column_types,
    profile_uploads,
    validate_uploads,
)
from cardsieve.sources.csv_files import FILE_ORDER, read_transactions, with_file_order
from cardsieve.sources.uploads import Uploads, read_csv_uploads, build_submissions


def add_commands(subparsers: Action) -> None:
    """Register the CSV inspection subcommands."""
    add_multiline_arg(add_command(subparsers, "validate", _validate, "pattern"))
    add_multiline_arg(add_command(subparsers, "columns", _list_columns, "pattern"))
    add_multiline_arg(add_command(subparsers, "profile-csv", _profile, "pattern"))
    add_multiline_arg(
        add_command(subparsers, "quarantine", _quarantine, "pattern", "destination")
    )
    browse_csv = add_command(subparsers, "browse-csv", _browse, "source")
    add_browse_args(browse_csv)
    add_multiline_arg(browse_csv)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Say what each CSV file's header lacks, and whether it can be browsed and scored."""
    uploads = _read_uploads(spark, args)
    return _with_file_names(uploads, validate_uploads(uploads))


def _list_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each CSV file's columns, with the type that all their values fit."""
    uploads = _read_uploads(spark, args)
    return _with_file_names(uploads, infer_column_types(uploads), "column_no")


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each CSV file's shape, labels, class balance and null check."""
    uploads = _read_uploads(spark, args)
    return _with_file_names(uploads, profile_uploads(uploads))


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the files' good lines as typed rows, set the bad ones aside and show them."""
    uploads = _read_uploads(spark, args)
    return _with_file_names(
        uploads, quarantine_bad_lines(uploads, args.destination).bad, "line_id"
    )


def _browse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of a CSV file, with the match count and the fraud split."""
    df = with_file_order(
        read_transactions(spark, args.source, multiline=args.multiline)
    )
    matches = browse(df, args.customer, args.month)
    page = paginate(matches, FILE_ORDER, args.start, args.length)
    match_summary(matches).show()
    return page.drop(*FILE_ORDER)


def _read_uploads(spark: SparkSession, args: Namespace) -> Uploads:
    return read_csv_uploads(
        spark, build_submissions(spark, args.pattern, args.multiline)
    )


def _with_file_names(uploads: Uploads, result: DataFrame, *sort_cols: str) -> DataFrame:
    joined = uploads.forms.select("upload_id", "file_name").join(result, "upload_id")
    return joined.orderBy("upload_id", *sort_cols)
