"""Store, browse, profile and score payment-card transactions on Spark."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardsieve.cli import datasets, models, queries, uploads
from cardsieve.session import build_session
from cardsieve.sources.store import UnknownDatasetError

# Spark raises AnalysisException for a missing path, existing output directory or unknown column.
_USER_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    UnknownDatasetError,
    AnalysisException,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument("--verbose", action="store_true", help="log each step of a job")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (uploads, datasets, models, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        _output_result(
            args.run(SparkSession.getActiveSession() or build_session(), args), args
        )
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: DataFrame | str, args: argparse.Namespace) -> None:
    if isinstance(result, str):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
