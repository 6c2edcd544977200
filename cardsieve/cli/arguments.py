"""Arguments shared by the CLI subcommands."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.logistic import DEFAULT_MODEL_NAME
from cardsieve.operators.browse import ROWS_PER_PAGE

Command = Callable[[SparkSession, Namespace], DataFrame | str]

_POSITIONAL_ARGS = {
    "store": "the folder of the dataset store",
    "dataset": "a dataset's id",
    "source": "a CSV file, or a folder of parts with one header",
    "pattern": "a path or quoted glob pattern of CSV files",
    "name": "the dataset's name",
    "models": "the folder of saved models, or of a Spark ML PipelineModel",
    "month": "a month, written MM-yyyy",
    "test_from": "the first day of the test period, written yyyy-MM-dd",
    "reports": "a Parquet table of label reports",
    "data_dir": "the folder of input tables",
    "destination": "the folder that the job keeps its tables in",
    "table": "one of the tables under a job's destination",
}


def add_command(
    subparsers: Action, name: str, handler: Command, *positionals: str
) -> ArgumentParser:
    """Register the subcommand ``name``, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    add_positional_args(parser, *positionals)
    return parser


def add_positional_args(parser: ArgumentParser, *names: str) -> None:
    """Add the shared positional arguments listed in ``names``."""
    for name in names:
        parser.add_argument(
            name, type=int if name == "dataset" else str, help=_POSITIONAL_ARGS[name]
        )


def add_model_name_arg(parser: ArgumentParser) -> None:
    """Add the ``--model`` option for selecting a saved model."""
    parser.add_argument(
        "--model", default=DEFAULT_MODEL_NAME, help="default: %(default)s"
    )


def add_multiline_arg(parser: ArgumentParser) -> None:
    """Add the ``--multiline`` flag for CSV records that span multiple lines."""
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )


def add_browse_args(parser: ArgumentParser) -> None:
    """Add the customer and month filters and the pagination options."""
    parser.add_argument("--customer", help="only this customer's rows")
    parser.add_argument("--month", metavar="MM-yyyy", help="only this month's rows")
    parser.add_argument("--start", type=int, default=0, help="rows to skip")
    parser.add_argument(
        "--length", type=int, default=ROWS_PER_PAGE, help="rows on the page"
    )
