"""Commands that run the predefined queries and streaming jobs on a directory of input tables."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cli.arguments import add_command, add_positional_args
from cardsieve.plans import streams
from cardsieve.plans.catalog import all_queries, get_module_queries


def add_commands(subparsers: Action) -> None:
    """Register the query and stream subcommands."""
    query = add_command(subparsers, "query", _query)
    query.add_argument(
        "query", choices=all_queries(), metavar="query", help="%(choices)s"
    )
    add_positional_args(query, "data_dir")
    stream = add_command(subparsers, "stream", _stream)
    stream.add_argument(
        "job", choices=get_module_queries(streams), metavar="job", help="%(choices)s"
    )
    add_positional_args(stream, "data_dir", "destination")
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "1 minute"'
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    return all_queries()[args.query](spark, args.data_dir)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job from where it last stopped, by default until it has caught up."""
    job = get_module_queries(streams)[args.job]
    return job(spark, args.data_dir, streams.RunConfig(args.destination, args.every))
