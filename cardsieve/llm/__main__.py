"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardsieve.llm import queries
from cardsieve.session import build_session

_QUERIES = (
    queries.language_id,
    queries.quality_rules,
    queries.toxicity,
    queries.pii_pseudonyms,
    queries.simhash_dedup,
    queries.suffix_array_dedup,
    queries.line_dedup,
    queries.decontamination,
    queries.source_mix,
    queries.token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m cardsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
