"""Run one corpus query: ``python -m tillboard.llm QUERY --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillboard.llm import queries
from tillboard.session import build_session

QUERIES = [
    queries.benchmark_overlap,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.page_languages,
    queries.personal_data,
    queries.repeated_passages,
    queries.token_counts,
    queries.toxicity_scores,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="tillboard.llm")
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        options = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        options.add_argument(
            "--source", required=True, help="folder with the corpus tables"
        )
        options.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        options.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
