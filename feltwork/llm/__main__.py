"""Run a corpus query and write its result: ``python -m feltwork.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feltwork.llm.queries import QUERIES
from feltwork.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="feltwork.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet and the other tables that the query reads",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    queries[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
