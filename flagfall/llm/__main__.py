"""Run a corpus query from the command line and write the full result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flagfall.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m flagfall.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = commands.add_parser(name, help=query.__doc__.splitlines()[0])
            command.add_argument(
                "--data",
                required=True,
                help="folder of the tables, each named <table>.parquet",
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("flagfall")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
