"""Command-line runner for query functions that take ``(spark, folder)``."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panewise.cli import setting


def run_command(
    queries: Sequence[Callable[[SparkSession, str], DataFrame]],
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run a query and write a new Parquet table. Its name is required if there are several."""
    queries_by_name = {query.__name__: query for query in queries}
    parser = ArgumentParser(description=description)
    if len(queries_by_name) > 1:
        parser.add_argument(
            "query",
            choices=queries_by_name,
            metavar="query",
            help="one of: %(choices)s",
        )
    parser.add_argument("folder", help="folder with the stored tables")
    parser.add_argument("output", help="new Parquet table for the result")
    parser.add_argument(
        "--conf", type=setting, action="append", help="Spark setting, name=value"
    )
    parser.set_defaults(query=queries[0].__name__, conf=[])
    args = parser.parse_args(argv)
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = SparkSession.builder.config(map=spark_conf).getOrCreate()
    queries_by_name[args.query](spark, args.folder).write.parquet(args.output)
