"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirelake.llm import queries
from hirelake.session import build_session

QUERIES = dict(
    inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, metavar="FOLDER", help="new folder for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
