"""Apply one operator to a folder of corpus tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from fleetframe.llm import queries
from fleetframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="fleetframe.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](build_session(args.master), args.data_dir)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
