"""Run corpus queries and write each result to a Parquet table named after the query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tamis.llm.queries import QUERIES
from tamis.session import build_session
from tamis.sources.tables import Output


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected queries."""
    queries = {query.__name__: query for query in QUERIES}
    help_lines = (
        f"  {name:<24}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="tamis.llm",
        description=__doc__,
        epilog="\n".join(["queries:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("names", nargs="+", choices=queries, metavar="NAME")
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="the folder for the results")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    for name in args.names:
        accepts_output = "output" in inspect.signature(queries[name]).parameters
        paths = [args.input, args.output] if accepts_output else [args.input]
        result_df = Output(spark, args.output).publish(
            name, queries[name](spark, *paths)
        )
        print(f"{name}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
