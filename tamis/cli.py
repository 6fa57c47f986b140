"""Command-line interface for listing, describing and running reports and jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tamis.catalog import SUBJECTS, get_jobs
from tamis.session import build_session
from tamis.sources.tables import Output


def run(
    spark: SparkSession, name: str, source: str, output: str, options: Mapping[str, Any]
) -> DataFrame:
    """Run a job, or write a report to the table ``name``, and return the main output table."""
    job = get_jobs()[name]
    parameters = inspect.signature(job).parameters
    path_kwargs = {key: output for key in ("output", "store") if key in parameters}
    result = job(spark, source, **{**path_kwargs, **options})
    return (
        result
        if "output" in parameters
        else Output(spark, output).publish(name, result)
    )


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamis", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all reports and jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what one does, and its options"
    )
    describe_parser.add_argument("name", choices=get_jobs(), metavar="NAME")
    run_parser = subparsers.add_parser("run", help="run some, in the order given")
    run_parser.add_argument("names", nargs="+", choices=get_jobs(), metavar="NAME")
    run_parser.add_argument(
        "--input", required=True, help="the folder of the raw tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the results"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the jobs; the value is JSON or plain text",
    )
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]


def _print_job_list() -> None:
    for subject in SUBJECTS:
        print(_get_doc_summary(subject))
        for name in subject.__all__:
            print(f"  {name:<32}{_get_doc_summary(getattr(subject, name))}")


def _print_job_description(name: str) -> None:
    job = get_jobs()[name]
    print(inspect.getdoc(job))
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name not in ("spark", "source", "output", "store"):
            print(f"  --set {parameter.name}=...  (default: {parameter.default!r})")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        return _print_job_list()
    if args.command == "describe":
        return _print_job_description(args.name)
    options = dict(args.options)
    for name in args.names:
        if (
            unknown := options.keys()
            - inspect.signature(get_jobs()[name]).parameters.keys()
        ):
            parser.error(f"{name} has no option {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    for name in args.names:
        print(
            f"{name}: {run(spark, name, args.input, args.output, options).count()} rows"
        )
