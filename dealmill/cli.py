"""Command-line interface with one subcommand per job. Options are generated from each job's function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from dealmill.jobs import JOBS, TOPICS
from dealmill.session import build_session
from dealmill.sources.remote import details_by_call, pages_by_call, photos_by_call
from dealmill.sources.tables import open_tables

# Maps a parameter's type annotation to its argparse type converter and metavar.
_OPTION_TYPES: dict[str, tuple[Callable[[str], object], str | None]] = {
    "str": (str, None),
    "int": (int, "N"),
    "float": (float, "NUMBER"),
    "date": (date.fromisoformat, "DATE"),
    "datetime": (datetime.fromisoformat, "TIME"),
    "Mapping[str, str]": (json.loads, "JSON"),
    **dict.fromkeys(
        ["PageSource", "DetailSource", "PhotoSource"],
        (pkgutil.resolve_name, "MODULE:FUNCTION"),
    ),
}
# Maps a parameter name to the factory that wraps a user-supplied fetch function as a source.
_SOURCES = {
    "page_source": pages_by_call,
    "detail_source": details_by_call,
    "photo_source": photos_by_call,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "jobs":
        print(describe_jobs())
        return
    spark = SparkSession.getActiveSession() or build_session()
    if command == "tables":
        print(describe_tables(spark, **options))
        return
    output_path = options.pop("save")
    num_rows = options.pop("show")
    concurrency = options.pop("concurrency", None)
    sources = {
        name: factory(options[name], concurrency)
        for name, factory in _SOURCES.items()
        if name in options
    }
    result_df = JOBS[command](spark, **options | sources)
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealmill",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from FILE, one per line.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser("jobs", help="List the jobs.")
    tables_parser = subparsers.add_parser(
        "tables", help="Show the tables at a location, with their columns and folders."
    )
    tables_parser.add_argument("location")
    tables_parser.add_argument("--version", type=int, help="default: the latest")

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = inspect.signature(job).parameters
        for parameter in list(parameters.values())[1:]:
            _add_option(job_parser, parameter)
        if parameters.keys() & _SOURCES.keys():
            job_parser.add_argument(
                "--concurrency",
                metavar="N",
                type=int,
                default=8,
                help="tasks that fetch at once",
            )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        job_parser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="otherwise print so many of its rows",
        )
    return parser


def describe_jobs() -> str:
    """List the jobs by topic, each with the first line of its docstring."""
    lines = []
    for topic, jobs in TOPICS.items():
        lines += [
            topic,
            *[
                f"  {job.__name__:27}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ],
        ]
    return "\n".join(lines)


def describe_tables(
    spark: SparkSession, location: str, version: int | None = None
) -> str:
    """List the schema and data directories of each table at the given version."""
    tables = open_tables(spark, location, version)
    lines = [f"{tables.location} version {tables.version}"]
    for name in sorted(tables.names()):
        lines += [
            "",
            name,
            *[f"  {column} {data_type}" for column, data_type in tables[name].dtypes],
        ]
        lines += [f"  in {folder}" for folder in tables.folders(name)]
    return "\n".join(lines)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation.removesuffix(" | None")
    if parameter.name == "source":
        parser.add_argument("source", help="location of the input tables")
    elif annotation == "bool":
        parser.add_argument(flag, action="store_true")
    else:
        converter, metavar = _OPTION_TYPES[annotation]
        required = parameter.default is parameter.empty
        help_text = (
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            required=required,
            default=argparse.SUPPRESS,
            help=help_text,
        )
