"""The command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import Job, discover_jobs, purpose
from starloom.operators.frames import union_by_name
from starloom.plans.bronze import extract_paths
from starloom.plans.refresh import build_warehouse
from starloom.plans.schemas import BRONZE_SCHEMAS
from starloom.plans.views import query_warehouse
from starloom.quality.suites import GOLD_RESULTS_TABLE, SILVER_RESULTS_TABLE
from starloom.session import build_session
from starloom.sources.extracts import validate_extract, read_line_stream
from starloom.sources.layers import Warehouse
from starloom.streaming.replay import BATCH_OPTIONS
from starloom.streaming.sales import start_sales_files

Command = Callable[[SparkSession, argparse.Namespace], int]

# The exit code of a command that ran well but gave a failing verdict; errors exit with 1 or 2.
EXIT_CHECK_FAILED = 3

# How the text of a job's parameter is read, by the type that the job declares for it.
_CONVERTERS = {
    "datetime | None": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "bool": json.loads,
}


def _assignment(text: str) -> tuple[str, str]:
    name, is_assigned, value = text.partition("=")
    if not is_assigned:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _get_exit_code(verdicts: DataFrame) -> int:
    has_failure = (
        "status" in verdicts.columns
        and not verdicts.filter("status = 'fail'").isEmpty()
    )
    return EXIT_CHECK_FAILED if has_failure else 0


def _parse_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    given = dict(args.set) | (
        {"warehouse_dir": args.warehouse} if args.warehouse else {}
    )
    if unknown := given.keys() - parameters.keys():
        raise SystemExit(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    return {
        name: _CONVERTERS.get(parameters[name].annotation, str)(text)
        for name, text in given.items()
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild a warehouse from a folder of CSV files, and show the verdicts of its checks."""
    options = {"files": dict(args.file), "strict": args.strict, "resume": args.resume}
    build_warehouse(
        spark, args.extracts, args.warehouse, args.as_of or datetime.now(), **options
    )
    quality = Warehouse(spark, args.warehouse).quality
    verdicts = union_by_name(
        [quality.read(SILVER_RESULTS_TABLE), quality.read(GOLD_RESULTS_TABLE)]
    )
    _write_or_show(verdicts, args)
    return _get_exit_code(verdicts)


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Judge each CSV file in a folder against its table's schema, without loading anything."""
    verdicts = union_by_name(
        validate_extract(spark, table, path, BRONZE_SCHEMAS[table])
        for table, path in extract_paths(args.extracts, dict(args.file)).items()
    )
    _write_or_show(verdicts, args)
    return _get_exit_code(verdicts)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one job on a warehouse or on a folder of Parquet tables."""
    job = discover_jobs()[args.job]
    result = job(spark, args.source, **_parse_job_arguments(job, args))
    _write_or_show(result, args)
    return _get_exit_code(result)


def sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer a Spark SQL query on a warehouse, whose tables are named like gold.fact_sales."""
    _write_or_show(*query_warehouse(spark, args.warehouse, args.query), args)
    return 0


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append the sales CSV files that are new in a folder to the cleansed sales, each once."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox, **BATCH_OPTIONS)
    start_sales_files(lines, warehouse, interval=args.every).awaitTermination()
    return 0


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rewrite tables that increments have scattered, and list the paths no longer in use."""
    for layer in Warehouse(spark, args.warehouse).layers:
        layer.compact()
        for path in layer.unused_paths():
            print(path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--memory", help="the memory of a local master, such as 8g")
    pairs = {"action": "append", "type": _assignment, "default": []}
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="override a Spark setting", **pairs
    )
    commands = parser.add_subparsers(required=True, dest="name")
    commands.add_parser("jobs", help="List the jobs that can be run.")

    results = argparse.ArgumentParser(add_help=False)
    results.add_argument("--output", help="write the result to this new Parquet folder")
    results.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )
    extracts = argparse.ArgumentParser(add_help=False)
    extracts.add_argument(
        "extracts", help="a folder with a subfolder of CSV files per raw table"
    )
    extracts.add_argument(
        "--file", metavar="TABLE=PATH", help="another place in it", **pairs
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the folder of the warehouse")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    refreshing = add(refresh, extracts, warehouse, results)
    refreshing.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time; default now"
    )
    refreshing.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    refreshing.add_argument(
        "--resume", action="store_true", help="finish a run that stopped"
    )
    add(validate, extracts, results)
    running = add(run, results)
    running.add_argument("job", choices=discover_jobs(), metavar="job")
    running.add_argument(
        "source", help="a warehouse, or a folder of NAME.parquet tables"
    )
    running.add_argument(
        "--warehouse", help="where the job stores its tables, if it stores any"
    )
    running.add_argument(
        "--set", metavar="NAME=VALUE", help="a parameter of the job", **pairs
    )
    add(sql, warehouse, results).add_argument("query")
    watching = add(watch, warehouse)
    watching.add_argument("inbox", help="the folder in which the files arrive")
    watching.add_argument(
        "--every", help='keep running, and look this often, such as "1 minute"'
    )
    add(compact, warehouse)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.name == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{purpose(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    active = SparkSession.getActiveSession()
    return args.command(
        active or build_session(args.master, dict(args.conf), args.memory), args
    )
