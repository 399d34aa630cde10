"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW, REFRESH_INTERVAL
from tillhouse.functions.dates import utc_now
from tillhouse.session import build_session
from tillhouse.sql_views import register_views
from tillhouse.streaming.running import AUTO, ReferenceTime

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans.ingest",
    "plans.staging",
    "streaming",
    "streaming.views",
    "plans.marts",
    "plans.history",
    "plans.quality",
    "plans.sales",
    "plans.customers",
    "plans.web",
    "plans.learning",
)

# Pass this instead of a timestamp to use the current time. Streams re-evaluate it per micro-batch.
CLOCK = "clock"


def discover_jobs(packages: Sequence[str] = _JOB_PACKAGES) -> dict[str, Job]:
    """Return the jobs in ``packages``, keyed by name. Defaults to the warehouse jobs."""
    modules = (import_module(f"tillhouse.{package}.jobs") for package in packages)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    now: datetime = NOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run Spark SQL over the raw tables, change logs, staging tables, their reports and marts."""
    register_views(spark, data_dir, now, as_of)
    return spark.sql(statement)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``. Defaults to the warehouse jobs."""
    parser = argparse.ArgumentParser("tillhouse", description="Run a job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or {**discover_jobs(), "sql": sql}).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, then print its result or write it to Parquet."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    spark = build_session()
    if options.get("every"):
        # PySpark's signal handler calls into the JVM, which fails if it interrupts another JVM call.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
    try:
        result_df = job(spark, **options)
    except KeyboardInterrupt:
        raise SystemExit("Stopped. Run the same command again to resume.") from None
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
        return
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation == Sequence[str]:
        kwargs = {"nargs": "+"}
    elif parameter.name == "every":
        kwargs = {"nargs": "?", "const": REFRESH_INTERVAL}
    else:
        kwargs = {"type": _ARGUMENT_PARSERS.get(parameter.annotation, json.loads)}
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _time(text: str) -> datetime:
    return utc_now() if text == CLOCK else datetime.fromisoformat(text)


def _present(text: str) -> ReferenceTime:
    if text == AUTO:
        return AUTO
    return None if text == CLOCK else datetime.fromisoformat(text)


_ARGUMENT_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: _time,
    datetime | None: _time,
    ReferenceTime: _present,
}
