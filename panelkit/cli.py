"""Command-line interface: ``python -m panelkit JOB --source FOLDER [--out FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from panelkit.errors import DataError
from panelkit.plans import (
    audits,
    driver_analysis,
    exploration,
    feature_tables,
    forecast_runs,
    increments,
    landing,
    mart_layer,
    mart_refresh,
    raw_layer,
    sql_names,
    staging_layer,
    time_series,
)
from panelkit.plans.workspace import get_layer
from panelkit.session import build_session
from panelkit.sources.tables import Output
from panelkit.streaming import jobs as streams

JOB_MODULES = (
    landing,
    raw_layer,
    staging_layer,
    mart_layer,
    sql_names,
    feature_tables,
    exploration,
    driver_analysis,
    time_series,
    forecast_runs,
    audits,
    increments,
    mart_refresh,
    streams,
)
_TYPE_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="panelkit",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--source", required=True, help="the folder of input tables")
    parser.add_argument(
        "--out",
        help="the folder for the layers; by default a new one in spark.checkpoint.dir",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--master", help="Spark's master, if spark-submit doesn't set it"
    )
    return parser


def _parse_job_parameters(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE assignments into job arguments, converting each value to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    job_kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        job_kwargs[name] = _TYPE_PARSERS.get(type(defaults[name]), str)(raw_value)
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. With ``--out``, save its result to the ``results`` layer unless it publishes its own output."""
    parser = _build_parser(discover_jobs(modules))
    args = parser.parse_args(argv)
    job = discover_jobs(modules)[args.job]
    try:
        job_kwargs = _parse_job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    publishes_output = "out" in inspect.signature(job).parameters
    if publishes_output:
        job_kwargs.setdefault("out", args.out)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = job(spark, args.source, **job_kwargs)
    except DataError as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    if args.out and not publishes_output:
        result_df = get_layer(spark, args.out, "results").replace(
            args.job, Output(result_df)
        )
    if args.show:
        result_df.show(args.show)
    return 0
