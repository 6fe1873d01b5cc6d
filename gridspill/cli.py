"""CLI entry point: ``python -m gridspill <job> --data-dir ...``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.plans import (
    analysis,
    backfill,
    causes,
    downloads,
    features,
    forecast,
    ingest,
    planning,
    quality,
    refresh,
    revisions,
    second_market,
    tables,
    training,
    upkeep,
)
from gridspill.plans.grid_data import GridData, Source
from gridspill.session import build_session
from gridspill.sources.warehouse import Warehouse
from gridspill.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    backfill,
    downloads,
    revisions,
    tables,
    quality,
    features,
    training,
    forecast,
    causes,
    analysis,
    planning,
    refresh,
    second_market,
    streams,
    upkeep,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    common_parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    parser = argparse.ArgumentParser(
        prog="gridspill", description="Curtailment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.annotation == Source:
                subparser.add_argument("--data-dir", required=True)
                subparser.add_argument(
                    "--tables-dir",
                    help="a warehouse whose hourly tables to use instead of raw feeds",
                )
                _add_option(subparser, "zone", str, LOCAL_TIMEZONE)
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_kwargs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI options."""
    option_values = vars(options)

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation == Source:
            if options.tables_dir is None:
                return GridData(spark, options.data_dir, zone=options.zone)
            return GridData.with_stored_tables(
                Warehouse(spark, options.tables_dir), options.data_dir, options.zone
            )
        if is_dataclass(parameter.default):
            return replace(
                parameter.default,
                **{
                    field.name: option_values[field.name]
                    for field in fields(parameter.default)
                },
            )
        return option_values[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(options.job)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridspill").setLevel(logging.INFO)
    spark = build_session(options.job.__name__, options.local)
    result_df = options.job(spark, **build_job_kwargs(spark, options))
    if options.result is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(options.result)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    arg_types = [
        arg_type for arg_type in get_args(annotation) if arg_type is not NoneType
    ] or [annotation]
    if arg_types[0] is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is tuple:
        kwargs = {
            "type": arg_types[0],
            "nargs": "+" if ... in arg_types else len(arg_types),
        }
    else:
        kwargs = {"type": date.fromisoformat if arg_types[0] is date else arg_types[0]}

    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = (
            datetime.now(ZoneInfo(LOCAL_TIMEZONE)).date()
            if name == "today"
            else default
        )
        kwargs["help"] = "default: %(default)s"
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
