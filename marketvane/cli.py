"""Command-line interface with one subcommand per job and job parameters exposed as flags."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from marketvane.plans import (
    baselines,
    datasets,
    end_to_end,
    feature_tables,
    indicators,
    ingestion,
    panels,
    predictions,
    profiles,
    publishing,
    score_reports,
)
from marketvane.runtime import create_session
from marketvane.sources.output import JobOutput
from marketvane.streaming import quotes, requests, scores

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(ingestion, panels, indicators, feature_tables, profiles, datasets),
    *(baselines, publishing, score_reports, predictions, end_to_end),
    *(quotes, requests, scores),
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and show the first rows of its result."""
    jobs = discover_jobs(modules)
    cli_args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketvane").setLevel(logging.INFO)

    job = jobs[cli_args["job"]]
    job_kwargs = {
        parameter.name: _resolve_param_value(parameter, cli_args)
        for parameter in _get_optional_params(job)
    }
    spark = create_session()
    result_df = job(spark, cli_args["data_dir"], **job_kwargs)
    if cli_args["output_dir"] and "output_dir" not in job_kwargs:
        result_df = JobOutput(spark, cli_args["output_dir"]).table(
            cli_args["job"], result_df
        )
    result_df.show(cli_args["show"], truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketvane", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of input tables or CSV files"
        )
        subparser.add_argument("--output-dir", help="the folder to write to")
        subparser.add_argument(
            "--show", type=int, default=10, help="how many rows to print"
        )
        for parameter in _get_optional_params(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_flag(subparser, field.name, field.type, default)
            elif parameter.name != "output_dir":
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_optional_params(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    arg_type = (get_args(annotation) or [annotation])[0]
    if get_origin(annotation) is Literal:
        options = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Sequence:
        options = {"type": arg_type, "nargs": "+"}
    elif get_origin(annotation) is Mapping:
        options = {
            "type": lambda pair: pair.rsplit("=", 1),
            "nargs": "+",
            "metavar": "NAME=VALUE",
        }
    elif arg_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    else:
        options = {"type": date.fromisoformat if arg_type is date else arg_type}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **options)


def _resolve_param_value(parameter: inspect.Parameter, cli_args: dict[str, Any]) -> Any:
    if get_origin(parameter.annotation) is Mapping:
        return dict(cli_args[parameter.name])
    if not dataclasses.is_dataclass(parameter.default):
        return cli_args[parameter.name]
    fields = {
        field.name: cli_args[field.name]
        for field in dataclasses.fields(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)
