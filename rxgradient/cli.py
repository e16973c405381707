"""Command-line interface: ``python -m rxgradient JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from rxgradient.errors import JobError
from rxgradient.model.training import Boosting
from rxgradient.plans import (
    air,
    analysis,
    dashboard,
    deprivation,
    facts,
    geography,
    landing,
    modelling,
    prescribing,
    quality,
    runs,
)
from rxgradient.reporting import log
from rxgradient.runtime import build_session
from rxgradient.streaming import catch_up

_JOB_MODULES = (
    runs,
    landing,
    geography,
    air,
    prescribing,
    deprivation,
    facts,
    quality,
    analysis,
    dashboard,
    modelling,
    catch_up,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="rxgradient", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="the input folder, or several separated by commas"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_dir = options.pop("output")
    if "settings" in inspect.signature(job).parameters:
        boosting_kwargs = {
            field.name: options.pop(field.name) for field in fields(Boosting)
        }
        options["settings"] = Boosting(**boosting_kwargs)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)
    return 0


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if isinstance(default, Boosting):
        for field in fields(default):
            _add_option(parser, field.name, field.default)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        parser.add_argument(
            flag, nargs="+", type=arg_type, default=default, help=help_text
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)
