"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from rowtide.history import jobs as history
from rowtide.ingest import jobs as ingest
from rowtide.models import jobs as models
from rowtide.monitoring import jobs as monitoring
from rowtide.plans import jobs as plans
from rowtide.quality import jobs as quality
from rowtide.session import build_session
from rowtide.streaming import jobs as streaming

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(streaming, ingest, plans, quality, monitoring, history, models)

_ARG_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        type_hints = get_type_hints(job)
        _spark, *params = inspect.signature(job).parameters.values()
        for param in params:
            _add_option(subparser, param, type_hints[param.name])
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, arg_type: type
) -> None:
    flag = "--" + param.name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=_ARG_PARSERS.get(arg_type, str), required=True)
    else:
        help_text = None if param.default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_ARG_PARSERS.get(arg_type, str),
            default=param.default,
            help=help_text,
        )


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)

    result = jobs[name](build_session(f"rowtide {name}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=40)
