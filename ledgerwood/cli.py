"""Command-line interface: ``python -m ledgerwood JOB DATA_DIR [options]``.

Each public function in a job module becomes a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerwood.plans import (
    banking,
    deliveries,
    exchange,
    integrity,
    lending,
    loads,
    maintenance,
    named_tables,
    outliers,
    portfolio,
    sales,
    streams,
    tree_changes,
    tree_reports,
)
from ledgerwood.session import build_session

_JOB_MODULES = (
    loads,
    exchange,
    integrity,
    portfolio,
    deliveries,
    banking,
    named_tables,
    outliers,
    lending,
    sales,
    tree_reports,
    tree_changes,
    maintenance,
    streams,
)
_CONVERTERS = {date: date.fromisoformat, str | None: str, int | None: int}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_command(
    subparsers: argparse.Action, name: str, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        converter = _CONVERTERS.get(parameter.annotation, parameter.annotation)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=converter)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=converter, default=parameter.default, help="%(default)s"
            )
    subparser.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    program: str = "ledgerwood",
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        _add_command(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name, output_dir, num_rows = (
        options.pop(option) for option in ("job", "save", "show")
    )

    spark = build_session()
    result = discover_jobs(modules)[name](spark, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)
