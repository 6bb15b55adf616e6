"""Command-line interface: one subcommand per job, with the job's parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from lanewatch.jobs import WAIT_TIME_PACKAGES, discover_jobs
from lanewatch.runtime import build_session


def _get_option_parser(default: object) -> Callable[[str], object]:
    """Infer an option's parser from its default. Dataclasses take a JSON object of overrides."""
    if is_dataclass(default):
        return lambda text: replace(default, **json.loads(text))
    return str if default is None else type(default)


def build_parser(
    packages: Sequence[str] = WAIT_TIME_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanewatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                bool_kwargs = {"action": argparse.BooleanOptionalAction}
                kwargs = (
                    bool_kwargs
                    if isinstance(default, bool)
                    else {"type": _get_option_parser(default)}
                )
                command.add_argument(
                    flag, default=default, help="default: %(default)s", **kwargs
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise, print this many rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = WAIT_TIME_PACKAGES
) -> None:
    arguments = vars(build_parser(packages).parse_args(argv))
    job, output_dir, num_rows = (
        arguments.pop(name) for name in ("job", "save", "show")
    )
    result = job(build_session(), **arguments)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=40 if len(result.columns) > 1 else False)
