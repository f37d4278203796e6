"""Command-line interface: ``python -m tabfold JOB --data-dir FOLDER [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import get_args, get_type_hints

from tabfold.plans.registry import Job, all_jobs
from tabfold.session import build_session

_MAX_DISPLAY_COLUMNS = 12


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _iter_job_options(job: Job) -> Iterator[tuple[str, object, type]]:
    """Yield ``(name, default, type)`` for each optional job parameter, flattening dataclasses to ``name.field``."""
    for name, default in _get_parameter_defaults(job).items():
        if dataclasses.is_dataclass(default):
            yield from (
                (f"{name}.{setting}", value, type(value))
                for setting, value in vars(default).items()
            )
        else:
            yield name, default, (
                get_args(get_type_hints(job)[name])[0]
                if default is None
                else type(default)
            )


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, kind: type
) -> None:
    flag = "--" + name.replace("_", "-")
    kwargs = {"dest": name, "default": argparse.SUPPRESS, "help": f"({default})"}
    if kind is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif kind in (int, float, str):
        parser.add_argument(flag, type=kind, metavar="VALUE", **kwargs)
    elif kind is tuple and all(isinstance(entry, str) for entry in default):
        parser.add_argument(flag, nargs="+", metavar="VALUE", **kwargs)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="tabfold", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows as Parquet; else a few are shown",
        )
        for option in _iter_job_options(job):
            _add_option(subparser, *option)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job. Cluster settings come from ``spark-submit`` or the Spark configuration."""
    jobs = jobs or all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    result_path = args.pop("result")
    for option in [option for option in args if "." in option]:
        name, setting = option.split(".")
        args[name] = dataclasses.replace(
            args.get(name, _get_parameter_defaults(job)[name]),
            **{setting: args.pop(option)},
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabfold").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.select(result_df.columns[:_MAX_DISPLAY_COLUMNS]).show()
