"""CLI entry point: `python -m wayline <job> <folder> [options]`. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wayline.jobs import questions
from wayline.jobs.registry import BATCH_MODULES, discover_jobs
from wayline.session import create_session
from wayline.streaming import capture, live, trips

_JOB_MODULES = (*BATCH_MODULES, questions, capture, live, trips)


def jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the given modules, keyed by name."""
    return discover_jobs(modules)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job_name, input_dir, master, result_dir = (
        options.pop(name) for name in ("job", "folder", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wayline").setLevel(logging.INFO)
    result_df = jobs(modules)[job_name](create_session(master), input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayline", description="Public-transport analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        subparser.add_argument("folder", help="the folder with the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned rows, which are otherwise shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=next(
                        iter(typing.get_args(parameter.annotation)),
                        parameter.annotation,
                    ),
                    nargs="+" if isinstance(parameter.default, tuple) else None,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
