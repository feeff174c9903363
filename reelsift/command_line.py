"""Build a CLI from job functions. Each takes a SparkSession first; its other parameters become CLI arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from reelsift.session import build_session


def build_job_parser(
    prog: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result, if any."""
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reelsift").setLevel(logging.INFO)
    job = args.pop("job")
    spark = build_session(args.pop("master"))
    result = job(spark, **args)
    if result is not None:
        result.show(truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and those with defaults as options."""
    type_hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        type_hint = type_hints[parameter.name]
        type_args = typing.get_args(type_hint) or [type_hint]
        kwargs = (
            {"choices": type_args}
            if typing.get_origin(type_hint) is typing.Literal
            else {"type": type_args[0]}
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
