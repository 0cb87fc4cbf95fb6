"""Command-line interface: ``python -m tallyloom JOB INPUT... OUTPUT [options]``.

Each subcommand is generated from its job's signature. Parameters without a default become positional paths,
and the rest become options. If a job only returns a DataFrame, it is written to a trailing ``output`` path.
Keyword-only parameters pass intermediate results between jobs and are not exposed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from itertools import product
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyloom.commands import BATCH_JOBS, JOBS_WITH_LINE_NUMBERS, STREAMING_JOBS
from tallyloom.session import build_session
from tallyloom.sources.csv_files import read_delivered_lines
from tallyloom.sources.filesystem import require_disjoint_paths
from tallyloom.sources.tables import write_table
from tallyloom.streaming.inbox import read_inbox
from tallyloom.workspace import remove_scratch

LOGGER = logging.getLogger("tallyloom")

_INPUT_HELP = {
    "source": "a CSV file, or a folder of them",
    "lines": "a folder of CSV files, or a table of lines whose path ends in .parquet",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 0 on success and 1 on any failure."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    LOGGER.setLevel(logging.INFO)
    try:
        arguments = vars(build_parser().parse_args(argv))
    except SystemExit as exc:
        return 1 if exc.code else 0
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"tallyloom {arguments['job']}"
        )
        try:
            _run_job(spark, arguments)
        finally:
            remove_scratch(spark)
    except Exception:
        LOGGER.exception("%s failed", arguments["job"])
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Survey analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_arguments(subparser, job)
        if _has_no_output_params(job):
            subparser.add_argument(
                "output", help="a path without a complete table, for a Parquet table"
            )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        flag = "--" + name.replace("_", "-")
        option_kwargs = {
            "default": argparse.SUPPRESS,
            "help": f"default: {parameter.default}",
        }
        if annotation is SparkSession or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        if is_dataclass(annotation):
            _add_arguments(parser, annotation)
        elif annotation is DataFrame:
            help_text = (
                "a folder where Parquet files land"
                if _is_streaming_job(job)
                else _INPUT_HELP.get(name, "a Parquet table")
            )
            parser.add_argument(name, help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, help=_INPUT_HELP.get(name, "a folder"))
        elif annotation is bool:
            parser.add_argument(flag, action="store_true", **option_kwargs)
        elif get_origin(annotation) is Sequence:
            parser.add_argument(flag, nargs="+", **option_kwargs)
        elif get_origin(annotation) is Mapping:
            parser.add_argument(flag, nargs="+", metavar="KEY=VALUE", **option_kwargs)
        else:
            parser.add_argument(
                flag, type=(get_args(annotation) or [annotation])[0], **option_kwargs
            )


def _run_job(spark: SparkSession, arguments: dict) -> None:
    job = (BATCH_JOBS | STREAMING_JOBS)[arguments["job"]]
    parameters = inspect.signature(job).parameters
    input_params = [
        name
        for name, parameter in parameters.items()
        if parameter.annotation is DataFrame
    ]
    for source, target in product(input_params, _output_params(arguments)):
        require_disjoint_paths(spark, arguments[source], arguments[target])
    result = _call_job(job, spark, arguments)
    if _is_streaming_job(job):
        result.awaitTermination()
    elif _has_no_output_params(job):
        write_table(result, arguments["output"])


def _call_job(job: Callable, spark: SparkSession, arguments: dict):
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        if annotation is SparkSession:
            kwargs[name] = spark
        elif is_dataclass(annotation):
            kwargs[name] = _call_job(annotation, spark, arguments)
        elif annotation is DataFrame:
            kwargs[name] = _read(job, spark, name, arguments[name])
        elif name in arguments and get_origin(annotation) is Mapping:
            key_type, value_type = get_args(annotation)
            pairs = (pair.split("=", 1) for pair in arguments[name])
            kwargs[name] = {key_type(key): value_type(value) for key, value in pairs}
        elif name in arguments:
            kwargs[name] = arguments[name]
    return job(**kwargs)


def _read(job: Callable, spark: SparkSession, name: str, path: str) -> DataFrame:
    if _is_streaming_job(job):
        return read_inbox(spark, path, f"survey_{name}")
    if name == "lines" and not path.rstrip("/").endswith(".parquet"):
        return read_delivered_lines(spark, path, numbered=job in JOBS_WITH_LINE_NUMBERS)
    return spark.read.parquet(path)


def _is_streaming_job(job: Callable) -> bool:
    return job in STREAMING_JOBS.values()


def _output_params(parameters: Mapping) -> list[str]:
    return [
        name
        for name in ("output", "accepted", "quarantine", "checkpoint")
        if name in parameters
    ]


def _has_no_output_params(job: Callable) -> bool:
    return not _output_params(inspect.signature(job).parameters)
