"""Command-line interface: ``python -m wakeline JOB DATA_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wakeline.plans import (
    classify,
    evaluate,
    explain,
    explore,
    features,
    ingest,
    learners,
    prepare,
    streams,
    submit,
    tracks,
    tuning,
)
from wakeline.session import build_session
from wakeline.storage import Location

JOB_MODULES = (
    ingest,
    explore,
    tracks,
    features,
    prepare,
    learners,
    tuning,
    explain,
    classify,
    evaluate,
    submit,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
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
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each extra job parameter."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "output_dir", help="folder for the result, reports and predictions"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a session setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=(
                        parameter.annotation
                        if parameter.annotation in (int, float)
                        else str
                    ),
                    required=required,
                    default=None if required else parameter.default,
                    help="required" if required else "default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, write its result to the Parquet table ``results/<job>``, and print the path."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options["output_dir"]
    job = discover_jobs(modules)[job_name]
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    result_location = Location(spark, output_dir) / "results" / job_name
    result_location.write_table(job(spark, **options))
    print(result_location.current().uri)
