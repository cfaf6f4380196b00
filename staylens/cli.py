"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from staylens import operators
from staylens.plans.scratch import scratch_scope
from staylens.session import build_session

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 60

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def jobs() -> Jobs:
    """Return the jobs from the command modules and each operator subpackage's `queries` module."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(operators.__path__)
        if module_info.ispkg
    )
    module_names = (
        "commands",
        "streaming.commands",
        *(f"operators.{package}.queries" for package in packages),
    )
    return discover_jobs(*(import_module(f"staylens.{name}") for name in module_names))


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staylens", description="Lodging search jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                required=required,
                default=None if required else parameter.default,
                help="required" if required else "default: %(default)s",
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder, not the screen"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    if options.get("out_dir", "") is None:
        logger.warning(
            "Without --out-dir, the tables and models that this job stores are gone when it ends."
        )
    spark = build_session(master)
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
