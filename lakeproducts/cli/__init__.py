"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.cli import commands
from lakeproducts.cli.options import OPTIONS
from lakeproducts.jobs.run_log import run_with_logging
from lakeproducts.session import build_session
from lakeproducts.storage.lake import Lake

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it found problems, and 2 for a wrong call."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeproducts").setLevel(logging.INFO)
    return (
        0 if _run_command(build_session(), arguments.pop("command"), arguments) else 1
    )


def _run_command(spark: SparkSession, command: Callable, arguments: dict) -> bool:
    if "lake" in arguments:
        arguments["lake"] = Lake(spark, arguments["lake"])
    else:
        arguments["spark"] = spark

    def job() -> bool:
        result = command(**arguments)
        if isinstance(result, DataFrame):
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        return result is not False

    if command in commands.JOBS:
        return run_with_logging(
            arguments["lake"], _to_kebab_case(command.__name__), job
        )
    return job()


def _build_parser() -> argparse.ArgumentParser:
    """A subcommand per function, with an option per parameter; one without default is required."""
    parser = argparse.ArgumentParser(prog="lakeproducts", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*commands.JOBS, *commands.TOOLS):
        word = _to_kebab_case(command.__name__)
        about = inspect.getdoc(command)
        subparser = subcommands.add_parser(word, help=about, description=about)
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                settings = {
                    "required": required,
                    "default": parameter.default,
                    **OPTIONS[name],
                }
                subparser.add_argument(f"--{_to_kebab_case(name)}", **settings)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
