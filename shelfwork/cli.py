"""Command-line interface. Each job is a subcommand, and each job parameter is an option."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.spelling import SpellingRules
from shelfwork.plans.discovery import authors, baskets
from shelfwork.plans.learning import predictions
from shelfwork.plans.loading import (
    archives,
    cleaning,
    deliveries,
    dumps,
    exchange,
    load,
    merges,
    repairs,
    tables,
)
from shelfwork.plans.reports import discounts, estimates, questions, sales
from shelfwork.plans.scoring import scores, suggestions
from shelfwork.plans.trading import closing, feed, requests
from shelfwork.session import build_session
from shelfwork.sources.jdbc import Database
from shelfwork.streaming import intake, totals
from shelfwork.streaming.runner import Pace

_MODULES = (
    *(cleaning, tables, load, merges, deliveries, repairs, exchange, dumps, archives),
    *(questions, sales, discounts, estimates),
    *(feed, requests, closing),
    *(scores, suggestions, authors, baskets, predictions),
    *(intake, totals),
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = discover_jobs(*_MODULES)


def _rules_file(path: str) -> SpellingRules:
    return SpellingRules.from_json(Path(path).read_text(encoding="utf-8"))


def _database_file(path: str) -> Database:
    # Read from a file to keep passwords out of the process list and shell history.
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, tuple[str, str]]": {"type": json.loads, "metavar": "JSON"},
    "Pace": {"type": lambda text: Pace(**json.loads(text)), "metavar": "JSON"},
    "SpellingRules": {"type": _rules_file, "metavar": "JSON_FILE"},
    "Database": {"type": _database_file, "metavar": "JSON_FILE"},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "shelfwork", description="Book retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwork").setLevel(logging.INFO)
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    conf = dict(options.pop("conf"))
    try:
        result = jobs[name](build_session(f"shelfwork {name}", conf), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"shelfwork {name}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    show_default = isinstance(parameter.default, str | int | float | date | tuple)
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        help=f"default: {parameter.default}" if show_default else None,
        **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
