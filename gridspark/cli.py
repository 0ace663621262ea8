"""Command-line interface. Each public plan function is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from gridspark.plans import (
    briefings,
    dashboard,
    evaluation,
    features,
    forecasting,
    landing,
    loading,
    rollups,
    streams,
)
from gridspark.session import build_session

PLAN_MODULES = (
    landing,
    loading,
    rollups,
    dashboard,
    briefings,
    features,
    forecasting,
    evaluation,
    streams,
)


def discover_commands(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp and convert it to UTC, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def day(text: str) -> date:
    return date.fromisoformat(text)


def build_parser(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridspark", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = PLAN_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    function = options.pop("function")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridspark").setLevel(logging.INFO)
    result_df = function(build_session(f"gridspark {function.__name__}"), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return a parameter's argparse options. Datetimes are required because scheduled runs must specify their time."""
    name, default = parameter.name, parameter.default
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, int):
        return {"type": int, "default": default, "help": "default: %(default)s"}
    if isinstance(default, datetime):
        return {"type": instant, "metavar": "YYYY-MM-DDTHH:MM", "required": True}
    if name.endswith("month"):
        return {"type": month, "metavar": "YYYY-MM", "required": default is not None}
    if name.endswith("day"):
        return {"type": day, "metavar": "YYYY-MM-DD", "required": default is not None}
    if name == "files_per_batch":
        return {"type": int, "help": "default: all that are waiting"}
    if name == "zones":
        return {"nargs": "+", "metavar": "ZONE", "help": "default: all"}
    if name == "municipalities":
        return {"nargs": "+", "type": int, "metavar": "CODE", "help": "default: all"}
    return {"metavar": "FOLDER"} if name.endswith("dir") else {}
