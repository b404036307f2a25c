"""Command-line interface. Arguments are derived from the signatures in `starlens.commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starlens.commands import COMMANDS
from starlens.errors import StarlensError
from starlens.functions.student_t import TAILS
from starlens.registry import QUERIES
from starlens.schemas import staged, star
from starlens.session import get_session

MAX_DISPLAY_ROWS = 40

# argparse options for arguments that need more than the default string handling.
_ARGUMENTS = {
    "dataset": {"choices": staged.DATASETS},
    "query_name": {
        "choices": QUERIES,
        "metavar": "query_name",
        "help": "one of %(choices)s",
    },
    "steps": {"choices": [table.name for table in star.TABLES], "nargs": "+"},
    "batches": {"type": int},
    "dumps_dirs": {"nargs": "+"},
    "sources_dir": {"help": "source or staged tables"},
    "moment": {"type": datetime.fromisoformat, "help": "such as 2026-03-10T12:00Z"},
    "clean_null_markers": {
        "action": "store_true",
        "help": r"read the text \N in credits as null",
    },
    "replace": {"action": "store_true", "help": "drop an existing person dimension"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "save_to": {"help": "also write the result to the table store at this location"},
}

_REPORT_PARAMETERS = {
    "min_votes": {"type": int},
    "works_min_votes": {"type": int},
    "min_titles": {"type": int},
    "start_year": {"type": int},
    "title_type": {},
    "role": {},
    "name": {},
    "series_name": {},
    "min_rating": {"type": float},
    "max_rating": {"type": float},
    "top": {"type": int},
    "limit": {"type": int},
    "tail": {"choices": TAILS},
    "alpha": {"type": float},
}


def main(argv: Sequence[str] | None = None) -> None:
    run(
        build_command_parser(
            "starlens", "A film and TV warehouse.", COMMANDS, _ARGUMENTS
        ),
        argv,
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print its result."""
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starlens").setLevel(logging.INFO)

    try:
        result = arguments.pop("command")(get_session(), **arguments)
    except StarlensError as error:
        raise SystemExit(f"starlens: {error}") from error
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result:
        print(result)


def build_command_parser(
    program: str,
    description: str,
    commands: Iterable[Callable],
    arg_options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function.

    Each function takes a session first. `arg_options` maps parameter names to argparse options.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter, arg_options.get(parameter.name, {}))
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, options: dict
) -> None:
    if parameter.kind is parameter.VAR_KEYWORD:
        group = parser.add_argument_group("report parameters")
        for name, options in _REPORT_PARAMETERS.items():
            group.add_argument(f"--{_to_kebab_case(name)}", **options)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **options)
    else:
        parser.add_argument(parameter.name, **options)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
