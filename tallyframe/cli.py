"""Run a job: python -m tallyframe COMMAND ..."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from tallyframe import commands
from tallyframe.errors import InputError
from tallyframe.plans.staging import staging_scope
from tallyframe.session import create_session

log = logging.getLogger("tallyframe")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv``. On invalid input, log a one-line error and return status 1."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(f"tallyframe {command.__name__}")
    try:
        with staging_scope(spark):
            command(spark, **options)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``tallyframe.commands``."""
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(commands).items():
        if inspect.getmodule(command) is commands and not name.startswith("_"):
            help_text = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            )
            _add_parameters(subparser, command)
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    """Add required parameters as positional arguments and those with defaults as options."""
    parser.set_defaults(command=command)
    _spark_param, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif typing.get_origin(parameter.annotation) is typing.Literal:
            choices = typing.get_args(parameter.annotation)
            parser.add_argument(option, choices=choices, default=parameter.default)
        else:
            arg_type = int if parameter.annotation is int else str
            parser.add_argument(option, type=arg_type, default=parameter.default)
