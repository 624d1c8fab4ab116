"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from meteolake.catalog import discover_queries
from meteolake.commands import COMMANDS
from meteolake.session import build_session
from meteolake.sources.scratch import scratch_scope

log = logging.getLogger("meteolake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command", None)
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"meteolake {command.__name__}")
        with scratch_scope(spark):
            command(spark, **arguments)
    except Exception:
        log.exception("The job failed.")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(
        prog="meteolake", description="Load and report on a weather data lake."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subcommand = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subcommand.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subcommand.add_argument(parameter.name)
            elif parameter.default is False:
                subcommand.add_argument(option, action="store_true")
            else:
                help_text = "default: %(default)s" if parameter.default else None
                subcommand.add_argument(
                    option, default=parameter.default, help=help_text
                )
    subcommands.add_parser("list", help="Name the queries and say what each returns.")
    return parser
