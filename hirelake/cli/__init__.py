"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from hirelake.cli import options
from hirelake.cli.commands import COMMANDS
from hirelake.cli.context import Run


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake", description="Collect, clean, load and analyse job postings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, command_options in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in (options.LAKE, options.DATA, *command_options):
            option.add_to(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    return args.command(Run(args)) or 0
