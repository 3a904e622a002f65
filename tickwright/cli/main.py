"""Argument parsing and command dispatch."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

import tickwright
from tickwright.cli import reports, scheduled, services
from tickwright.cli.options import OPTIONS, pair
from tickwright.queries.catalog import describe_reports
from tickwright.session import build_session
from tickwright.sources.store import PriceStore

COMMANDS: dict[str, Callable[..., dict[str, int] | None]] = {
    command.__name__.replace("_", "-"): command
    for command in (*services.COMMANDS, *scheduled.COMMANDS, *reports.COMMANDS)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="tickwright", description=tickwright.__doc__)
    parser.add_argument(
        "--conf",
        type=pair,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=describe_reports() if command is reports.report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = dict(OPTIONS[parameter.name])
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
        kwargs["help"] += (
            f" (default: {parameter.default})" if parameter.default else ""
        )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    if parameter.name == "every":
        once_help = "work off the input that is there, then end"
        parser.add_argument(
            "--once", dest="every", action="store_const", const=None, help=once_help
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, printing its metrics to stdout as JSON and logging to stderr."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tickwright.__name__).setLevel(logging.INFO)

    name = args.pop("command")
    spark = build_session(f"tickwright {name}", dict(args.pop("conf") or ()))
    context = PriceStore(spark, args.pop("store")) if "store" in args else spark
    metrics = COMMANDS[name](context, **args)
    if metrics is not None:
        print(json.dumps(metrics))
    return 0
