"""Run holding jobs, batch loads, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from shelfworth.catalog import discover_queries
from shelfworth.commands import HOLDING_JOBS, LOADS, STREAMS
from shelfworth.period import Period, parse_day
from shelfworth.plans.holding.position import TIE_BREAK_RULES
from shelfworth.session import build_session
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.schemas import SOURCES
from shelfworth.sources.scratch import scratch_scope
from shelfworth.streaming.feeds import StreamRun


class _ReadPeriod(argparse.Action):
    """Parse a start and end date and store them as a ``Period``."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, Period.parse(*values))
        except ValueError as error:
            parser.error(str(error))


# argparse settings for arguments that need custom parsing, validation or help text.
_ARGUMENTS = {
    "period": {
        "nargs": 2,
        "action": _ReadPeriod,
        "metavar": "DAY",
        "help": "the first and the last day, yyyy-MM-dd",
    },
    "day": {"type": parse_day, "help": "a day, yyyy-MM-dd"},
    "closed_at": {
        "type": datetime.fromisoformat,
        "help": "a local time, such as 2024-04-01T06:00",
    },
    "inbox": {
        "help": "holds the folders movements, prices and stock, in which Parquet files arrive"
    },
    "ties": {
        "choices": TIE_BREAK_RULES,
        "help": "which of a day's several price entries to carry forward",
    },
    "decimals": {
        "type": int,
        "choices": range(7),
        "help": "how many decimals the arriving quantities may have",
    },
}

_QUERY_OPTIONS = ("branch", "period", "day")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid arguments exit the process before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfworth").setLevel(logging.INFO)

    if options.command == "list":
        for name, query in discover_queries().items():
            print(
                f"{name}: {query.__doc__}",
                *(f"[--{option}]" for option in _get_parameter_names(query)[2:]),
            )
    elif options.command == "query":
        _save_query(parser, options)
    elif options.function in STREAMS:
        options.stream = StreamRun(options.checkpoint, options.interval)
        _run_job(options)
    else:
        return _run_job(options) or 0
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfworth", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for function in (*HOLDING_JOBS, *LOADS, *STREAMS):
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        _add_job_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), function
        )

    subparsers.add_parser("list", help="List the ready-made queries and their options.")
    query_parser = subparsers.add_parser(
        "query", help="Save a ready-made query's result as Parquet in a new folder."
    )
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_dir")
    for option in _QUERY_OPTIONS:
        query_parser.add_argument(
            f"--{option}", default=argparse.SUPPRESS, **_ARGUMENTS.get(option, {})
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name}", default=parameter.default, **_ARGUMENTS.get(name, {})
            )
        elif name == "stream":
            parser.add_argument(
                "checkpoint",
                help="a shared folder of this stream's own; name it again to resume",
            )
            parser.add_argument(
                "--interval",
                help="such as '5 minutes'; without it the stream stops once caught up",
            )
        else:
            parser.add_argument(name, **_ARGUMENTS.get(name, {}))
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data-dir", help="read the inputs from this folder instead of the catalog"
    )
    source_group.add_argument(
        "--table",
        dest="input_tables",
        action="append",
        default=[],
        type=_role_and_name,
        metavar="ROLE=NAME",
        help="an input's name in the catalog, such as items=erp.items",
    )


def _role_and_name(text: str) -> tuple[str, str]:
    role, _, name = text.partition("=")
    if role not in SOURCES or not name:
        raise argparse.ArgumentTypeError(
            f"expected ROLE=NAME with one of the roles {', '.join(SOURCES)}"
        )
    return role, name


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _run_job(options: argparse.Namespace) -> int | None:
    spark = build_session(f"shelfworth {options.command}")
    if options.data_dir:
        data = RetailData.from_folder(spark, options.data_dir)
    else:
        data = RetailData.from_catalog(spark, **dict(options.input_tables))
    with scratch_scope(spark):
        result = options.function(
            data,
            *[
                getattr(options, name)
                for name in _get_parameter_names(options.function)[1:]
            ],
        )
        return result.awaitTermination() if options.function in STREAMS else result


def _save_query(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_kwargs = {
        name: getattr(options, name) for name in _QUERY_OPTIONS if name in options
    }
    if unsupported := sorted(set(query_kwargs) - set(_get_parameter_names(query))):
        parser.error(f"{options.name} takes no {' or '.join(unsupported)}")
    spark = build_session(f"shelfworth {options.name}")
    with scratch_scope(spark):
        query(spark, options.data_dir, **query_kwargs).write.parquet(options.output_dir)
