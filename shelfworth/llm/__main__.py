"""Run a corpus operator on the tables in a directory and write the result as Parquet to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfworth.llm import queries
from shelfworth.session import build_session
from shelfworth.sources.scratch import scratch_scope

COMMANDS = (
    queries.main_text,
    queries.quality_verdicts,
    queries.line_dedup,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.personal_data,
    queries.license_labels,
    queries.token_counts,
    queries.packed_pieces,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate results. Invalid arguments exit the process before Spark starts."""
    options = vars(_build_parser().parse_args(arguments))
    query = options.pop("query")
    output_dir = options.pop("output_dir")
    spark = build_session(f"shelfworth {query.__name__}")
    with scratch_scope(spark):
        query(spark, **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m shelfworth.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="holds a <table>.parquet for each input"
        )
        subparser.add_argument("output_dir", help="must not exist yet")
        if query is queries.token_counts:
            subparser.add_argument(
                "--cache-folder",
                help="a shared folder in which counts are kept from run to run",
            )
    return parser


if __name__ == "__main__":
    main()
