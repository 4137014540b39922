"""Command-line interface for the built-in corpus queries: ``python -m skyledger.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session

COMMANDS = (
    queries.document_quality,
    queries.simhash_groups,
    queries.repeated_strings,
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.exported_token_counts,
    queries.document_shards,
    queries.archived_pages,
    queries.source_divergence,
    queries.document_languages,
    queries.conversation_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="skyledger.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the tables; only read"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
