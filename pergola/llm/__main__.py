"""Run a predefined corpus query from the command line: ``python -m pergola.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pergola.llm import queries
from pergola.session import build_session

QUERIES = (
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.quality_ablations,
    queries.simhash_components,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.exact_duplicates,
    queries.common_line_removal,
    queries.toxicity_scores,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "pergola.llm", description="Corpus operators over a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder that holds documents.parquet",
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write Parquet to this new folder instead of printing",
        )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(f"pergola {args.query.__name__}"), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50)


if __name__ == "__main__":
    main()
