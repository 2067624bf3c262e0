"""Run one text query on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docktide.llm import queries

_QUERIES = (
    queries.quality_rules,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.secret_scan,
    queries.exact_copies,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.sentence_piece_round_trip,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="docktide.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        command.add_argument(
            "--output",
            help="new Parquet folder for the result; by default its first rows are shown",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.builder.appName(f"docktide {args.query.__name__}").getOrCreate(),
        args.data,
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
