"""Run a corpus query: ``python -m logvigil.llm <query> <data folder> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from logvigil.llm import queries
from logvigil.session import build_session, tune_shuffle_partitions
from logvigil.sources import files

COMMANDS = (
    queries.quality_scores,
    queries.duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.license_labels,
    queries.token_counts,
    queries.packed_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="logvigil.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("source", help="the data folder")
        subparser.add_argument("output", help="where to write the result as Parquet")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    files.require_absent(spark, args.output)
    tune_shuffle_partitions(spark, files.total_size(spark, args.source))
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
