"""Run a corpus operator on a directory of Parquet tables and write the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardlens.llm import queries
from cardlens.session import build_session

COMMANDS = (
    queries.shard_documents,
    queries.mix_sources,
    queries.score_toxicity,
    queries.identify_languages,
    queries.judge_quality,
    queries.scan_secrets,
    queries.remove_repeated_passages,
    queries.find_personal_data,
    queries.find_benchmark_passages,
    queries.group_near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="cardlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
