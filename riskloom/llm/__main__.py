"""Run one of the corpus queries over a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from riskloom.llm import queries
from riskloom.session import session_builder
from riskloom.sources.tables import write_table

_QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.personal_data,
    queries.source_mix,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query in the active Spark session, or in a new one."""
    parser = ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("tables", help="folder that holds the tables")
        subparser.add_argument("output", help="folder to write")
    args = parser.parse_args(argv)
    write_table(args.query(session_builder().getOrCreate(), args.tables), args.output)


if __name__ == "__main__":
    main()
