"""Command-line entry point: ``python -m spokehouse.llm QUERY INPUTS OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from spokehouse.llm import queries
from spokehouse.session import build_session

QUERIES = (
    queries.bpe_round_trip,
    queries.embedding_near_dedup,
    queries.exact_dedup,
    queries.language_id,
    queries.license_scan,
    queries.minhash_near_dedup,
    queries.sentence_span_dedup,
    queries.source_mix,
    queries.suffix_array_dedup,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="spokehouse.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "inputs", help="folder with documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
