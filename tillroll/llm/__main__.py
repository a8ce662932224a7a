"""Run a predefined corpus query: ``python -m tillroll.llm NAME DATA_DIR [--save PATH]``."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.license_labels,
        queries.fingerprints,
        queries.token_counts,
        queries.stored_tokens,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Print the first rows of a query, or save the full result as a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Reports on a text corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result instead of printing it"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
