"""Run an operator over a data folder: `python -m placemill.llm QUERY --input IN --output OUT`."""

import argparse

from placemill.llm import queries
from placemill.session import build_session

_QUERIES = (
    queries.main_text,
    queries.chat_texts,
    queries.decontamination,
    queries.secret_scan,
    queries.warc_index,
    queries.jaccard_join,
    queries.quality_rules,
    queries.license_scan,
    queries.toxicity,
    queries.source_mix,
    queries.spelling_variants,
    queries.document_proofs,
    queries.neighbour_search,
)


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="placemill.llm",
        epilog="\n".join(
            f"{name}\n  {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"placemill {args.query}")
    queries_by_name[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
