"""Run one corpus operator on an input directory: ``python -m shoplake.llm <query> --input ... --output ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoplake.llm import queries
from shoplake.session import build_session

QUERY_NAMES = (
    "secret_findings",
    "token_counts",
    "toxicity_scores",
    "near_duplicates",
    "language_model_scores",
    "page_texts",
    "document_shards",
    "benchmark_contamination",
    "piece_encodings",
    "embedding_neighbours",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shoplake.llm", description="Run a corpus operator on an input folder."
    )
    parser.add_argument("query", choices=QUERY_NAMES)
    parser.add_argument("--input", required=True, help="the input folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    getattr(queries, args.query)(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
