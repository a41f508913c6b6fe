"""Command-line entry point for the corpus queries."""

import sys

from pyspark.sql import DataFrame, SparkSession

from shoplens.cli import main
from shoplens.llm import queries


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with pseudonyms keyed by the session's secret."""
    queries.require_secret(spark)
    return queries.pseudonymize_documents(spark, data_dir)


COMMANDS = (
    queries.nearest_embeddings,
    queries.document_languages,
    queries.repeated_strings,
    queries.url_verdicts,
    pseudonymized_documents,
    queries.near_duplicate_groups,
    queries.license_findings,
    queries.repeated_chunks,
    queries.token_digests,
    queries.benchmark_contamination,
    queries.shared_lines,
    queries.infilling_digests,
    queries.top_collocations,
)

if __name__ == "__main__":
    sys.exit(main(functions=COMMANDS))
