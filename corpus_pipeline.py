"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, whatever their names. Null and empty texts are dropped in the first stage and
duplicate rows in the second. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from shoplens.cli import main
from shoplens.llm import decontamination, language, pii, simhash
from shoplens.llm.corpus import read_table
from shoplens.llm.queries import (
    load_default_tokenizer,
    get_pseudonym_secret,
    require_secret,
)
from shoplens.session import apply_default_config
from shoplens.sources.scratch import keeps_only_result

# Comma-separated list of languages to keep. If unset, all known languages are kept.
LANGUAGES_CONF_KEY = "spark.shoplens.languages"

# Workers hold the lookup tables of all stages, leaving less memory for text than a single stage.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and keep only documents in the target languages.

    Texts without letters are dropped. The known languages are learned from the labelled documents.
    """
    apply_default_config(spark, SMALL_ARROW_BATCH_CONF)
    target_languages = spark.conf.get(LANGUAGES_CONF_KEY, "").replace(",", " ").split()
    return language.filter_by_language(
        docs, language.train_language_model(docs), languages=target_languages
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item; null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and leaving null texts as null."""
    return pii.pseudonymize_text_column(docs, get_pseudonym_secret(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether decoding is lossless; null texts have no tokens."""
    tokens = load_default_tokenizer(spark).round_trip("text")
    return docs.select("doc_id", "lang", "text", tokens.alias("tokens")).selectExpr(
        "doc_id",
        "lang",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.ids AS token_ids",
        "tokens.decoded = ifnull(text, '') AS lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a directory's documents into training tokens; requires a pseudonymization secret."""
    require_secret(spark)
    return run(spark, data_dir)


if __name__ == "__main__":
    sys.exit(main(functions=[prepare_corpus]))
