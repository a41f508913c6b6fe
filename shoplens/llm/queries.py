"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from shoplens.llm import (
    bpe,
    chunk_dedup,
    collocations,
    decontamination,
    infilling,
    language,
    licenses,
    line_dedup,
    pii,
    search,
    simhash,
    suffix_dedup,
    urls,
)
from shoplens.llm.corpus import read_table

logger = logging.getLogger(__name__)

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"

PSEUDONYM_SECRET_CONF = "spark.shoplens.pseudonym.secret"
INSECURE_DEFAULT_SECRET = "for trial runs only"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by quantized inner product for every 50th id, excluding itself."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(
        search.build_index(vectors, max_k=5), vectors.where("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out the rest for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    model = language.train_language_model(docs.where(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and digests."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to URL heuristics."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with its replacement count and distinct PII types."""
    docs = read_table(spark, data_dir, "documents")
    return pii.pseudonymize(docs, get_pseudonym_secret(spark)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(kinds)) AS n_replaced",
        f"{_join_distinct_sql('kinds')} AS kinds",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's minimum id (Hamming distance <= 4)."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches, labels and best-supported label."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        f"{_join_distinct_sql('phrases.label')} AS base_labels",
        f"{_join_distinct_sql('concat(phrases.label, texts.label, mentions.label)')} AS labels",
        "score",
        "best_label",
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks seen earlier in the corpus and return each text with its removal counts."""
    return chunk_dedup.remove_repeated_chunks(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(removed)) AS n_spans", "text"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = load_default_tokenizer(spark).round_trip("text", packed=True)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokens.alias("tokens")).selectExpr(
        "doc_id",
        f"length(tokens.ids) DIV {bpe.TOKEN_ID_BYTES} AS n_tokens",
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents and return per-document counts and digests."""
    return line_dedup.remove_duplicate_lines(
        read_table(spark, data_dir, "documents")
    ).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of the output and restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    phrases = collocations.mine_collocations(read_table(spark, data_dir, "documents"))
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return phrases.withColumnsRenamed(column_aliases)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from a local directory (default: ``$TOKENIZER_DIR``)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.Tokenizer(spark, f"file:{path.resolve()}")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and fall back to the insecure default."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return secret or INSECURE_DEFAULT_SECRET


def require_secret(spark: SparkSession) -> None:
    """Raise ``ValueError`` if the session would fall back to the insecure default secret."""
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        raise ValueError(
            f"Set {PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms"
        )


def _join_distinct_sql(labels: str) -> str:
    return f"array_join(array_sort(array_distinct({labels})), ',')"
