"""Helpers for corpus tables and document identity.

A document is identified by its id and text. Rows that match on both are the same document and get
the same result; different texts with the same id are different documents. Null text is treated as
empty, and null ids sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from shoplens.llm.bit_filter import might_contain_expr
from shoplens.session import default_settings
from shoplens.sources.files import read_parquet, table_path
from shoplens.sources.scratch import materialize

MAX_DOC_ID = 2**63 - 1

# Once a step's result is materialized, its shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up shuffle files on the executors."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_bytes() -> Column:
    """Return the raw UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def doc_key(docs: DataFrame) -> Column:
    """Hash id and text into a key that stays evenly distributed even if ids or texts repeat."""
    return xxhash64(docs["doc_id"].cast("long"), coalesce(docs["text"], lit("")))


def select_with_doc_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``doc_key`` and the given columns, to avoid name collisions."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, doc_key(docs).alias("doc_key"), *columns)


def doc_order() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return coalesce(col("doc_id"), lit(MAX_DOC_ID)).alias("doc_order")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on id and key, leaving the remaining rows unchanged.

    Only rows whose key passes a bit filter built from the exclusions are shuffled for the join.
    """
    excluded_keys = store(exclusions.select("doc_id", "doc_key").distinct())
    is_candidate = might_contain_expr(excluded_keys.select("doc_key"), doc_key(docs))
    join_condition = (doc_key(docs) == excluded_keys["doc_key"]) & docs[
        "doc_id"
    ].eqNullSafe(excluded_keys["doc_id"])
    false_positives = docs.where(is_candidate).join(
        excluded_keys.hint("merge"), join_condition, "left_anti"
    )
    return docs.where(~is_candidate).union(false_positives)
