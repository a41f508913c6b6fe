"""Cross-document deduplication of lines such as menus and footers, using only Spark SQL functions.

Each line is reduced to its hash, document and position. The rows are range-partitioned by hash and
sorted by document and position, so each line's first occurrence precedes its duplicates. The result
is joined back to the documents as bitmaps of lines to keep, so the text itself is not shuffled.

Bitmaps are run-length encoded. An unchanged document has a single run regardless of its length.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    rank,
    sha2,
    size,
    sort_array,
    split,
    translate,
    unhex,
    when,
)

from shoplens.functions.joins import (
    SALT_BUCKET_SIZE_RATIO,
    SKEW_SAMPLE_FRACTION,
    lookup,
    join_group_totals,
)
from shoplens.llm.corpus import doc_order, select_with_doc_key, store, sanitize_text
from shoplens.session import get_shuffle_partitions
from shoplens.sources.scratch import keeps_only_result

MIN_KEY_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Length of the truncated SHA-256. The chance of any collision among a trillion lines is about 1e-15.
HASH_BYTES = 16


@keeps_only_result
def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, within_documents: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``n_lines``, ``n_dropped`` and ``keep`` for each document.

    ``keep`` lists the runs of retained lines by zero-based ``start`` and ``length``. A line's dedup
    key is its text with ASCII whitespace trimmed and A-Z lowercased. Lines whose key has at least
    ``min_chars`` characters are retained only in the lowest-id document containing that key. That
    document keeps every occurrence, or only the first if ``within_documents`` is set.

    A null or empty text counts as one empty line, and long texts are not truncated. Null ids sort
    last, and lines tied for first occurrence are all retained. Duplicate rows count once and other
    columns are ignored. Empty input returns no rows.
    """
    lines = store(_hash_lines(docs, min_chars))
    deduped_df = _keep_first_occurrences(
        lines.where("hash IS NOT NULL"), within_documents
    )
    # Also include each document's first line, so that a document with no retained lines gets a row.
    passthrough_df = lines.where("hash IS NULL OR position = 0").withColumn(
        "position", expr("if(hash IS NULL, position, NULL)")
    )
    lines_by_doc = deduped_df.unionByName(passthrough_df).groupBy(
        "doc_id", "doc_key", "n_lines"
    )
    run_starts_sql = "filter(kept, (line, i) -> NOT get(kept, i - 1) <=> line - 1)"
    run_ends_sql = "filter(kept, (line, i) -> NOT get(kept, i + 1) <=> line + 1)"
    run_struct_sql = "named_struct('start', first, 'length', last - first + 1)"
    return lines_by_doc.agg(
        sort_array(collect_set("position")).alias("kept")
    ).selectExpr(
        "doc_id",
        "doc_key",
        "bigint(n_lines) AS n_lines",
        "bigint(n_lines - size(kept)) AS n_dropped",
        f"zip_with({run_starts_sql}, {run_ends_sql}, (first, last) -> {run_struct_sql}) AS keep",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the filtered ``text`` for each input row.

    Retained lines are joined with newlines. Documents without a bitmap keep all their lines.
    """
    changed_df = store(
        bitmaps.where("n_dropped > 0").select("doc_key", "n_dropped", "keep")
    )
    joined_df = lookup(
        select_with_doc_key(docs, sanitize_text().alias("text")), changed_df, "doc_key"
    )
    kept_lines_sql = (
        "flatten(transform(keep, run -> slice(lines, run.start + 1, run.length)))"
    )
    return joined_df.withColumn("lines", _split_lines(col("text"))).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "zeroifnull(n_dropped) AS n_dropped",
        rf"if(keep IS NULL, text, array_join({kept_lines_sql}, '\n')) AS text",
    )


def remove_duplicate_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, within_documents: bool = False
) -> DataFrame:
    """Deduplicate lines by running ``keep_bitmaps`` followed by ``apply_bitmaps``."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars, within_documents))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode documents into lines with a ``position`` and a ``hash``, which is null for short keys."""
    split_df = select_with_doc_key(
        docs, _split_lines(sanitize_text()).alias("lines")
    ).withColumn("n_lines", size("lines"))
    lines = split_df.selectExpr("*", "posexplode(lines) AS (position, line)").drop(
        "lines"
    )
    trimmed_df = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    digest = sha2(translate("line", ascii_uppercase, ascii_lowercase), 256)
    line_hash = when(
        length("line") >= min_chars, unhex(digest.substr(1, 2 * HASH_BYTES))
    )
    return trimmed_df.withColumn("hash", line_hash).drop("line")


def _keep_first_occurrences(lines: DataFrame, within_documents: bool) -> DataFrame:
    """Keep the top-ranked lines per hash. Spark streams a rank = 1 filter without buffering duplicates."""
    sort_cols = [asc_nulls_last("doc_id"), "position"]
    sorted_df = (
        _thinned(lines)
        .repartitionByRange("hash")
        .sortWithinPartitions("hash", *sort_cols)
    )
    window = Window.partitionBy("hash").orderBy(
        *sort_cols[: 2 if within_documents else 1]
    )
    return (
        sorted_df.withColumn("rank", rank().over(window)).where("rank = 1").drop("rank")
    )


def _thinned(lines: DataFrame) -> DataFrame:
    """Mitigate partition skew by keeping only the first document's lines for each hot hash.

    Hot hashes are detected from a sample, which affects only the stage at which their duplicates
    are dropped, not the final result. Each fills at least half a partition, so the number broadcast
    is at most twice the partition count.
    """
    counts_df = (
        lines.sample(fraction=SKEW_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    )
    skew_threshold = SALT_BUCKET_SIZE_RATIO / get_shuffle_partitions(lines.sparkSession)
    with_total_df = join_group_totals(
        counts_df, counts_df.selectExpr("sum(count) AS probed")
    )
    hot_keys_df = with_total_df.where(
        f"count > 1 AND count >= {skew_threshold} * probed"
    ).select("hash")
    first_docs = lines.join(broadcast(hot_keys_df), "hash").groupBy("hash")
    first_docs = store(first_docs.agg(F.min(doc_order()).alias("leader")))
    first_doc_lines_df = lines.join(broadcast(first_docs), "hash").where(
        doc_order() == col("leader")
    )
    non_skewed_df = lines.join(broadcast(first_docs), "hash", "left_anti")
    return non_skewed_df.unionByName(
        store(first_doc_lines_df.drop("leader").distinct())
    )
