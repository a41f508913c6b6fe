"""Near-duplicate detection with SimHash, using covering LSH to avoid false negatives.

Each hash table keys a fingerprint by the bits of one mask. The masks follow Pagh (2016), "Locality-
sensitive hashing without false negatives": for any ``radius`` bits in which two fingerprints
differ, at least one mask excludes all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct, to_json
from xxhash import xxh64_intdigest

from shoplens.functions.expressions import quoted
from shoplens.functions.joins import lookup
from shoplens.llm.components import component_roots, union_components
from shoplens.llm.corpus import (
    doc_order,
    select_with_doc_key,
    store,
    text_bytes,
    exclude_documents,
)
from shoplens.llm.workers import (
    Batches,
    Columns,
    map_batches,
    columns_to_numpy,
    align_batches_to_groups,
)
from shoplens.sources.scratch import keeps_only_result

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHINGLE_SEED = 42

# Larger buckets are not compared pairwise, but split again on the bits their mask excluded.
MAX_BUCKET_SIZE = 1024

# Shingles are processed in chunks of this size so that per-bit counts fit in 16-bit counters.
MAX_SHINGLES_PER_CHUNK = 65535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components of fingerprints at most ``radius`` bits apart.

    Returns one row per input row: ``doc_id``, ``doc_key``, the ``fingerprint`` as a signed long,
    ``component_id`` (the component's smallest id), ``component_size`` in rows, and ``is_first`` for
    the component's canonical document. ``bucket_limit`` only affects how the work is partitioned.

    Null texts and texts with no words have fingerprint zero and are linked like any other; long
    texts are not truncated. Null ids sort last, and texts sharing an id are ordered by hash.
    Duplicate rows get the same result, other columns are ignored, and empty input yields no rows.
    """
    texts = select_with_doc_key(docs, text_bytes().alias("text"))
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = store(
        map_batches(
            texts, fingerprint_fn, "doc_key long, doc_id long, fingerprint long"
        )
    )
    edges = close_links(fingerprints.select("fingerprint"), radius, bucket_limit)
    roots = component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup(fingerprints, roots, "fingerprint")
    members = store(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min(struct(doc_order(), "doc_key", "doc_id")).alias("first"),
        count("*").alias("component_size"),
    )
    return lookup(members, components, "root", "inner").selectExpr(
        "doc_id",
        "doc_key",
        "fingerprint",
        "first.doc_id AS component_id",
        "component_size",
        "doc_key = first.doc_key AND doc_id <=> first.doc_id AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each component's canonical document.

    Documents are filtered by key; only canonical documents with duplicate rows need a sort.
    """
    members = find_near_duplicates(docs, shingle_words, radius).where(
        "component_size > 1"
    )
    duplicates = members.groupBy("doc_id", "doc_key", "is_first").count()
    duplicates = store(duplicates.where("NOT is_first OR count > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    canonical_keys = duplicates.where("is_first")
    if canonical_keys.isEmpty():
        return unique_docs
    join_keys = ["doc_key", "doc_order"]
    rows = select_with_doc_key(docs, doc_order(), struct("*").alias("row"))
    duplicate_rows = rows.join(
        store(canonical_keys.select("doc_key", doc_order())), join_keys, "left_semi"
    )
    # Rows with the same id and text can still differ in other columns, which break the tie.
    dedup_window = Window.partitionBy(join_keys).orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = duplicate_rows.withColumn(
        "copy", row_number().over(dedup_window)
    ).where("copy = 1")
    return unique_docs.union(
        deduplicated.select(*(f"row.{quoted(name)}" for name in docs.columns))
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, MAX_SHINGLES_PER_CHUNK), ">u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big")


@lru_cache(maxsize=4096)
def covering_masks(radius: int, fixed: int = 0) -> np.ndarray:
    """Return masks that keep the ``fixed`` bits; any ``radius`` other bits are excluded by one.

    Each free bit gets a non-zero label of ``radius`` + 1 bits, and a label's mask keeps the bits
    whose own label has an odd dot product with it. ``radius`` labels cannot span the whole space
    over GF(2), so some label is orthogonal to all of them.
    """
    labels = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = list(
        zip((bit for bit in range(64) if not fixed >> bit & 1), cycle(labels))
    )
    masks = [
        fixed % 2**64
        | sum(
            1 << bit
            for bit, bit_label in free_bits
            if (bit_label & label).bit_count() % 2
        )
        for label in labels
    ]
    return np.array(masks, np.uint64).view(np.int64)


@keeps_only_result
def close_links(
    prints: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``high`` > ``low`` with the same connectivity as all pairs within ``radius``.

    Fingerprints are deduplicated, and each task emits a spanning forest instead of all its pairs.
    Each split of an oversized bucket fixes more bits, so splitting terminates after a few levels.
    """
    if bucket_limit < 2**radius:
        raise ValueError(f"bucket_limit must be at least {2**radius} for this radius")
    pending = prints.select("fingerprint", lit(0).cast("long").alias("mask"))
    expand_fn = partial(_expand_to_buckets, radius=radius)
    link_fn = partial(_link_within_buckets, radius=radius)
    forests = []
    while True:
        entries = map_batches(
            store(pending.distinct()), expand_fn, "fingerprint long, mask long"
        )
        entries = entries.selectExpr(
            "*", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = store(
            bucket_sizes.where(col("count") > bucket_limit).select("bucket")
        )
        within_limit = lookup(entries, oversized, "bucket", "left_anti").drop("mask")
        buckets = within_limit.repartition("bucket").sortWithinPartitions("bucket")
        forests.append(map_batches(buckets, link_fn, "high long, low long"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, map(store, forests)).distinct()
        pending = lookup(entries, oversized, "bucket", "left_semi").drop("bucket")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = [
            compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield {
            "doc_key": batch["doc_key"],
            "doc_id": batch["doc_id"],
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        }


def _expand_to_buckets(batches: Batches, radius: int) -> Iterator[Columns]:
    """Emit each fingerprint once per covering mask over the bits its current mask excludes."""
    for batch in batches:
        fingerprints, masks = columns_to_numpy(batch, "fingerprint", "mask")
        unique_masks, mask_indices = np.unique(masks, return_inverse=True)
        child_masks = np.stack(
            [covering_masks(radius, mask) for mask in unique_masks.tolist()]
        )
        yield {
            "fingerprint": np.repeat(fingerprints, child_masks.shape[1]),
            "mask": child_masks[mask_indices].ravel(),
        }


def _link_within_buckets(batches: Batches, radius: int) -> Iterator[Columns]:
    """Compare fingerprints within each bucket, and link each to the smallest in its component."""
    for batch in align_batches_to_groups(batches, "bucket"):
        buckets, fingerprints = columns_to_numpy(batch, "bucket", "fingerprint")
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows, offset = np.arange(len(fingerprints)), 0
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(fingerprints)]
            rows = rows[buckets[rows] == buckets[rows + offset]]
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matches = rows[distances <= radius]
            union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
