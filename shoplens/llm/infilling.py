"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), split at token boundaries.

Each text is split into a prefix, middle and suffix, and the middle is moved to the end so that a
model learns to generate it from the context on both sides. The split points depend on the token
count, which is known only after the text has been scanned. Token boundaries are therefore streamed
into a learned rank index, which predicts each split point and corrects it with its residual. The
Python UDF returns two offsets rather than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    sha2,
    substring_index,
    when,
)

from shoplens.llm.arrays import flatten_bytes
from shoplens.llm.corpus import sanitize_text
from shoplens.llm.rank_index import fit_rank_index
from shoplens.llm.workers import prepare_workers

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Token boundaries are computed in blocks of this many bytes, regardless of text length.
BLOCK_BYTES = 1 << 18

SPLIT_TYPE = "struct<n_tokens: long, prefix_bytes: long, middle_bytes: long>"


@dataclass(frozen=True)
class Sentinels:
    """Markers placed before each part. None may contain another, or overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        has_substring = any(inner in outer for inner, outer in permutations(markers, 2))
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(markers, markers)
            for start in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "With these sentinels a transformed text could be read in two ways"
            )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    transformed_pct: int = 90,
    suffix_first_pct: int = 20,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Apply the fill-in-the-middle transformation to a deterministic sample of documents.

    Returns ``doc_id``, ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text`` for
    each row. A token is a run of A-Z and a-z, or any other single character. The two split points
    and the form are derived from the SHA-256 of the seed and id, so reruns are reproducible.
    ``transformed_pct`` percent of the texts are transformed, and ``suffix_first_pct`` percent of
    those use ``spm`` instead of ``psm``. Equal split points produce an empty middle.

    The rest stay ``plain`` with null lengths, as do empty texts and texts containing a sentinel.
    Null text is treated as empty, and long texts are not truncated. A null id is hashed as an empty
    string, and rows with the same id get the same random draws. Other columns are ignored, and
    empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    cut_draw_a, cut_draw_b, transform_draw, form_draw = (
        conv(digest.substr(8 * group + 1, 8), 16, 10).cast("long") for group in range(4)
    )
    text = col("text")
    is_ineligible = reduce(or_, map(text.contains, astuple(sentinels)), text == "")
    form = (
        when(is_ineligible | (transform_draw % 100 >= transformed_pct), PLAIN)
        .when(form_draw % 100 < suffix_first_pct, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    docs_with_cuts = docs.select(
        doc_id.alias("doc_id"), sanitize_text().alias("text")
    ).withColumns(
        {
            "form": form,
            "cuts": arrow_udf(locate_cuts, SPLIT_TYPE)(text, cut_draw_a, cut_draw_b),
        }
    )
    parts = docs_with_cuts.selectExpr(
        "*",
        "string(substr(binary(text), 1, cuts.prefix_bytes)) AS prefix",
        "string(substr(binary(text), cuts.prefix_bytes + 1, cuts.middle_bytes)) AS middle",
        "string(substr(binary(text), cuts.prefix_bytes + cuts.middle_bytes + 1)) AS suffix",
    )

    def concat_with_sentinels(*part_names: str) -> Column:
        marked_parts = (
            (lit(getattr(sentinels, name)), col(name)) for name in part_names
        )
        return concat(*(column for pair in marked_parts for column in pair))

    is_transformed = col("form") != PLAIN
    return parts.select(
        "doc_id",
        "cuts.n_tokens",
        "form",
        when(is_transformed, length("prefix")).cast("long").alias("prefix_chars"),
        when(is_transformed, length("middle")).cast("long").alias("middle_chars"),
        when(
            col("form") == PREFIX_FIRST,
            concat_with_sentinels("prefix", "suffix", "middle"),
        )
        .when(
            col("form") == SUFFIX_FIRST,
            concat_with_sentinels("suffix", "prefix", "middle"),
        )
        .otherwise(text)
        .alias("text"),
    )


def restore_text(
    text: str = "text", form: str = "form", sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from the transformed ``text`` and ``form`` columns."""
    context = substring_index(text, sentinels.middle, 1)

    def extract_part(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(context, start_sentinel, -1), end_sentinel, 1
        )

    restored = concat(
        extract_part(sentinels.prefix, sentinels.suffix),
        substring_index(text, sentinels.middle, -1),
        extract_part(sentinels.suffix, sentinels.prefix),
    )
    return when(col(form) == PLAIN, col(text)).otherwise(restored)


def locate_cuts(texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    """Return each text's token count and its prefix and middle byte lengths for the given draws."""
    data, offsets = flatten_bytes(texts)
    index = fit_rank_index(iter_token_boundaries(data, offsets))
    text_ranks = index.rank(offsets)
    n_tokens = np.diff(text_ranks)
    cut_indices = np.stack([one_draw.to_numpy(), other_draw.to_numpy()]) % (
        n_tokens + 1
    )
    middle_start, middle_end = index.select(
        text_ranks[:-1] + np.sort(cut_indices, axis=0)
    )
    fields = {
        "n_tokens": n_tokens,
        "prefix_bytes": middle_start - offsets[:-1],
        "middle_bytes": middle_end - middle_start,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_token_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield token start offsets in concatenated UTF-8 texts block by block, then the end offset."""
    follows_letter = False
    for block_start in range(0, len(data), BLOCK_BYTES):
        block = data[block_start : block_start + BLOCK_BYTES]
        is_letter = (block | 0x20) - np.uint8(ord("a")) < 26
        continues_word = is_letter & np.insert(is_letter[:-1], 0, follows_letter)
        is_token_start = ~continues_word & (block & 0xC0 != 0x80)
        start_row, stop_row = np.searchsorted(
            offsets, [block_start, block_start + len(block)]
        )
        is_token_start[offsets[start_row:stop_row] - block_start] = True
        follows_letter = is_letter[-1]
        yield block_start + np.flatnonzero(is_token_start)
    yield offsets[-1:]
