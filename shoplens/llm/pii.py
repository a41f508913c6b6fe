"""Format-preserving pseudonymization of PII, using only SQL expressions.

Equal values map to the same pseudonym in every document, and distinct values to distinct ones, with
no shuffle and no lookup table. ``pii_formats`` defines the PII types and their permutations.

Text is split into segments (``pieces``) at every token where a PII pattern matches, and each
candidate is validated independently. An invalid match therefore cannot hide a value that it
contains or overlaps. Overlaps are resolved afterwards, among valid matches only. A checksum can
pass by chance, so a discarded match may be the real value: any part of it that the selected matches
do not cover is permuted too.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, when

from shoplens.functions.expressions import quoted
from shoplens.llm.pii_formats import (
    HIGH_CONFIDENCE_PII_TYPES,
    LIKELY_PII_TYPES,
    PiiType,
    scramble_tokens,
)
from shoplens.llm.sql_arrays import let_sql, scan_sql

PII_TYPES = HIGH_CONFIDENCE_PII_TYPES + LIKELY_PII_TYPES

# Match boundaries: no adjacent letter or digit, except for a time component after a date.
START = r"(?<![0-9A-Za-z])"
END = r"(?:(?![0-9A-Za-z])|(?=T\d\d))"

# No valid value starts with two consecutive plain words, so pattern matching is skipped there.
PROSE_PATTERN = r"[A-Z]?+[a-z]*+[,.]?+ [A-Za-z]"

# Where one pattern matches, no other pattern reads this many characters past the end of the match.
WINDOW_PADDING = 70


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replaced PII ``kinds`` for each row.

    High-confidence types (email addresses, access keys, IBANs and payment cards) are replaced first,
    then US social security numbers, phone numbers, IP addresses and dates in the text between them.
    When matches overlap within either group, the earliest is selected. No part of a discarded
    high-confidence match is left in plaintext: its remainder is permuted token by token, but is not
    listed in ``kinds`` or linkable to other occurrences. Numbers that fail a checksum or range
    check, and invalid dates, are left unchanged.

    Dates must have a four-digit year and a numeric or English month. Ambiguous dates are parsed
    month-first, unless they are dot-separated.

    Anyone with the ``secret``, or with its digest from Spark's query plans and event logs, can
    reverse the pseudonyms. Null text stays null with empty ``kinds``, and long text is not
    truncated. Rows are processed independently, regardless of id. Other columns are ignored, and
    empty input gives empty output.
    """
    return docs.select("doc_id", _pseudonymized_struct(secret).alias("new")).select(
        "doc_id", "new.*"
    )


def pseudonymize_text_column(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize ``text`` and update ``n_chars`` if present, preserving all rows and columns."""
    nested_df = docs.select(
        struct("*").alias("old"), _pseudonymized_struct(secret).alias("new")
    )
    columns = {name: col(f"old.{quoted(name)}") for name in docs.columns}
    columns["text"] = col("new.text")
    if "n_chars" in columns:
        length = F.length("new.text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("new.kinds") > 0, length).otherwise(
            columns["n_chars"]
        )
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))


def _pseudonymized_struct(secret: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced ``kinds``, in text order."""
    if not secret:
        raise ValueError("The secret must not be empty")
    patterns = "|".join(
        pattern for pii_type in PII_TYPES for pattern in pii_type.layouts
    )
    candidate_pattern = f"(?!{PROSE_PATTERN})(?:{patterns}){END}"
    window_pattern = f"{START}(?=({candidate_pattern}(?s:.){{0,{WINDOW_PADDING}}}))"
    unchanged = "named_struct('text', text, 'kinds', CAST(array() AS array<string>))"
    rewritten = let_sql(
        _replace_matches_sql(secret),
        pieces=f"split(padded, r'{START}(?={candidate_pattern})', -1)",
    )
    # Prepend a space so that there is always a segment before the first candidate.
    return expr(
        let_sql(
            f"if(size(windows) = 0, {unchanged}, {rewritten})",
            padded="concat(' ', ifnull(text, ''))",
            windows=f"regexp_extract_all(padded, r'{window_pattern}', 1)",
        )
    )


def _replace_matches_sql(secret: str) -> str:
    """Build SQL for the result struct from the candidate ``windows`` and the text ``pieces``.

    A backward scan computes each candidate's distance to the next high-confidence match. Forward
    scans compute how many of its characters an earlier match has consumed, and how many are covered
    by any high-confidence match, including discarded ones.
    """
    segment_length = "length(pieces[item + 1])"
    distance_step = f"{segment_length} + if(get(certain, item + 1) IS NULL, so_far, 0)"
    distances = let_sql(
        scan_sql("starts", str(WINDOW_PADDING), distance_step),
        starts="sequence(size(windows) - 1, 0)",
    )
    likely_match = _first_valid_match_sql(
        LIKELY_PII_TYPES, "left(windows[at], rooms[at])"
    )
    covered_length = "if(so_far > 0, so_far, zeroifnull(length(valid[item].value)))"
    consumed_lengths = scan_sql(
        "starts", "0", f"greatest({covered_length} - {segment_length}, 0)"
    )
    match_length = "zeroifnull(length(certain[item].value))"
    end_offsets = scan_sql(
        "starts", "0", f"greatest(so_far - length(pieces[item]), {match_length})"
    )

    when_clauses = [
        f"WHEN {index} THEN {pii_type.pseudonym(_derive_key_sql(pii_type.name, secret))}"
        for index, pii_type in enumerate(PII_TYPES)
    ]
    pseudonym = let_sql(
        f"CASE found.kind {' '.join(when_clauses)} ELSE '' END", value="found.value"
    )
    remainder = scramble_tokens(
        "substr(piece, done + 1, reach - done)", _derive_key_sql("remains", secret)
    )
    suffix = let_sql(
        f"if(reach > done, concat({remainder}, substr(piece, reach + 1)), substr(piece, done + 1))",
        piece="pieces[at + 1]",
        done="coalesce(length(found.value), taken[at])",
        reach="reaches[at + 1]",
    )
    segments = f"transform(chosen, (found, at) -> concat({pseudonym}, {suffix}))"
    type_names = f"array{tuple(pii_type.name for pii_type in PII_TYPES)}"
    replaced_types = f"transform(filter(chosen.kind, kind -> kind IS NOT NULL), kind -> {type_names}[kind])"
    return let_sql(
        f"named_struct('text', concat_ws('', substr(pieces[0], 2), {segments}), 'kinds', {replaced_types})",
        certain=f"transform(windows, (ahead, at) -> {_first_valid_match_sql(HIGH_CONFIDENCE_PII_TYPES, 'ahead')})",
        rooms=f"reverse({distances})",
        valid=f"transform(certain, (found, at) -> coalesce(found, {likely_match}))",
        taken=let_sql(consumed_lengths, starts="sequence(0, size(windows) - 1)"),
        reaches=let_sql(end_offsets, starts="sequence(0, size(windows) - 1)"),
        chosen="transform(valid, (found, at) -> if(taken[at] = 0, found, NULL))",
    )


def _derive_key_sql(purpose: str, secret: str) -> str:
    """Derive a separate key for each purpose, such as a PII type, and return it as a SQL literal."""
    return repr(sha256(f"{purpose}|{secret}".encode()).hexdigest())


def _first_valid_match_sql(pii_types: Sequence[PiiType], window: str) -> str:
    """Build SQL for the first valid match (``kind`` index, ``value``) at candidate ``at``, or null."""
    matches_by_type = []
    for pii_type in pii_types:
        matches = (
            f"regexp_extract(around, r'^(?s:..)({pattern}){END}', 1)"
            for pattern in pii_type.layouts
        )
        is_valid = f"if(value = '', false, {pii_type.is_valid})"
        valid_matches = f"filter(array({', '.join(matches)}), value -> {is_valid})"
        match_struct = (
            f"named_struct('kind', {PII_TYPES.index(pii_type)}, 'value', value)"
        )
        matches_by_type.append(
            f"get(transform({valid_matches}, value -> {match_struct}), 0)"
        )
    window_with_context = f"concat(lpad(substr(pieces[at], -2), 2), {window})"
    return let_sql(
        f"coalesce({', '.join(matches_by_type)})", around=window_with_context
    )
