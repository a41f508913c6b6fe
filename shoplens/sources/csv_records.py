"""Parallel record boundary detection for CSV files with multiline quoted values.

A task that starts mid-file cannot know whether it is inside a quoted value. Each line is therefore
evaluated for both start states (outside and inside quotes) to get its end state. These state
mappings are composed first across the lines of each input split, then across the splits of each
file, whose initial state is known. This identifies the lines where multiline records open and
close, so only the lines in those spans need to be reassembled. As in Spark's own parser, a quote
inside an unquoted value is treated as a literal character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    from_csv,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.functions.expressions import lowercase, to_aliased_columns, quoted
from shoplens.functions.sizing import (
    estimate_size_bytes,
    get_max_split_bytes,
    estimate_split_bytes,
)
from shoplens.functions.windows import Timeline, over
from shoplens.sources import filesystem
from shoplens.sources.scratch import materialize

# Sort keys that order scanned rows by file name, then by position within the file.
SCAN_ORDER = {
    "file": "input_file_name()",
    "split": "input_file_block_start()",
    "row": "monotonically_increasing_id()",
}

# Match complete fields, then one with an unclosed quote. Possessive quantifiers avoid backtracking.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

# A file is plain text if its first line has no control characters and ends within HEADER_BYTES.
_PLAIN_LINE_PATTERN = re.compile(rb"[^\x00-\x08\n-\x1f]*\r?\n")
HEADER_BYTES = 1 << 16

# ``from_csv`` treats the noncharacter U+FFFF as a record terminator, so escape it before parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file ends inside a quoted value."""


def is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether Spark would split the largest file across tasks when reading line by line.

    Compressed files and files with CR-only line endings are treated as non-splittable.
    """
    total_bytes = estimate_size_bytes(spark.read.text(path))
    split_bytes = estimate_split_bytes(spark, total_bytes)
    if total_bytes <= split_bytes:
        return False
    largest_size, largest_path = _find_largest_file(spark, path)
    first_bytes = filesystem.read_first_bytes(spark, largest_path, HEADER_BYTES)
    return largest_size > split_bytes and bool(_PLAIN_LINE_PATTERN.match(first_bytes))


def needs_parallel_read(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the maximum split size.

    Record boundary detection takes several passes, so smaller files are faster in a single task.
    """
    return _find_largest_file(spark, path)[0] > get_max_split_bytes(spark)


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans multiple lines, stopping at the first match."""
    return not spark.read.text(path).where(_has_unclosed_quote(col("value"))).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record`` with its ``file``, starting ``line`` and ``is_header`` flag.

    Lines are numbered across all files in name order, and empty lines between records are skipped.
    In files with CRLF line endings, CRLF is normalized to LF, matching Spark's own reader.
    """
    lines = _read_numbered_lines(spark, path)
    span_lines = _find_multiline_spans(lines)
    sorted_values = "array_sort(collect_list(struct(line, value))).value"
    multiline_records = (
        lines.join(span_lines, "line")
        .groupBy("file", "header", "opened_at")
        .agg(*to_aliased_columns(value=rf"array_join({sorted_values}, '\n')"))
        .withColumnRenamed("opened_at", "line")
    )
    # Unlike an anti-join, this blocks pushdown of later filters, so both joins can reuse a shuffle.
    single_line_records = lines.join(span_lines, "line", "left").selectExpr(
        "file", "header", "line", "IF(opened_at IS NULL, value, NULL) AS value"
    )
    records = single_line_records.unionByName(multiline_records)
    trimmed = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return records.where(r"value NOT IN ('', '\r')").selectExpr(
        "file",
        "line",
        "line = header.line AS is_header",
        rf"IF(header.has_return, replace({trimmed}, '\r\n', '\n'), {trimmed}) AS record",
    )


def parse_records(
    records: DataFrame,
    header: Sequence[str],
    schema: StructType | None,
    dialect: Mapping[str, str],
) -> DataFrame:
    """Parse non-header records into ``fields`` and ``line``, inferring the schema if none is given.

    A malformed record or a file with a mismatched header raises an error.
    """
    options = {**dialect, "header": "false", "mode": "FAILFAST"}
    schema = (
        schema
        or _parse_with_inferred_schema(records.where("NOT is_header"), options)
        .toDF(*header)
        .schema
    )
    header_ddl = ", ".join(f"{quoted(name)} string" for name in header)
    expected_header = struct(*(lit(name.lower()).alias(name) for name in header))
    header_matches = (
        from_csv(expr(lowercase("record")), header_ddl, options) == expected_header
    )
    error_msg = concat(
        lit("The header differs from that of the other files in "), "file"
    )
    is_data = when(col("is_header"), assert_true(header_matches, error_msg).isNotNull())
    fields = from_csv(
        _replace_substrings(col("record"), _ESCAPES), schema.toDDL(), options
    )
    parsed = records.where(is_data.otherwise(True)).select(
        fields.alias("fields"), "line"
    )

    def unescape_field(field: StructField) -> Column:
        replacements = [
            pair[::-1] for pair in reversed(_ESCAPES) if field.dataType == StringType()
        ]
        return _replace_substrings(col("fields")[field.name], replacements).alias(
            field.name
        )

    return parsed.withColumn("fields", struct(*map(unescape_field, schema)))


def _find_largest_file(spark: SparkSession, path: str) -> tuple[int, str]:
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr("max(length)", "max_by(path, length)").first()


def _replace_substrings(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    replaced, has_match = text, lit(False)
    for old, new in replacements:
        replaced = replace(replaced, lit(old), lit(new))
        has_match |= text.contains(old)
    return when(has_match, replaced).otherwise(text)


def _parse_with_inferred_schema(
    records: DataFrame, options: Mapping[str, str]
) -> DataFrame:
    """Parse records with the JVM CSV reader, the only way to infer types without Python serde."""
    spark = records.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    java_dataset = getattr(records.select("record")._jdf, "as")(string_encoder)
    return DataFrame(
        spark.read.options(**options, inferSchema=True)._jreader.csv(java_dataset),
        spark,
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their input ``split``, global ``line`` number and file's ``header`` line.

    The scan is materialized first, as a rescan could produce different splits if the cluster is
    resized.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *to_aliased_columns(**SCAN_ORDER), "value"
        )
    )
    non_empty_row = r"IF(value IN ('', '\r'), NULL, struct(row, endswith(value, '\r') AS has_return))"
    splits = lines.groupBy("file", "split").agg(
        *to_aliased_columns(
            n_lines="count(*)", last_row="max(row)", top=f"min({non_empty_row})"
        )
    )
    first_line = (
        "IF(top IS NULL, NULL, struct(top.row + shift AS line, top.has_return))"
    )
    offsets = splits.selectExpr(
        "*", f"sum(n_lines) {over(order='file, split')} - last_row AS shift"
    )
    split_metadata = offsets.selectExpr(
        "*", f"min({first_line}) {over(['file'])} AS header"
    )
    joined = lines.join(materialize(split_metadata), ["file", "split"])
    # Make the join key non-nullable so Spark does not infer an IsNotNull filter for inner joins.
    return joined.selectExpr(
        "file", "split", "header", "nvl(row + shift, 0) AS line", "value"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to the record's starting line, ``opened_at``."""
    transitions = materialize(_find_candidate_transitions(lines))
    start_states = materialize(_resolve_split_start_states(transitions))
    if unclosed := start_states.where("is_unclosed").first():
        raise UnclosedQuoteError(f"The file {unclosed.file} ends within a quoted value")
    closing_lines = transitions.where("NOT is_open").join(
        start_states, ["file", "split", "starts_inside"]
    )
    spans = closing_lines.selectExpr(
        "coalesce(turn_before, earlier_turn) AS opened_at", "line"
    )
    return materialize(
        spans.selectExpr("opened_at", "explode(sequence(opened_at, line)) AS line")
    )


def _find_candidate_transitions(lines: DataFrame) -> DataFrame:
    """Find lines that open or close a multiline record, for both possible split start states.

    ``starts_inside`` is the assumed start state, ``is_open`` is whether the line leaves the record
    open, and ``turn_before`` is the line number of the previous transition in the same split.
    """
    line_window = Timeline("line", ["file", "split"])
    end_states = lines.where(col("value").contains('"')).select(
        "file",
        "split",
        "line",
        _has_unclosed_quote(col("value")).alias("from_outside"),
        _has_unclosed_quote(concat(lit('"'), "value")).alias("from_inside"),
    )
    change_cols = to_aliased_columns(
        if_outside=f"nullif(from_outside, coalesce({line_window.lag('from_outside', 1)}, false))",
        if_inside=f"nullif(from_inside, coalesce({line_window.lag('from_inside', 1)}, true))",
    )
    unpivot_expr = (
        "stack(2, false, if_outside, true, if_inside) AS (starts_inside, is_open)"
    )
    state_changes = _accumulate_state_effects(end_states, line_window).select(
        "*", *change_cols
    )
    transitions = state_changes.selectExpr("file", "split", "line", unpivot_expr).where(
        "is_open IS NOT NULL"
    )
    transition_window = Timeline("line", ["file", "split", "starts_inside"])
    return transitions.select(
        "*", *to_aliased_columns(turn_before=transition_window.lag("line", 1))
    )


def _resolve_split_start_states(transitions: DataFrame) -> DataFrame:
    """Resolve whether each split actually starts inside quotes (``starts_inside``).

    ``earlier_turn`` is the line number of the last transition in the file's preceding splits.
    ``is_unclosed`` is true for a file's last split if it ends inside quotes.
    """
    split_window = Timeline("split", ["file"])
    outside_line = "IF(starts_inside, NULL, line)"
    inside_line = "IF(starts_inside, line, NULL)"
    end_states = transitions.groupBy("file", "split").agg(
        *to_aliased_columns(
            from_outside=f"coalesce(max_by(is_open, {outside_line}), false)",
            from_inside=f"coalesce(max_by(is_open, {inside_line}), true)",
            last_if_outside=f"max({outside_line})",
            last_if_inside=f"max({inside_line})",
        )
    )
    start_cols = to_aliased_columns(
        starts_inside=f"coalesce({split_window.lag('from_outside', 1)}, false)"
    )
    start_states = _accumulate_state_effects(end_states, split_window).select(
        "*", *start_cols
    )
    last_transition = "IF(starts_inside, last_if_inside, last_if_outside)"
    boundary_cols = to_aliased_columns(
        earlier_turn=f"max({last_transition}) {split_window.rows(None, -1)}",
        is_unclosed=f"from_outside AND split = max(split) {split_window.whole}",
    )
    return start_states.select("file", "split", "starts_inside", *boundary_cols)


def _accumulate_state_effects(end_states: DataFrame, window: Timeline) -> DataFrame:
    """Replace each row's state mapping with the composition of all rows up to and including it.

    A row preserves the quote state, flips it, or resets it to a fixed value. The result therefore
    depends only on the last reset and the parity of the flips since then.
    """
    running_window = window.rows(None, 0)
    flip_count = f"count_if(from_outside AND NOT from_inside) {running_window}"
    last_reset = f"last(IF(from_outside = from_inside, from_inside != flipped, NULL), true) {running_window}"
    cumulative_cols = {
        "from_outside": expr(f"coalesce({last_reset}, false) != flipped"),
        "from_inside": expr(f"coalesce({last_reset}, true) != flipped"),
    }
    return end_states.selectExpr("*", f"{flip_count} % 2 = 1 AS flipped").withColumns(
        cumulative_cols
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
