"""Spark SQL expression builders with consistent null and division-by-zero handling.

The helpers take and return SQL strings, which ``to_aliased_columns`` converts to columns. Within
a single ``select``, an expression can reference earlier aliases (lateral column aliases).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Computed doubles are compared at this many decimal places, so that mathematically equal values
# compare equal regardless of summation order.
COMPARISON_DECIMALS = 9


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``alias=sql`` keyword arguments to columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date | float) -> str:
    """Format a constant as a SQL literal. Floats such as 0.25 become exact decimals."""
    if isinstance(value, str):
        # Escaping the brace also prevents Spark's ${...} variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return repr(value)


def is_in(value: str, choices: Iterable[str | float]) -> str:
    """Build an ``IN`` predicate that tests a value against the given constants."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def lowercase(text: str) -> str:
    """Lowercase text. ASCII skips ``lower``, which takes seconds to load case tables on first use."""
    ascii_lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), {ascii_lowered}, lower({text}))"


def indicator(condition: str) -> str:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return f"IF({condition}, 1, 0)"


def null_as_false(condition: str) -> str:
    """Coalesce a null condition to false."""
    return f"coalesce({condition}, false)"


def case_when(rules: Iterable[tuple[str, str]], default: str) -> str:
    """Return the label of the first matching ``(label, condition)`` rule, or the default."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def bucketize(value: str, thresholds: Iterable[tuple[str, float]], default: str) -> str:
    """Return the label of the first ``(label, threshold)`` exceeded, or the default. Keeps nulls."""
    rules = ((label, f"{value} > {threshold}") for label, threshold in thresholds)
    return f"IF({value} IS NULL, NULL, {case_when(rules, default)})"


def total(value: str) -> str:
    """Return the sum, or 0 if there are no values."""
    return f"coalesce(sum({value}), 0)"


def mean(value: str) -> str:
    """Return the mean from the exact sum, avoiding decimal rounding; null if there are no values."""
    return safe_divide(f"sum({value})", f"count({value})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null when the denominator is 0."""
    return f"try_divide(100 * double({numerator}), double({denominator}))"


def percent_change(value: str, baseline: str) -> str:
    """Return the percent change from the baseline, or null when the baseline is 0."""
    return percent(f"{value} - {baseline}", baseline)


def clip(value: str, low: float | None = None, high: float | None = None) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low_branch = "" if low is None else f"WHEN {value} < {low} THEN {low} "
    high_branch = "" if high is None else f"WHEN {value} > {high} THEN {high} "
    return f"CASE {low_branch}{high_branch}ELSE {value} END"


def round_for_comparison(value: str) -> str:
    """Round away floating-point noise before checking ties or thresholds."""
    return f"round({value}, {COMPARISON_DECIMALS})"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double half to even, ignoring floating-point noise when detecting ties."""
    scaled = f"rint(({value}) * 1e{COMPARISON_DECIMALS})"
    return f"rint({scaled} / 1e{COMPARISON_DECIMALS - decimals}) / 1e{decimals}"


def has_multiple_values(value: str) -> str:
    """Check whether a group contains at least two distinct values."""
    return f"min({value}) < max({value})"


def correlation(x: str, y: str) -> str:
    """Return Pearson's r over rows where both values are non-null; null if either is constant."""
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return f"IF({has_multiple_values(paired_x)} AND {has_multiple_values(paired_y)}, {clip(r, -1, 1)}, NULL)"
