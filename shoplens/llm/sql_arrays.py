"""SQL expression builders for let bindings, prefix scans and regex replacement within a row."""

from __future__ import annotations

# Appending copies the array, so scan states are accumulated in blocks of this size.
SCAN_BLOCK_SIZE = 64


def let_sql(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, then ``body`` with them in scope."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def scan_sql(items: str, initial: str, step: str) -> str:
    """Build SQL for a prefix scan: an array of ``initial`` followed by the state after each item.

    ``step`` computes the next state from the accumulator ``so_far`` and the current ``item``.
    ``items`` must be the name of a non-empty array.
    """
    append_state = (
        f"array_append(states, {let_sql(step, so_far='element_at(states, -1)')})"
    )
    block_items = f"slice({items}, block_start, {SCAN_BLOCK_SIZE})"
    block = f"aggregate({block_items}, slice(element_at(blocks, -1), -1, 1), (states, item) -> {append_state})"
    append_block = f"(blocks, block_start) -> array_append(blocks, slice({block}, 2, {SCAN_BLOCK_SIZE}))"
    block_starts = f"sequence(1, size({items}), {SCAN_BLOCK_SIZE})"
    return (
        f"flatten(aggregate({block_starts}, array(array({initial})), {append_block}))"
    )


def replace_matches_sql(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces the n-th match of ``pattern`` with the n-th of ``replacements``."""
    segments = f"split({text}, r'{pattern}', -1)"
    return f"array_join(zip_with({segments}, {replacements}, (gap, fill) -> concat_ws('', gap, fill)), '')"
