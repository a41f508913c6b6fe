"""A learned index that maps ranks to values in a sorted sequence.

Linear segments are fitted with the shrinking cone algorithm of Galakatos et al. (2019), which bounds
the prediction error. As in Boffa et al. (2021), the residuals are stored alongside the segments.
This makes lookups exact while using just over one byte per value instead of eight.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# The largest error bound for which residuals fit in a signed byte.
MAX_ERROR = 127

# Number of values first tested when extending a segment. Doubles each time they all fit.
INITIAL_LOOKAHEAD = 512


@dataclass(frozen=True)
class RankIndex:
    """A piecewise linear model: first rank, intercept and slope per segment, and a residual per rank."""

    first_ranks: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate the values at the given ranks, to within the fitted error bound."""
        segments = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        offsets = ranks - self.first_ranks[segments]
        return _predict_linear(
            self.intercepts[segments], self.slopes[segments], offsets
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact values at the given zero-based ranks."""
        return self.predict(ranks) + self.residuals[ranks]

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Count the indexed values less than each given value, using binary search."""
        low = np.zeros(len(values), np.int64)
        high = np.full(len(values), len(self.residuals))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.select(middle) < values[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def fit_rank_index(
    blocks: Iterable[np.ndarray], max_error: int = MAX_ERROR
) -> RankIndex:
    """Fit an index to an ascending sequence streamed in blocks, holding one in memory at a time."""
    if not 0 <= max_error <= MAX_ERROR:
        raise ValueError(f"max_error must lie between 0 and {MAX_ERROR}")
    first_ranks = []
    intercepts = []
    slopes = []
    residuals = bytearray()
    for values in blocks:
        while len(values):
            length, slope = _fit_longest_segment(values, max_error)
            first_ranks.append(len(residuals))
            intercepts.append(values[0])
            slopes.append(slope)
            segment_residuals = values[:length] - _predict_linear(
                values[0], slope, np.arange(length)
            )
            residuals += segment_residuals.astype(np.int8).tobytes()
            values = values[length:]
    return RankIndex(
        np.array(first_ranks, np.int64),
        np.array(intercepts, np.int64),
        np.array(slopes, float),
        np.frombuffer(residuals, np.int8),
    )


def _fit_longest_segment(values: np.ndarray, max_error: int) -> tuple[int, float]:
    """Return the length and slope of the longest prefix that fits a line through the first value.

    Each value narrows the cone of slopes that stay within ``max_error``, until the cone is empty.
    """
    length, lookahead = 1, INITIAL_LOOKAHEAD
    min_slope, max_slope = 0.0, np.inf
    while length < len(values):
        deltas = values[length : length + lookahead] - values[0]
        offsets = np.arange(length, length + len(deltas), dtype=float)
        lower_bounds = np.maximum(
            np.maximum.accumulate((deltas - max_error) / offsets), min_slope
        )
        upper_bounds = np.minimum(
            np.minimum.accumulate((deltas + max_error) / offsets), max_slope
        )
        n_feasible = np.count_nonzero(lower_bounds <= upper_bounds)
        if n_feasible:
            min_slope = lower_bounds[n_feasible - 1]
            max_slope = upper_bounds[n_feasible - 1]
        length += n_feasible
        if n_feasible < len(deltas):
            break
        lookahead *= 2
    return length, min_slope


def _predict_linear(
    intercept: np.ndarray, slope: np.ndarray | float, offsets: np.ndarray
) -> np.ndarray:
    return intercept + np.rint(slope * offsets).astype(np.int64)
