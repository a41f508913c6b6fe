"""Robust seasonal-trend decomposition (STL) of a single short series, for use inside a Spark task.

The method is from Cleveland, Cleveland, McRae and Terpenning, "STL: A Seasonal-Trend
Decomposition Procedure Based on Loess", Journal of Official Statistics 6(1), 1990.
"""

from __future__ import annotations

import math

import numpy as np

INNER_PASSES = 2
ROBUSTNESS_PASSES = 15


def stl(
    values: np.ndarray, period: int, seasonal_span: int = 7, robust: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a series at least two periods long.

    The trend and low-pass spans follow the paper's rules, which give 23 and 13 for a period of 12.
    """
    trend_span = math.ceil(1.5 * period / (1 - 1.5 / seasonal_span)) | 1
    low_pass_span = (period + 1) | 1
    positions = np.arange(len(values))
    trend = np.zeros(len(values))
    weights = np.ones(len(values))
    for _ in range(1 + ROBUSTNESS_PASSES if robust else 1):
        for _ in range(INNER_PASSES):
            smoothed_cycles = _smooth_cycle_subseries(
                values - trend, weights, period, seasonal_span
            )
            low_pass = smoothed_cycles
            for window_size in (period, period, 3):
                low_pass = np.convolve(
                    low_pass, np.full(window_size, 1 / window_size), "valid"
                )
            low_pass = loess(low_pass, np.ones(len(values)), low_pass_span, positions)
            seasonal = smoothed_cycles[period:-period] - low_pass
            trend = loess(values - seasonal, weights, trend_span, positions)
        weights = _bisquare_weights(
            values - trend - seasonal, scale=np.abs(values).max()
        )
    return trend, seasonal


def loess(
    values: np.ndarray, weights: np.ndarray, span: int, places: np.ndarray
) -> np.ndarray:
    """Evaluate local linear fits at ``places``, for evenly spaced values along the last axis."""
    length = values.shape[-1]
    window_size = min(span, length)
    neighbours = np.clip(places - window_size // 2, 0, length - window_size)[
        :, None
    ] + np.arange(window_size)
    offsets = neighbours - places[:, None]
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (span - window_size) // 2
    tricube_weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    local_weights = tricube_weights * weights[..., neighbours]
    # If every point in a neighbourhood is an outlier, fall back to the tricube weights alone.
    local_weights = np.where(
        local_weights.sum(axis=-1, keepdims=True) > 0, local_weights, tricube_weights
    )
    local_weights /= local_weights.sum(axis=-1, keepdims=True)
    mean_offset = (local_weights * offsets).sum(axis=-1)
    deviations = offsets - mean_offset[..., None]
    variance = (local_weights * deviations**2).sum(axis=-1)
    weighted_values = local_weights * values[..., neighbours]
    slope = (weighted_values * deviations).sum(axis=-1) / np.where(
        variance > 1e-4, variance, np.inf
    )
    return weighted_values.sum(axis=-1) - slope * mean_offset


def _smooth_cycle_subseries(
    values: np.ndarray, weights: np.ndarray, period: int, span: int
) -> np.ndarray:
    """Smooth each cycle-subseries and extrapolate it by one period at both ends."""
    smoothed = np.empty(len(values) + 2 * period)
    num_cycles, remainder = divmod(len(values), period)
    for phases, length in (
        (np.arange(remainder), num_cycles + 1),
        (np.arange(remainder, period), num_cycles),
    ):
        input_idx = phases[:, None] + period * np.arange(length)
        output_idx = phases[:, None] + period * np.arange(length + 2)
        smoothed[output_idx] = loess(
            values[input_idx], weights[input_idx], span, np.arange(-1, length + 1)
        )
    return smoothed


def _bisquare_weights(residuals: np.ndarray, scale: float) -> np.ndarray:
    """Return robustness weights that decay to 0 at six times the median absolute residual.

    The cutoff has a floor relative to ``scale``, so rounding noise is never treated as an outlier.
    """
    cutoff = max(6 * np.median(np.abs(residuals)), 1e-9 * scale) or 1.0
    return (1 - np.minimum(np.abs(residuals) / cutoff, 1) ** 2) ** 2
