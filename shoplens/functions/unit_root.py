"""The augmented Dickey-Fuller statistic for a single short series, in exact arithmetic.

Rational arithmetic detects collinear regressors and perfect fits without a numerical tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import lcm, sqrt
from operator import mul


def dickey_fuller(values: Sequence[Decimal | float], n_lags: int) -> float | None:
    """Return the t-statistic of the lagged level in the augmented Dickey-Fuller regression.

    First differences are regressed on the lagged level, ``n_lags`` lagged differences and a
    constant. Returns None if the regression is singular or fits perfectly.
    """
    rationals = list(map(Fraction, values))
    scale = lcm(*(value.denominator for value in rationals))
    levels = [int(value * scale) for value in rationals]
    diffs = [curr - prev for prev, curr in pairwise(levels)]
    n_obs = max(len(diffs) - n_lags, 0)
    controls = [[1] * n_obs, *(diffs[start : start + n_obs] for start in range(n_lags))]
    return t_statistic(diffs[n_lags:], levels[n_lags:-1], controls)


def t_statistic(
    target: Sequence[int], regressor: Sequence[int], controls: Sequence[Sequence[int]]
) -> float | None:
    """Return the OLS t-statistic of ``regressor`` in a regression that includes ``controls``.

    Eliminating a column from the Gram matrix leaves the Gram matrix of the other columns'
    residuals.
    """
    columns = [*controls, regressor, target]
    gram = [
        [Fraction(sum(map(mul, left, right))) for right in columns] for left in columns
    ]
    while len(gram) > 1:
        (pivot, *pivot_row), *other_rows = gram
        if not pivot:
            return None
        gram = [
            [
                entry - lead * pivot_entry / pivot
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for lead, *row in other_rows
        ]
    [[residual_ss]], [cross_product] = gram, pivot_row
    if not residual_ss:
        return None
    dof = len(target) - len(controls) - 1
    abs_t = sqrt(cross_product**2 / pivot * dof / residual_ss)
    return abs_t if cross_product >= 0 else -abs_t
