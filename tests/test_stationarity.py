from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from shoplens.functions.frames import create_literal_df
from shoplens.functions.unit_root import dickey_fuller
from shoplens.operators.stationarity import run_stationarity_tests

NOISE = np.random.default_rng(3).integers(-500, 500, 100)
SERIES = {
    "noise": NOISE,
    "walk": np.cumsum(NOISE + 100),
    "bend": np.cumsum(np.cumsum(NOISE + 100)),
    "scaled": NOISE * 10**9 + 7,
    "flat": np.full(30, 5),
    "line": np.arange(24) * 3,
    "short": NOISE[:23],
}


@pytest.fixture(scope="module")
def tested(spark):
    rows = [
        (name, date(2000 + month // 12, month % 12 + 1, 1), Decimal(int(value)) / 10)
        for name, values in SERIES.items()
        for month, value in enumerate(values)
    ]
    monthly_df = create_literal_df(
        spark, rows, "series string, month_start date, revenue decimal(28, 4)"
    )
    return {
        (row.series, row.differences): row
        for row in run_stationarity_tests(monthly_df).collect()
    }


def reference_adf_statistic(values, n_lags):
    diffs = np.diff(values)
    design = np.array(
        [[values[t], 1, *diffs[t - n_lags : t]] for t in range(n_lags, len(diffs))]
    )
    coefficients, [rss], *_ = np.linalg.lstsq(design, diffs[n_lags:])
    variance = (
        rss / (len(design) - len(coefficients)) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return coefficients[0] / np.sqrt(variance)


def reference_kpss_statistic(values, n_lags):
    residuals, n = values - values.mean(), len(values)
    autocovariances = (
        np.correlate(residuals, residuals, "full")[n - 1 - n_lags : n + n_lags] / n
    )
    long_run_variance = autocovariances @ np.bartlett(2 * n_lags + 3)[1:-1]
    return np.square(np.cumsum(residuals)).sum() / n**2 / long_run_variance


def test_dickey_fuller_matches_hand_calculation():
    # Regressing differences 2, -1, 2, -1 on levels 0, 2, 1, 3 gives slope -1.2, RSS 1.8, TSS 9.
    assert dickey_fuller([0, 2, 1, 3, 2], 0) == approx(-1.2 / (1.8 / 2 / 5) ** 0.5)


@pytest.mark.parametrize(
    ("values", "n_lags"),
    [
        ([4] * 9, 1),
        (range(9), 1),
        ([0, 1] * 9, 2),
        ([2**k for k in range(9)], 0),
        ([1, 5, 2], 3),
    ],
)
def test_collinear_regressors_and_perfect_fits_have_no_statistic(values, n_lags):
    assert dickey_fuller(values, n_lags) is None


@pytest.mark.parametrize("name", ["noise", "walk", "bend"])
def test_adf_and_kpss_match_numpy_reference(tested, name):
    for diff_order, n_lags in enumerate([4, 3, 3]):
        values = np.diff(SERIES[name] / 10, diff_order)
        row = tested[name, diff_order]
        assert (row.n_values, row.n_lags) == (100 - diff_order, n_lags)
        assert row.adf_stat == approx(reference_adf_statistic(values, n_lags))
        assert row.kpss_stat == approx(reference_kpss_statistic(values, n_lags))


def test_recommended_differencing_matches_order_of_integration(tested):
    recommendations = {
        (name, row.advised_differences) for (name, _), row in tested.items()
    }
    assert recommendations == {
        ("noise", 0),
        ("scaled", 0),
        ("walk", 1),
        ("bend", 2),
        ("flat", None),
        ("line", None),
    }
    assert tested["scaled", 0].adf_stat == approx(
        tested["noise", 0].adf_stat, rel=1e-12
    )


def test_constant_series_fails_adf_and_kpss(tested):
    assert tested["flat", 0][4:7] == tested["line", 1][4:7] == (None, None, False)
    assert tested["line", 0].adf_stat is None and tested["line", 0].kpss_stat > 0.463
