import numpy as np
import pandas as pd
import pytest

from shoplens.functions.frames import create_literal_df
from shoplens.operators.autocorrelation import compute_autocorrelation
from tests.comparison import collect_sorted_rows

MONTHS = pd.date_range("2017-01-01", periods=40, freq="MS").date


@pytest.fixture(scope="module")
def series():
    seasonal = (
        50
        + 20 * (np.arange(40) % 12 > 9)
        + np.random.default_rng(0).integers(9, size=40)
    )
    seasonal[7] = 0
    return {
        "seasonal": seasonal,
        "scaled": 1000 * seasonal,
        "line": np.arange(1, 25),
        "short": np.arange(1, 24),
    }


@pytest.fixture(scope="module")
def found(spark, series):
    rows = [
        (name, month, value)
        for name, values in series.items()
        for month, value in zip(MONTHS, values.tolist())
        if value
    ]
    monthly_df = create_literal_df(
        spark, rows, "series string, month_start date, revenue long"
    )
    scaled_df = monthly_df.selectExpr(
        "series", "month_start", "revenue * 0.1 AS revenue"
    )
    return collect_sorted_rows(compute_autocorrelation(scaled_df))


@pytest.mark.parametrize("name", ["seasonal", "scaled"])
@pytest.mark.parametrize("differences", [0, 1, 2])
def test_coefficients_solve_yule_walker_equations(series, found, name, differences):
    values = np.diff(series["seasonal"], differences)
    deviations = values - values.mean()
    rho = np.correlate(deviations, deviations, "full")[len(values) - 1 :]
    rho /= rho[0]
    expected = []
    for lag in range(1, 37):
        toeplitz = rho[np.abs(np.subtract.outer(range(lag), range(lag)))]
        pacf = np.linalg.solve(toeplitz, rho[1 : lag + 1])[-1]
        expected.append(
            (lag, len(values), pytest.approx(rho[lag]), pytest.approx(pacf))
        )
    assert [row[2:] for row in found if row[:2] == (name, differences)] == expected


def test_constant_differences_yield_nulls_and_short_series_are_excluded(found):
    first_difference_rows = [row[2:] for row in found if row[:2] == ("line", 1)]
    assert first_difference_rows == [(lag, 23, None, None) for lag in range(1, 23)]
    assert "short" not in {row[0] for row in found}
