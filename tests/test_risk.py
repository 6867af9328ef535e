from __future__ import annotations

import math

import numpy as np
import pytest

from fundwright.errors import DataQualityError
from fundwright.operators import risk
from fundwright.operators.timeseries import daily_returns
from tests.helpers import day, frame, nav_frame, returns_frame, rows


def vendor_frame(spark, values=()):
    return frame(
        spark, "amfi_code BIGINT, scheme_name STRING, risk_grade STRING", values
    )


def test_returns_span_date_gaps_and_are_scale_invariant(spark):
    prices = [
        (code, day(n), nav * code)
        for code in (1, 8)
        for n, nav in ((1, 10.0), (2, 15.0), (30, 7.5))
    ]
    assert rows(
        daily_returns(nav_frame(spark, prices)), "previous_date", "daily_return"
    ) == [
        *[(day(1), 0.5)] * 2,
        *[(day(2), -0.5)] * 2,
    ]


def test_value_at_risk_interpolates_and_includes_ties_in_tail(spark):
    returns = {
        1: [0.03, -0.04, 0, 0.02, -0.01],
        2: [0.1] * 30,
        3: [-0.2],
        4: [n / 1e4 for n in range(1149)],
    }
    columns = (
        "amfi_code",
        "var_95_daily_return_pct",
        "cvar_95_daily_return_pct",
        "tail_observations",
    )
    actual = rows(risk.value_at_risk(returns_frame(spark, returns)), *columns)
    np.testing.assert_allclose(
        actual,
        [(1, -3.4, -4, 1), (2, 10, 10, 30), (3, -20, -20, 1), (4, 0.574, 0.285, 58)],
    )
    assert all(cvar <= var for _, var, cvar, _ in actual)


def test_rolling_sharpe_is_null_for_partial_or_zero_variance_windows(spark):
    returns = returns_frame(spark, {1: [0.01, 0.02, 0.03, 0.03, 0.03]})
    result = risk.rolling_sharpe(returns, vendor_frame(spark), window=3)
    ratios = [ratio for _, ratio in rows(result, "nav_date", "rolling_sharpe_3d")]
    assert ratios == [
        None,
        None,
        pytest.approx(31.749016),
        pytest.approx(73.321211),
        None,
    ]


@pytest.mark.parametrize("window", [7, 12, 90])
def test_rolling_sharpe_is_numerically_stable_after_extreme_outlier(spark, window):
    series = 2e-4 + np.random.default_rng(0).normal(0, 1e-8, 260)
    series[20] = 1e6
    result = risk.rolling_sharpe(
        returns_frame(spark, {1: series}), vendor_frame(spark), window=window
    )
    windows = np.lib.stride_tricks.sliding_window_view(series, window)
    np.testing.assert_allclose(
        [ratio for _, ratio in rows(result, "nav_date", f"rolling_sharpe_{window}d")][
            window - 1 :
        ],
        windows.mean(axis=1) / windows.std(axis=1, ddof=1) * math.sqrt(252),
        rtol=1e-9,
    )


def test_rolling_sharpe_filters_by_scheme_list(spark):
    returns = returns_frame(spark, {1: [0.01], 2: [0.02]})
    assert rows(
        risk.rolling_sharpe(returns, vendor_frame(spark), [2, 9]), "amfi_code"
    ) == [(2,)]
    with pytest.raises(DataQualityError, match=r"\[9\]"):
        risk.rolling_sharpe(returns, vendor_frame(spark), [9])


@pytest.mark.parametrize(
    ("history", "confidence"), [(252, 95), (21, 95), (20, 50), (5, 99)]
)
def test_var_forecasts_match_numpy_rolling_quantiles(spark, history, confidence):
    rng = np.random.default_rng(1)
    series = {
        1: rng.normal(0, 0.01, history + 49).round(3),
        2: rng.normal(0, 1, history + 1),
        3: np.zeros(history),
    }
    forecasts = risk.var_forecasts(
        returns_frame(spark, series).repartition(3), history, confidence
    )
    expected = [
        (code, values[n], np.quantile(values[n - history : n], 1 - confidence / 100))
        for code, values in series.items()
        for n in range(history, len(values))
    ]
    actual = [(code, value, forecast) for code, _, value, forecast in rows(forecasts)]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_constant_price_has_no_var_breaches(spark):
    backtest = risk.var_backtest(returns_frame(spark, {1: [0.0] * 260}))
    assert rows(backtest) == [(1, 8, 0, 0.0, None, 0.0)]


def test_recommendations_match_grades_exactly_and_sort_null_ratios_last(spark):
    returns = {
        1: [0.01],
        2: [0.01, 0.03],
        3: [0.01, 0.03],
        4: [0.1, 0.11],
        5: [0.1, 0.11],
    }
    labels = [
        (1, "A", "High"),
        (2, "Z", "Very High"),
        (3, "B", "Moderately High"),
        (4, "C", "high"),
        (5, "D", "Low"),
    ]
    sharpe = risk.sharpe_by_scheme(
        returns_frame(spark, returns), vendor_frame(spark, labels)
    )
    assert rows(risk.recommend_funds(sharpe, "  hIGH "), "pick_rank", "amfi_code") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="Unknown risk appetite 'Very High'"):
        risk.recommend_funds(sharpe, "Very High")
