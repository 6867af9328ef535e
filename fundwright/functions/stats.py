"""Statistical expressions with no built-in Spark equivalent."""

from __future__ import annotations

from fractions import Fraction

from fundwright.functions.sql import double

TRADING_DAYS = 252
RISK_FREE_RATE = 0.065
WHISKER_IQR_MULTIPLIER = 1.5


def annualised_ratio(mean: str, deviation: str) -> str:
    """Annualise the ratio of a daily mean to a daily deviation; null if the deviation is 0 or null."""
    return f"try_divide({mean}, {deviation}) * sqrt({TRADING_DAYS})"


def stable_stddev(value: str) -> str:
    """Aggregate to the sample standard deviation, exactly 0 for constant values regardless of partitioning."""
    return f"IF(min({value}) = max({value}), 0, 1) * stddev_samp({value})"


def quantile_position(count: str, quantile: float) -> tuple[str, str]:
    """Return the integer and fractional parts of the zero-based position `quantile * (count - 1)`.

    Integer arithmetic avoids floating-point error, so a position such as 0.05 * 60 is exactly 3.
    """
    ratio = Fraction(quantile).limit_denominator(100_000)
    if not 0 <= ratio <= 1:
        raise ValueError(f"A quantile level lies between 0 and 1, got {quantile}")
    scaled_position = f"(({count} - 1L) * {ratio.numerator})"
    return (
        f"({scaled_position} DIV {ratio.denominator})",
        f"({scaled_position} % {ratio.denominator} / {ratio.denominator})",
    )


def interpolate(low: str, high: str, fraction: str) -> str:
    """Linearly interpolate between `low` and `high`; `high` is not evaluated if `fraction` is 0."""
    return f"IF({fraction} = 0, {low}, {low} + ({high} - {low}) * {fraction})"


def sorted_quantile(values: str, quantile: float) -> str:
    """Return the linearly interpolated quantile of an array sorted in ascending order."""
    index, fraction = quantile_position(f"size({values})", quantile)
    return interpolate(
        f"get({values}, int({index}))", f"get({values}, int({index}) + 1)", fraction
    )


def box_fences(q1: str, q3: str) -> tuple[str, str]:
    """Return the lower and upper Tukey fences, which bound a box plot's whiskers."""
    iqr_margin = f"{double(WHISKER_IQR_MULTIPLIER)} * ({q3} - {q1})"
    return f"({q1} - {iqr_margin})", f"({q3} + {iqr_margin})"


def slope_p_value(r_squared: str, sample_size: str) -> str:
    """Return the two-sided Student's t-test p-value for the slope of a simple linear regression.

    This equals the regularised incomplete beta function I(1 - r^2, (n - 2) / 2, 1 / 2), computed
    with the Commons Math library bundled with Spark.
    """
    beta = f"""reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                       1D - {r_squared}, ({sample_size} - 2) / 2D, 0.5D)"""
    return f"IF({r_squared} IS NOT NULL AND {sample_size} > 2, double({beta}), NULL)"


def rounded_mean_inr(total: str, count: str) -> str:
    """Divide a total in whole rupees by `count`, rounding half up to two decimals."""
    return f"double(round(CAST({total} AS DECIMAL(20, 0)) / {count}, 2))"


def percent_change(value: str, baseline: str) -> str:
    """Return the percentage change from `baseline`, to two decimals; null if `baseline` is 0 or null."""
    return f"round(100 * (try_divide({value}, {baseline}) - 1), 2)"
