"""Per-scheme performance metrics on market-aligned prices: CAGR, risk ratios, regression and drawdown.

Each is defined as a `Metric`, so any combination can be computed in a single aggregation instead of
one aggregation per metric followed by a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundwright.functions.dates import DAYS_PER_YEAR, subtract_years
from fundwright.functions.sql import double, exprs
from fundwright.functions.stats import (
    RISK_FREE_RATE,
    TRADING_DAYS,
    annualised_ratio,
    stable_stddev,
    slope_p_value,
)
from fundwright.operators.market import NIFTY, index_column
from fundwright.operators.timeseries import SCHEME_WINDOW, UNBOUNDED_FRAME

MIN_P_VALUE = 1e-12


@dataclass(frozen=True)
class Metric:
    """SQL expressions that define a per-scheme metric.

    `row_columns` are added before grouping, `aggregates` are computed per scheme, and the output
    `columns` are derived from the aggregates.
    """

    aggregates: Mapping[str, str]
    columns: Mapping[str, str]
    row_columns: Sequence[str] = ()


def scheme_metrics(aligned_df: DataFrame, *metrics: Metric) -> DataFrame:
    """Aggregate `align_to_market` output to one row per scheme, with the columns of all `metrics`."""
    for metric in metrics:
        for column_expr in metric.row_columns:
            aligned_df = aligned_df.selectExpr("*", column_expr)
    agg_exprs = (
        f"{expr} AS {name}"
        for metric in metrics
        for name, expr in metric.aggregates.items()
    )
    output_exprs = (
        f"{expr} AS {name}"
        for metric in metrics
        for name, expr in metric.columns.items()
    )
    return (
        aligned_df.groupBy("amfi_code")
        .agg(*exprs(*agg_exprs))
        .selectExpr("amfi_code", *output_exprs)
    )


def coverage() -> Metric:
    """Build a metric for the range and count of market dates with an as-of price, plus a full-coverage flag."""
    aggregates = {
        "first_market_date": "min(nav_date)",
        "last_market_date": "max(nav_date)",
        "covered_dates": "count(*)",
        "complete": "count(*) = max(market_dates)",
    }
    return Metric(aggregates, {name: name for name in aggregates})


def trailing_cagr(horizons: Sequence[int] = (1, 3, 5)) -> Metric:
    """Build a metric for CAGR, starting from the latest price at least N years before the final market date.

    The result is null if the scheme's history is shorter than the horizon; it is never extrapolated.
    """
    aggregates = {
        "as_of_date": "max(as_of_date)",
        "end_date": "max(nav_date)",
        "end_nav": "max_by(nav, nav_date)",
    }
    columns = {"as_of_date": "as_of_date"}
    for years in horizons:
        eligible_date = (
            f"IF(nav_date <= {subtract_years('as_of_date', years)}, nav_date, NULL)"
        )
        start_date_col = f"cagr_{years}yr_start_date"
        start_nav_col = f"cagr_{years}yr_start_nav"
        aggregates |= {
            start_date_col: f"max({eligible_date})",
            start_nav_col: f"max_by(nav, {eligible_date})",
        }
        exponent = (
            f"try_divide({double(DAYS_PER_YEAR)}, datediff(end_date, {start_date_col}))"
        )
        columns |= {
            f"cagr_{years}yr": f"pow(end_nav / {start_nav_col}, {exponent}) - 1",
            start_date_col: start_date_col,
        }
    return Metric(aggregates, columns)


def sharpe_sortino(risk_free_rate: float = RISK_FREE_RATE) -> Metric:
    """Build a metric for the Sharpe and Sortino ratios, using a compounded daily risk-free rate.

    The Sortino denominator is the standard deviation of the negative excess returns about their own mean.
    """
    daily_rate = double((1 + risk_free_rate) ** (1 / TRADING_DAYS) - 1)
    mean_excess_return = f"return_mean - {daily_rate}"
    return Metric(
        aggregates={
            "return_count": "count(daily_return)",
            "return_mean": "avg(daily_return)",
            "return_std": stable_stddev("daily_return"),
            "shortfall_std": stable_stddev(
                f"IF(daily_return < {daily_rate}, daily_return, NULL)"
            ),
        },
        columns={
            "return_count": "return_count",
            "daily_return_mean": "return_mean",
            "daily_return_std": "return_std",
            "sharpe_ratio": annualised_ratio(mean_excess_return, "return_std"),
            "sortino_ratio": annualised_ratio(mean_excess_return, "shortfall_std"),
        },
    )


def alpha_beta(benchmark: str = NIFTY.benchmark, min_observations: int = 30) -> Metric:
    """Build a metric for the OLS regression of scheme daily returns on benchmark daily returns.

    All estimates are null with fewer than `min_observations` paired returns or if the benchmark has
    zero variance. A scheme with zero variance has a beta of 0 and a null R-squared.
    """
    index_return_col = f"{index_column(benchmark)}_return"
    x = f"IF(daily_return IS NULL, NULL, {index_return_col})"
    y = f"IF({index_return_col} IS NULL, NULL, daily_return)"
    x_std = f"IF(pairs >= {min_observations}, nullif(x_std, 0), NULL)"
    beta = f"IF(y_std = 0, 0, covariance) / pow({x_std}, 2)"
    raw_r_squared = f"pow(try_divide(covariance, {x_std} * y_std), 2)"
    r_squared = f"IF({raw_r_squared} > 1, 1, {raw_r_squared})"
    p_value = slope_p_value(r_squared, "pairs")
    return Metric(
        aggregates={
            "pairs": f"count({x})",
            "x_mean": f"avg({x})",
            "y_mean": f"avg({y})",
            "x_std": stable_stddev(x),
            "y_std": stable_stddev(y),
            "covariance": f"covar_samp({index_return_col}, daily_return)",
        },
        columns={
            "beta": beta,
            "daily_alpha": f"y_mean - {beta} * x_mean",
            "annualized_alpha": f"{TRADING_DAYS} * (y_mean - {beta} * x_mean)",
            "regression_r_squared": r_squared,
            "regression_p_value": f"IF({p_value} < {double(MIN_P_VALUE)}, 0, {p_value})",
            "beta_std_err": f"y_std / {x_std} * sqrt(try_divide(1 - coalesce({r_squared}, 0), pairs - 2))",
            "observations": "pairs",
        },
    )


def max_drawdown() -> Metric:
    """Build a metric for the maximum drawdown and its peak, trough and recovery dates.

    Ties resolve to the earliest trough. A scheme whose NAV never declines has a drawdown of 0, with
    all three dates set to its first date.
    """
    return Metric(
        row_columns=[
            f"nav / max(nav) OVER ({SCHEME_WINDOW} ROWS UNBOUNDED PRECEDING) - 1 AS drawdown",
            f"min(struct(drawdown, nav_date)) OVER ({SCHEME_WINDOW} {UNBOUNDED_FRAME}) AS trough",
        ],
        aggregates={
            "deepest": "min(drawdown)",
            "peak_date": "max(IF(drawdown = 0 AND nav_date <= trough.nav_date, nav_date, NULL))",
            "trough_date": "min(trough.nav_date)",
            "recovery_date": "min(IF(drawdown = 0 AND nav_date >= trough.nav_date, nav_date, NULL))",
        },
        columns={
            "max_drawdown": "deepest",
            "drawdown_peak_date": "peak_date",
            "drawdown_trough_date": "trough_date",
            "drawdown_recovery_date": "recovery_date",
            "drawdown_recovered": "recovery_date IS NOT NULL",
        },
    )
