"""Risk metrics on returns between observed prices. Forward-filled days would add spurious zero returns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundwright.errors import DataQualityError
from fundwright.functions.sql import double, exprs, translate
from fundwright.functions.stats import (
    RISK_FREE_RATE,
    TRADING_DAYS,
    annualised_ratio,
    stable_stddev,
    interpolate,
    quantile_position,
    sorted_quantile,
)
from fundwright.operators.timeseries import with_rolling_moments

# Maps each vendor risk grade, from lowest to highest, to an investor risk appetite.
APPETITE_FOR_GRADE = {
    "Low": "Low",
    "Moderate": "Moderate",
    "Moderately High": "High",
    "High": "High",
    "Very High": "High",
}
SHARPE_RANK_ORDER = (
    "sharpe_ratio_daily DESC NULLS LAST, scheme_name NULLS LAST, amfi_code"
)

_WINDOWS_PER_BLOCK = 16


def _with_vendor_labels(schemes_df: DataFrame, performance_df: DataFrame) -> DataFrame:
    return schemes_df.join(
        performance_df.select("amfi_code", "scheme_name", "risk_grade"),
        "amfi_code",
        "left",
    )


def value_at_risk(returns_df: DataFrame, confidence_pct: int = 95) -> DataFrame:
    """Compute each scheme's historical daily VaR and CVaR (mean return at or below VaR) as signed percentages."""
    quantile = (100 - confidence_pct) / 100
    tail_end_index, _ = quantile_position("size(sorted)", quantile)
    return (
        returns_df.groupBy("amfi_code")
        .agg(
            *exprs(
                "sort_array(collect_list(daily_return)) AS sorted",
                "min(nav_date) AS start_date",
                "max(nav_date) AS end_date",
            )
        )
        # Use an observed return as the tail cutoff, since the interpolated VaR is subject to rounding error.
        .selectExpr(
            "*",
            f"{sorted_quantile('sorted', quantile)} AS var",
            f"filter(sorted, value -> value <= sorted[int({tail_end_index})]) AS tail",
        )
        .selectExpr(
            "amfi_code",
            f"{double(confidence_pct)} AS var_confidence_pct",
            f"100 * var AS var_{confidence_pct}_daily_return_pct",
            f"""100 * least(var, aggregate(tail, 0D, (total, value) -> total + value) / size(tail))
                AS cvar_{confidence_pct}_daily_return_pct""",
            "bigint(size(sorted)) AS observations",
            "bigint(size(tail)) AS tail_observations",
            "start_date",
            "end_date",
        )
    )


def risk_report(
    returns_df: DataFrame, performance_df: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Return `value_at_risk` output enriched with the vendor's scheme names and risk grades."""
    var_df = value_at_risk(returns_df, confidence_pct)
    return _with_vendor_labels(var_df, performance_df).select(
        "amfi_code", "scheme_name", "risk_grade", *var_df.columns[1:]
    )


def rolling_sharpe(
    returns_df: DataFrame,
    funds_df: DataFrame,
    amfi_codes: Sequence[int] | None = None,
    window: int = 90,
) -> DataFrame:
    """Compute each scheme's annualised Sharpe ratio over its trailing `window` returns, with a zero risk-free rate.

    If `amfi_codes` is given, only those schemes are included, and `DataQualityError` is raised if
    none of them has any returns.
    """
    if amfi_codes is not None:
        returns_df = returns_df.filter(col("amfi_code").isin(*amfi_codes))
        if returns_df.isEmpty():
            raise DataQualityError(
                f"None of the schemes {list(amfi_codes)} has returns"
            )
    series_df = returns_df.select("amfi_code", "nav_date", "nav", "daily_return")
    return (
        with_rolling_moments(series_df, "daily_return", window)
        .selectExpr(
            *series_df.columns,
            f"{annualised_ratio('rolling_mean', 'rolling_std')} AS rolling_sharpe_{window}d",
        )
        .join(
            funds_df.selectExpr("amfi_code", "scheme_name AS fund_label"),
            "amfi_code",
            "left",
        )
    )


def sharpe_by_scheme(
    returns_df: DataFrame,
    performance_df: DataFrame,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compute each scheme's full-history Sharpe ratio, dividing the annual risk-free rate evenly over trading days."""
    mean_excess_return = f"daily_return_mean - {double(risk_free_rate / TRADING_DAYS)}"
    sharpe_df = (
        returns_df.groupBy("amfi_code")
        .agg(
            *exprs(
                "avg(daily_return) AS daily_return_mean",
                f"{stable_stddev('daily_return')} AS daily_return_std",
                "count(*) AS return_observations",
            )
        )
        .selectExpr(
            "*",
            f"{annualised_ratio(mean_excess_return, 'daily_return_std')} AS sharpe_ratio_daily",
        )
    )
    return _with_vendor_labels(sharpe_df, performance_df)


def recommend_funds(
    sharpe_df: DataFrame,
    appetite: str | None = None,
    count: int = 3,
    appetite_for_grade: Mapping[str, str] = APPETITE_FOR_GRADE,
) -> DataFrame:
    """Return the top `count` schemes from `sharpe_by_scheme` for `appetite`, or for each risk appetite if omitted."""
    if appetite is not None:
        valid_appetites = sorted(set(appetite_for_grade.values()))
        normalised_appetite = appetite.strip().lower()
        appetite_for_grade = {
            grade: name
            for grade, name in appetite_for_grade.items()
            if name.lower() == normalised_appetite
        }
        if not appetite_for_grade:
            raise ValueError(
                f"Unknown risk appetite {appetite!r}; choose from {', '.join(valid_appetites)}"
            )
    return (
        sharpe_df.selectExpr(
            "*", f"{translate('risk_grade', appetite_for_grade)} AS risk_appetite"
        )
        .filter("risk_appetite IS NOT NULL")
        .selectExpr(
            "risk_appetite",
            f"row_number() OVER (PARTITION BY risk_appetite ORDER BY {SHARPE_RANK_ORDER}) AS pick_rank",
            "amfi_code",
            "scheme_name",
            "risk_grade",
            "sharpe_ratio_daily",
            "return_observations",
        )
        # Spark pushes this limit down into each task, before the shuffle by appetite.
        .filter(f"pick_rank <= {count}")
    )


def var_forecasts(
    returns_df: DataFrame, lookback: int = TRADING_DAYS, confidence_pct: int = 95
) -> DataFrame:
    """Pair each return with its `forecast`, the historical VaR of the preceding `lookback` returns.

    Sorting each window separately would be mostly redundant. A block of consecutive windows shares
    most of its returns, and only the lowest few of those can affect a low quantile. These are
    computed once per block, then sorted together with each window's few non-shared returns.
    """
    block_size = min(_WINDOWS_PER_BLOCK, lookback)
    lower_index, fraction = quantile_position(
        str(lookback), (100 - confidence_pct) / 100
    )
    shared_returns = (
        f"slice(values, start + {block_size - 1}, {lookback - block_size + 1})"
    )
    return (
        returns_df.groupBy("amfi_code")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(nav_date, coalesce(daily_return, 0) AS value))) AS series"
            )
        )
        .filter(f"size(series) > {lookback}")
        .selectExpr("amfi_code", "series.nav_date AS dates", "series.value AS values")
        .selectExpr(
            "*",
            f"explode(sequence(1, size(values) - {lookback}, {block_size})) AS start",
        )
        .selectExpr(
            "amfi_code",
            f"slice(dates, start + {lookback}, {block_size}) AS tested",
            f"slice(values, start, {block_size - 1}) AS leaving",
            f"slice(values, start + {lookback}, {block_size}) AS entering",
            f"slice(sort_array({shared_returns}), 1, int({lower_index}) + 2) AS shared",
        )
        .selectExpr("*", "posexplode(tested) AS (step, nav_date)")
        .selectExpr(
            "amfi_code",
            "nav_date",
            "entering[step] AS daily_return",
            f"sort_array(concat(shared, slice(leaving, step + 1, {block_size}), slice(entering, 1, step))) AS lowest",
        )
        .selectExpr(
            "amfi_code",
            "nav_date",
            "daily_return",
            f"{interpolate(f'lowest[int({lower_index})]', f'lowest[int({lower_index}) + 1]', fraction)} AS forecast",
        )
    )


def var_backtest(
    returns_df: DataFrame, lookback: int = TRADING_DAYS, confidence_pct: int = 95
) -> DataFrame:
    """Summarise how often each scheme's return fell below the VaR of the preceding `lookback` returns."""
    is_breach = "daily_return < forecast"
    return (
        var_forecasts(returns_df, lookback, confidence_pct)
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "count(*) AS tested_days",
                f"count_if({is_breach}) AS breaches",
                f"100D * count_if({is_breach}) / count(*) AS breach_rate_pct",
                f"max(nav_date) FILTER (WHERE {is_breach}) AS last_breach_date",
                "100 * avg(forecast) AS mean_var_pct",
            )
        )
    )
