"""Risk queries based on returns between observed prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from fundwright.operators import risk, timeseries
from fundwright.operators.backtest import backtest_recommendations
from fundwright.runtime import new_folder
from fundwright.tables import read_tables


def daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's returns between consecutive observed prices."""
    return read_tables(spark, source_dir).returns


def rolling_sharpe(
    spark: SparkSession, source_dir: str, schemes: Sequence[int] | None = None
) -> DataFrame:
    """Compute each scheme's annualised Sharpe ratio over a rolling window of 90 returns."""
    tables = read_tables(spark, source_dir)
    returns_df = (
        tables.returns
        if schemes is None
        else timeseries.daily_returns(tables.nav_of(schemes))
    )
    return risk.rolling_sharpe(returns_df, tables.funds, schemes)


def sharpe_by_scheme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's full-history Sharpe ratio at a 6.5% risk-free rate."""
    tables = read_tables(spark, source_dir)
    return risk.sharpe_by_scheme(tables.returns, tables.performance)


def var_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest value at risk (VaR): measure how often a daily loss exceeded the trailing one-year VaR."""
    return risk.var_backtest(read_tables(spark, source_dir).returns)


def recommendation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the recommendations at each past quarter end against the other candidate schemes."""
    tables = read_tables(spark, source_dir)
    return backtest_recommendations(tables.nav, tables.performance)
