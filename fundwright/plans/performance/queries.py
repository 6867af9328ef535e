"""Queries on prices aligned to the trading calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundwright.jobs.dashboard import CHARTED_SCHEMES
from fundwright.models.index_blends import fit_index_blends
from fundwright.operators import distributions, market, performance, scorecard
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.tables import read_tables


def market_alignment(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report which listed schemes have a NAV on every trading day and are therefore eligible for ranking."""
    tables = read_tables(spark, source_dir)
    return market.market_alignment(
        tables.nav, tables.funds, tables.closes, strict=strict
    )


def aligned_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return scheme and index returns aligned to the trading calendar."""
    aligned_df = read_tables(spark, source_dir).aligned
    return aligned_df.select(
        "amfi_code",
        "nav_date",
        "nav",
        "daily_return",
        "nifty50_return",
        "nifty100_return",
    )


def benchmark_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a blended benchmark for each scheme: the mix of market indices it tracks most closely."""
    tables = read_tables(spark, source_dir)
    return fit_index_blends(tables.aligned, tables.processed("benchmark_indices"))


def return_summary_by_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the moments, percentiles and box-plot whiskers of each scheme's daily returns."""
    return distributions.summary_by_fund(read_tables(spark, source_dir).aligned)


def return_summary_across_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the distribution of per-scheme return statistics across schemes."""
    return distributions.summary_across_funds(return_summary_by_fund(spark, source_dir))


def return_summary_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the pooled daily returns of all schemes, including exact percentiles in both extreme tails."""
    return distributions.summary_pooled(read_tables(spark, source_dir).aligned)


def return_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a histogram of all schemes' daily percentage returns with 120 equal-width bins."""
    return distributions.histogram(read_tables(spark, source_dir).aligned)


def return_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of all daily returns, overall and per year, in a single pass."""
    return distributions.approximate_quantiles(read_tables(spark, source_dir).aligned)


def trailing_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's trailing one-, three- and five-year compound annual growth rate (CAGR)."""
    return performance.scheme_metrics(
        read_tables(spark, source_dir).aligned, performance.trailing_cagr()
    )


def sharpe_sortino(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's Sharpe and Sortino ratios using a compounded risk-free rate."""
    return performance.scheme_metrics(
        read_tables(spark, source_dir).aligned, performance.sharpe_sortino()
    )


def alpha_beta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress each scheme's daily returns on the benchmark's, with goodness of fit and significance."""
    return performance.scheme_metrics(
        read_tables(spark, source_dir).aligned, performance.alpha_beta()
    )


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's maximum drawdown, with its peak, trough and recovery dates."""
    return performance.scheme_metrics(
        read_tables(spark, source_dir).aligned, performance.max_drawdown()
    )


def percentile_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute percentile ranks of comparable schemes by CAGR, Sharpe ratio, alpha, expense ratio and drawdown."""
    tables = read_tables(spark, source_dir)
    ranked_df = scorecard.with_percentile_ranks(
        tables.metrics, rows=tables.scheme_count
    )
    return ranked_df.select(
        "amfi_code", *scorecard.RANKED_METRICS, *scorecard.RATIO_RANKS
    )


def score_weight_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the sensitivity of each scheme's score and rank to the scorecard weights."""
    tables = read_tables(spark, source_dir)
    return scorecard.weight_sensitivity(tables.metrics, rows=tables.scheme_count)
