"""Queries that profile the raw data and audit the cleaned data."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from fundwright.operators import audits
from fundwright.operators.frames import create_report_df, union_by_name
from fundwright.runtime import run_concurrently, new_folder
from fundwright.sources.raw import RawSources, landed_as_csv
from fundwright.sources.schemas import EXTRACTS
from fundwright.tables import FundTables, read_tables

# Shuffle keys of the large datasets, as (dataset, column) pairs.
_SHUFFLE_KEYS = (
    ("nav_history", "amfi_code"),
    ("investor_transactions", "amfi_code"),
    ("investor_transactions", "investor_id"),
    ("portfolio_holdings", "stock_symbol"),
)


def key_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile data skew on the shuffle keys of the large datasets. Unchanged files are not rescanned."""
    sources = RawSources(spark, source_dir)
    stats_by_key = run_concurrently(
        spark,
        {".".join(key): partial(sources.key_statistics, *key) for key in _SHUFFLE_KEYS},
    )
    stats_schema = (
        "row_count BIGINT, null_keys BIGINT, distinct_keys BIGINT, largest_group BIGINT"
    )
    rows = [
        (*key, *astuple(stats))
        for key, stats in zip(_SHUFFLE_KEYS, stats_by_key.values())
    ]
    return create_report_df(
        spark, rows, f"dataset STRING, key_column STRING, {stats_schema}"
    )


def _star_schema_tables(
    tables: FundTables, transactions_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "dim_fund": tables.funds,
        "fact_nav": tables.daily_nav,
        "fact_transactions": transactions_df,
        "fact_performance": tables.performance,
        "fact_aum": tables.aum,
    }


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise data coverage: schemes, NAV dates, indices and the transaction date range."""
    tables = read_tables(spark, source_dir)
    return audits.coverage_summary(
        tables.funds, tables.nav, tables.closes, tables.transactions
    )


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cleaning metrics: dropped, superseded and forward-filled prices, invalid amounts and flagged schemes."""
    sources = RawSources(spark, source_dir)
    return audits.audit_cleaning(
        sources["nav_history"],
        sources["investor_transactions"],
        sources["scheme_performance"],
    )


def result_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run sanity checks on the returns and the scorecard, for review before publishing."""
    tables = read_tables(spark, source_dir)
    return audits.run_sanity_checks(tables.aligned, tables.funds, tables.scorecard)
