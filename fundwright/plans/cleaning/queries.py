"""Queries that clean the raw datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fundwright.operators import industry
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.sources.raw import RawSources, landed_as_csv
from fundwright.tables import FundTables, read_tables


def _clean_dataset(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    """Clean one dataset. Invalid rows are quarantined with a reject reason, or fail the run in strict mode."""
    sources = RawSources(spark, source_dir)
    sources.require([dataset])
    tables = FundTables(
        spark, sources.parsed_into(new_folder(spark, "parsed")), strict=strict
    )
    tables.quarantine(
        dataset, f"{output_dir or new_folder(spark, 'cleaning')}/quarantine"
    )
    return tables.rows(dataset)


def nav_clean(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return one observed NAV per scheme and date, after applying corrections and withdrawals."""
    return _clean_dataset(spark, source_dir, "nav_history", output_dir, strict)


def nav_calendar_fill(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily NAV fact table, forward-filling prices over weekends, holidays and gaps."""
    return write_table(
        read_tables(spark, source_dir).daily_nav,
        output_dir or new_folder(spark, "star"),
        "fact_nav",
    )


def transactions_clean(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return transactions with normalised dates, types, KYC statuses and amounts."""
    return _clean_dataset(
        spark, source_dir, "investor_transactions", output_dir, strict
    )


def index_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned benchmark closes with their returns and a trading-day flag."""
    return read_tables(spark, source_dir).processed("benchmark_indices")


def industry_months(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join the industry's SIP and folio metrics on the validated month."""
    tables = FundTables(spark, RawSources(spark, source_dir), strict=strict)
    return industry.industry_months(tables.sip_months, tables.folio_months)
