"""Queries on industry-wide metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.operators import industry
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.tables import read_tables


def industry_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest AUM, scheme count, SIP inflow and folio count, each with its reporting period."""
    return read_tables(spark, source_dir).industry_kpis


def aum_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total industry AUM for each reporting date."""
    return industry.aum_trend(read_tables(spark, source_dir).aum)


def latest_aum_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank fund houses by AUM and by scheme count on the latest reporting date."""
    return industry.latest_aum_ranking(read_tables(spark, source_dir).aum)


def year_end_aum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fund house's last reported AUM per calendar year."""
    return industry.year_end_aum(read_tables(spark, source_dir).aum)


def monthly_last_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last market close of each month."""
    return industry.monthly_last_close(read_tables(spark, source_dir).closes)


def peak_sip_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the month with the highest SIP inflow."""
    return industry.peak_sip_month(read_tables(spark, source_dir).sip_months)


def sip_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly SIP inflows joined to month-end market closes, along with the peak month."""
    tables = read_tables(spark, source_dir)
    return industry.sip_vs_market(tables.sip_months, tables.closes)


def category_flow_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write net inflows by category and month in long and wide formats, and return the long format."""
    target_dir = output_dir or new_folder(spark, "flows")
    flows_df = industry.category_flow_matrix(
        read_tables(spark, source_dir).category_flows
    )
    matrix_df = write_table(flows_df, target_dir, "category_flow_matrix")
    write_table(
        industry.category_flow_wide(matrix_df), target_dir, "category_flow_wide"
    )
    return matrix_df


def fiscal_top_categories(
    spark: SparkSession, source_dir: str, fiscal_year: int = 2025
) -> DataFrame:
    """Return the top eight categories by net inflow for a fiscal year ending in March."""
    return industry.fiscal_top_categories(
        read_tables(spark, source_dir).category_flows, fiscal_year
    )


def folio_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the industry folio count over time, with its first and last data points and milestones reached."""
    return industry.folio_growth(read_tables(spark, source_dir).folio_months)
