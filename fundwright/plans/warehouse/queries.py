"""Queries that build the star schema and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fundwright.operators import industry, investor_history, timeseries
from fundwright.operators.investors import ALL_INVESTORS, Segment
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.sources.raw import RawSources
from fundwright.tables import read_tables


def dim_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scheme dimension: the master list deduplicated by scheme code, keeping the first row."""
    return read_tables(spark, source_dir).funds


def dim_investor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the investor dimension as SCD Type 2, with an effective-dated version for each attribute change."""
    versions_df = investor_history.dim_investor(
        read_tables(spark, source_dir).transactions
    )
    return write_table(
        versions_df, output_dir or new_folder(spark, "star"), "dim_investor"
    )


def fact_aum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the assets under management (AUM) fact table, by fund house and reporting date."""
    return read_tables(spark, source_dir).aum


def sip_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute year-over-year growth in the industry's monthly SIP inflow."""
    return industry.sip_yoy_growth(read_tables(spark, source_dir).sip_months)


def aum_period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in each fund house's AUM since its previous reporting date."""
    return industry.aum_period_change(read_tables(spark, source_dir).aum)
