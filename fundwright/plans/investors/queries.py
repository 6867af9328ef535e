"""Queries on investors and their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.models import portfolio_risk
from fundwright.operators import investors, positions, rollforward
from fundwright.operators.investors import ALL_INVESTORS, Segment
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.tables import read_tables


def investor_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group investors into cohorts by first transaction year, with each cohort's top SIP scheme."""
    tables = read_tables(spark, source_dir)
    return investors.investor_cohorts(tables.transactions, tables.funds)


def sip_continuity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag regular SIP investors whose average instalment gap exceeds 35 days. Writes the result and a summary."""
    target_dir = output_dir or new_folder(spark, "continuity")
    continuity_df = write_table(
        read_tables(spark, source_dir).sip_continuity, target_dir, "sip_continuity"
    )
    write_table(
        investors.continuity_summary(continuity_df), target_dir, "continuity_summary"
    )
    return continuity_df


def continuity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row with the counts of at-risk and continuing regular SIP investors."""
    return investors.continuity_summary(read_tables(spark, source_dir).sip_continuity)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of SIP investors in every subsequent month."""
    return investors.cohort_retention(read_tables(spark, source_dir).transactions)


def segment_kpis(
    spark: SparkSession, source_dir: str, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Compute the investor page's KPIs for every combination of state, age group and city tier."""
    return investors.segment_kpis(read_tables(spark, source_dir).transactions, segment)


def segment_transaction_mix(
    spark: SparkSession, source_dir: str, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Compute the SIP, lump sum and redemption mix for every combination of state, age group and city tier."""
    return investors.segment_transaction_mix(
        read_tables(spark, source_dir).transactions, segment
    )


def top_sip_states(
    spark: SparkSession, source_dir: str, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Return the top twelve states by total SIP amount."""
    return investors.top_sip_states(
        read_tables(spark, source_dir).transactions, segment
    )


def sip_by_age(
    spark: SparkSession, source_dir: str, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Summarise SIP amounts by age group: mean, exact quartiles and box-plot whiskers."""
    return investors.sip_by_age(read_tables(spark, source_dir).transactions, segment)


def monthly_volume_by_type(
    spark: SparkSession, source_dir: str, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Aggregate transaction count and value by month and type."""
    return investors.monthly_volume_by_type(
        read_tables(spark, source_dir).transactions, segment
    )


def monthly_volume_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly transaction volume, zero-filling months with no transactions."""
    return investors.monthly_volume_dense(read_tables(spark, source_dir).transactions)


def investor_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute positions per investor and scheme, pricing each transaction at the NAV as of its date."""
    tables = read_tables(spark, source_dir)
    return positions.investor_positions(tables.transactions, tables.prices)


def sip_xirr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the XIRR (annualised money-weighted return) of SIP instalments per investor and scheme."""
    tables = read_tables(spark, source_dir)
    return positions.sip_xirr(tables.transactions, tables.prices)


def asset_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each scheme's monthly rollforward: opening assets, flows, market gain, closing assets and fees."""
    tables = read_tables(spark, source_dir)
    return rollforward.asset_rollforward(tables.transactions, tables.nav, tables.funds)


def investor_tail_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate the losses of each investor's current portfolio on the worst historical market days."""
    tables = read_tables(spark, source_dir)
    positions_df = positions.investor_positions(tables.transactions, tables.prices)
    return portfolio_risk.compute_investor_tail_risk(positions_df, tables.aligned)


def active_investors_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active investors by fund house and month, with totals."""
    tables = read_tables(spark, source_dir)
    return investors.active_investors(tables.transactions, tables.funds)
