"""Queries on scheme portfolio holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.operators import overlap, portfolios
from fundwright.operators.positions import investor_positions
from fundwright.tables import read_tables


def sector_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each equity scheme's Herfindahl-Hirschman index (HHI), the sum of its squared sector weights."""
    return read_tables(spark, source_dir).sector_hhi


def investor_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each investor's look-through sector concentration across all their schemes."""
    tables = read_tables(spark, source_dir)
    return portfolios.investor_concentration(
        investor_positions(tables.transactions, tables.prices), tables.holdings
    )


def portfolio_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise portfolio overlap between schemes of the same fund house."""
    tables = read_tables(spark, source_dir)
    return overlap.portfolio_overlap(tables.holdings, tables.funds)


def overlap_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each fund house's highly overlapping schemes so a shortlist can exclude near-duplicate portfolios."""
    tables = read_tables(spark, source_dir)
    return overlap.overlap_groups(tables.holdings, tables.funds)


def portfolio_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scheme's turnover between two disclosures, with the stocks added, removed and retained."""
    return portfolios.portfolio_turnover(read_tables(spark, source_dir).holdings)
