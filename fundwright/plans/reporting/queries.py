"""Queries that combine several analyses for the dashboard and the final report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fundwright.jobs.dashboard import export_dashboard
from fundwright.operators import exploration
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.sources.raw import RawSources
from fundwright.tables import read_tables


def dashboard_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables for the four dashboard pages and return each table's row count."""
    return export_dashboard(
        spark, source_dir, output_dir or new_folder(spark, "dashboard")
    )


def _has_scorecard_inputs(spark: SparkSession, source_dir: str) -> bool:
    sources = RawSources(spark, source_dir)
    return "nav_history" in sources and "benchmark_indices" in sources


def exploratory_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data for the exploratory charts, such as investor ages, sectors and 3-year vs. 5-year returns."""
    tables = read_tables(spark, source_dir)
    return exploration.exploratory_tables(
        tables.transactions,
        tables.holdings,
        tables.performance,
        tables.aum,
        tables.sip_months,
    )
