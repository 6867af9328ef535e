"""Refresh the sixteen tables used by the four dashboard pages. This module does not render charts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from fundwright.jobs.outputs import row_counts, write_tables
from fundwright.operators import comparison, industry, investors, reports, screens
from fundwright.operators.frames import create_report_df
from fundwright.runtime import checkpoint, run_concurrently
from fundwright.sources.filesystem import FileSystem
from fundwright.sources.schemas import EXTRACTS
from fundwright.tables import FundTables, Source, read_tables

SOURCES = tuple(dataset for dataset in EXTRACTS if dataset != "portfolio_holdings")
CHARTED_SCHEMES = 10


def _write_industry_page(tables: FundTables, folder: str) -> dict[str, DataFrame]:
    builders = {
        "industry_kpis": lambda: tables.industry_kpis,
        "aum_trend": lambda: industry.aum_trend(tables.aum),
        "latest_aum_ranking": lambda: industry.latest_aum_ranking(tables.aum),
        "year_end_aum": lambda: industry.year_end_aum(tables.aum),
    }
    return write_tables(tables.spark, builders, folder)


def _write_performance_page(tables: FundTables, folder: str) -> dict[str, DataFrame]:
    scorecard = checkpoint(
        tables.scorecard.select("amfi_code", "scheme_name", *screens.SCORE_FIGURES)
    )
    history = (tables.nav, tables.closes)
    builders = {
        "fund_screen": lambda: screens.fund_screen(
            tables.performance, tables.funds, scorecard
        ),
        "indexed_history": lambda: comparison.indexed_history(
            *history, comparison.best_scored(scorecard, CHARTED_SCHEMES)
        ),
        "trailing_comparison": lambda: comparison.trailing_comparison(
            *history, comparison.best_reported(tables.performance)
        ),
    }
    return write_tables(tables.spark, builders, folder)


def _write_investors_page(tables: FundTables, folder: str) -> dict[str, DataFrame]:
    analyses = {
        "segment_kpis": investors.segment_kpis,
        "top_sip_states": investors.top_sip_states,
        "transactions_by_type": reports.transactions_by_type,
        "sip_by_age": investors.sip_by_age,
        "monthly_volume_dense": investors.monthly_volume_dense,
    }
    columns = (
        "transaction_date",
        "transaction_type",
        "amount_inr",
        "state",
        "age_group",
        "city_tier",
    )
    with tables.cleaned_once("investor_transactions", *columns) as transactions:
        return write_tables(
            tables.spark,
            {name: partial(analyses[name], transactions) for name in analyses},
            folder,
        )


def _write_trends_page(tables: FundTables, folder: str) -> dict[str, DataFrame]:
    builders = {
        "sip_vs_market": lambda: industry.sip_vs_market(
            tables.sip_months, tables.closes
        ),
        "category_flow_matrix": lambda: industry.category_flow_matrix(
            tables.category_flows
        ),
        "fiscal_top_categories": lambda: industry.fiscal_top_categories(
            tables.category_flows
        ),
        "folio_growth": lambda: industry.folio_growth(tables.folio_months),
    }
    return write_tables(tables.spark, builders, folder)


PAGES = {
    "industry": _write_industry_page,
    "performance": _write_performance_page,
    "investors": _write_investors_page,
    "trends": _write_trends_page,
}


def _render_notes(kpis: Row) -> str:
    def format_kpi(
        label: str, value: float | None, template: str, period: object
    ) -> str:
        return f"- {label}: " + (
            "not reported" if value is None else f"{template.format(value)} ({period})"
        )

    lines = [
        "# Dashboard figures",
        "",
        "Each figure is the latest in its own source, so their periods can differ.",
        "",
        format_kpi(
            "Assets under management",
            kpis.total_aum_lakh_crore,
            "INR {:,.2f} lakh crore",
            kpis.aum_date,
        ),
        format_kpi(
            "Schemes reported by fund houses", kpis.total_schemes, "{:,}", kpis.aum_date
        ),
        format_kpi(
            "Monthly SIP inflow",
            kpis.sip_inflow_crore,
            "INR {:,} crore",
            kpis.sip_month,
        ),
        format_kpi(
            "Folios", kpis.total_folios_crore, "{:,.2f} crore", kpis.folio_month
        ),
    ]
    return "\n".join(lines) + "\n"


def export_dashboard(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/<page>/<table>` and `notes.md`; return each table's page and row count.

    The scorecard is computed from `source` like every other table, so it can't be stale.
    """
    tables = read_tables(spark, source)
    tables.require(SOURCES)
    pages = run_concurrently(
        spark,
        {
            page: partial(write_page, tables, f"{output_dir}/{page}")
            for page, write_page in PAGES.items()
        },
    )
    notes = _render_notes(pages["industry"]["industry_kpis"].first())
    FileSystem(spark, output_dir).write_text(f"{output_dir}/notes.md", notes)
    counts = row_counts(
        {
            name: table
            for page_tables in pages.values()
            for name, table in page_tables.items()
        }
    )
    summary_rows = [
        (name, page, counts[name])
        for page, page_tables in pages.items()
        for name in page_tables
    ]
    return create_report_df(
        spark, summary_rows, "table_name STRING, page STRING, row_count BIGINT"
    )
