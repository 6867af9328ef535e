"""Build the warehouse's ten standing reports from its stored tables and publish them with those tables.

Reports read rollups instead of the price and transaction fact tables. Each delivery merges only the rows it
wrote into the rollups, so refreshing the reports never scans the rest of the history.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fundwright.errors import DataQualityError, SourceError
from fundwright.jobs.warehouse import Warehouse, WarehouseDraft
from fundwright.operators import industry, reports
from fundwright.operators.frames import UNROUNDED, union_by_name
from fundwright.operators.rollups import (
    FACT_ROW_COUNT_SQL,
    LAST_PRICES,
    PAYMENT_TOTALS,
    PRICE_MONTHS,
    ROLLUPS,
)
from fundwright.runtime import run_concurrently
from fundwright.sources.snapshots import NO_FAULT


@dataclass(frozen=True)
class ReportSpec:
    """A report's `build` function, input `tables`, row `key` columns and main metric column (`figure`)."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    key: tuple[str, ...]
    figure: str


def _define_rounded_report(
    build: Callable[..., DataFrame], tables: tuple[str, ...], key: str
) -> ReportSpec:
    return ReportSpec(partial(build, unrounded=True), tables, (key,), UNROUNDED)


def _define_payment_report(build: Callable[..., DataFrame], key: str) -> ReportSpec:
    return ReportSpec(
        partial(build, count=FACT_ROW_COUNT_SQL),
        (PAYMENT_TOTALS,),
        (key,),
        "total_amount_inr",
    )


_VENDOR = ("fact_performance", "dim_fund")
_SCHEME = ("amfi_code",)
REPORTS = {
    "top_schemes_by_aum": ReportSpec(
        reports.top_schemes_by_aum, _VENDOR, _SCHEME, "aum_crore"
    ),
    "monthly_average_nav": _define_rounded_report(
        partial(reports.monthly_average_nav, count=FACT_ROW_COUNT_SQL),
        (PRICE_MONTHS,),
        "nav_month",
    ),
    "sip_yoy_growth": _define_rounded_report(
        industry.sip_yoy_growth, ("src_monthly_sip_inflows",), "report_month"
    ),
    "transactions_by_state": _define_payment_report(
        reports.transactions_by_state, "state"
    ),
    "low_expense_funds": ReportSpec(
        reports.low_expense_funds, ("dim_fund",), _SCHEME, "expense_ratio_pct"
    ),
    "benchmark_outperformers": _define_rounded_report(
        reports.benchmark_outperformers, _VENDOR, "amfi_code"
    ),
    "aum_period_change": ReportSpec(
        industry.aum_period_change,
        ("fact_aum",),
        ("fund_house", "report_date"),
        "change_crore",
    ),
    "transactions_by_type": _define_payment_report(
        reports.transactions_by_type, "transaction_type"
    ),
    "latest_nav": ReportSpec(
        reports.latest_nav, (LAST_PRICES, "dim_fund"), _SCHEME, "nav"
    ),
    "category_returns": _define_rounded_report(
        reports.category_returns, _VENDOR, "category"
    ),
}


def write_reports(draft: WarehouseDraft) -> list[str]:
    """Build the reports that are missing from `draft` or whose input tables changed, and return their names."""

    def is_stale(name: str, *inputs: str) -> bool:
        return name not in draft.tables or any(
            draft.added(table) or draft.dropped(table) for table in inputs
        )

    def write_report(name: str) -> None:
        draft.write(
            f"report_{name}",
            REPORTS[name].build(*map(draft.table, REPORTS[name].tables)),
        )

    stale_rollups = (
        name for name, rollup in ROLLUPS.items() if is_stale(name, rollup.fact)
    )
    run_concurrently(
        draft.spark,
        {name: partial(_update_rollup, draft, name) for name in stale_rollups},
    )
    stale_reports = (
        name
        for name, report in REPORTS.items()
        if is_stale(f"report_{name}", *report.tables)
    )
    return list(
        run_concurrently(
            draft.spark, {name: partial(write_report, name) for name in stale_reports}
        )
    )


def _update_rollup(draft: WarehouseDraft, name: str) -> None:
    """Merge a fact table's new rows into its rollup, then reconcile the row counts for each year.

    Years with deleted rows are recomputed in full, because a deleted last price can't be subtracted.
    """
    rollup = ROLLUPS[name]
    valid_parts = [part for part in draft.parts(rollup.fact) if part.fault == NO_FAULT]
    pending_parts, existing_dfs = valid_parts, []
    if name in draft.tables:
        added_parts = set(draft.added(rollup.fact))
        rewritten_years = {part.year for part in draft.dropped(rollup.fact)}
        pending_parts = [
            part
            for part in valid_parts
            if part in added_parts or part.year in rewritten_years
        ]
        existing_dfs = [draft.table(name).filter(~col("year").isin(rewritten_years))]
    draft.write(
        name,
        rollup.merged(*existing_dfs, rollup.of(draft.read(rollup.fact, pending_parts))),
    )

    row_count_diffs = Counter()
    for part in valid_parts:
        row_count_diffs[part.year] += part.rows
    row_count_diffs.subtract(
        dict(draft.table(name).groupBy("year").agg(expr(FACT_ROW_COUNT_SQL)).collect())
    )
    if mismatched_years := sorted(
        year for year, diff in row_count_diffs.items() if diff
    ):
        raise DataQualityError(
            f"{name} does not add up to the rows of {rollup.fact} in {mismatched_years}"
        )


def publish_reports(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Add any missing reports to a published warehouse. Later deliveries keep them up to date."""
    draft = WarehouseDraft.open(spark, warehouse_dir)
    if write_reports(draft):
        draft.commit(deliveries=draft.version.get("deliveries", []))
    return Warehouse.open(spark, warehouse_dir)


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read one of `REPORTS` as published with this warehouse version."""
    return _read_stored_report(warehouse, name).drop(UNROUNDED)


def read_report_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the unrounded main metric for every row of every report, as `report`, `row_key` and `value`."""
    return union_by_name(
        _read_stored_report(warehouse, name).selectExpr(
            f"'{name}' AS report",
            f"concat_ws('|', {', '.join(report.key)}) AS row_key",
            f"double({report.figure}) AS value",
        )
        for name, report in REPORTS.items()
    )


def compare_reports(before: Warehouse, after: Warehouse) -> DataFrame:
    """Full outer join the `read_report_metrics` results of two versions, including unchanged rows."""
    before_df = read_report_metrics(before).withColumnRenamed("value", "value_before")
    return before_df.join(
        read_report_metrics(after).withColumnRenamed("value", "value_after"),
        ["report", "row_key"],
        "full",
    )


def _read_stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    if f"report_{name}" not in warehouse.tables:
        raise SourceError(f"No report {name!r} has been published to {warehouse.root}")
    return warehouse.table(f"report_{name}")
