"""Industry-level series: AUM by fund house, SIP inflows, category flows and folios.

The monthly tables have one row per month, so unpartitioned windows over them stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last, expr

from fundwright.functions.dates import month_start
from fundwright.functions.sql import exprs
from fundwright.functions.stats import percent_change
from fundwright.operators.frames import UNROUNDED, combine_summaries
from fundwright.operators.market import NIFTY, non_null_closes
from fundwright.operators.ranking import top_rows, with_row_number
from fundwright.runtime import checkpoint_with_stats

FOLIO_MILESTONES_CRORE = (15, 20, 25)


def industry_months(sip_months: DataFrame, folio_months: DataFrame) -> DataFrame:
    """Full outer join the SIP and folio tables on month, flagging which of them has each month."""
    month_keys = ["report_month", "month_date"]
    return (
        sip_months.selectExpr("*", "true AS has_sip")
        .join(folio_months.selectExpr("*", "true AS has_folios"), month_keys, "full")
        .fillna(False, subset=["has_sip", "has_folios"])
        .selectExpr(
            *month_keys,
            "has_sip",
            "has_folios",
            "* EXCEPT (report_month, month_date, has_sip, has_folios)",
        )
    )


def aum_trend(aum: DataFrame) -> DataFrame:
    """Return total industry AUM per reporting date, summed over the fund houses that reported on it."""
    return aum.groupBy("report_date").agg(
        *exprs(
            "count(*) AS houses",
            "sum(aum_lakh_crore) AS total_aum_lakh_crore",
            "sum(aum_crore) AS total_aum_crore",
        )
    )


def aum_period_change(aum: DataFrame) -> DataFrame:
    """Return the change in each fund house's AUM since its previous report, regardless of the interval."""
    previous_aum = "lag(aum_crore) OVER (PARTITION BY fund_house ORDER BY report_date)"
    return aum.selectExpr(
        "fund_house",
        "report_date",
        "aum_crore",
        f"aum_crore - {previous_aum} AS change_crore",
        f"{percent_change('aum_crore', previous_aum)} AS change_pct",
    ).orderBy("fund_house", "report_date")


def latest_aum(aum: DataFrame) -> DataFrame:
    """Return the rows for the latest reporting date. Fund houses with no report on that date are excluded."""
    return aum.filter(col("report_date") == aum.selectExpr("max(report_date)").scalar())


def latest_aum_ranking(aum: DataFrame) -> DataFrame:
    """Rank the fund houses in `latest_aum` by AUM and by number of schemes."""
    latest = checkpoint_with_stats(
        latest_aum(aum).select(
            "fund_house", "report_date", "aum_lakh_crore", "num_schemes"
        )
    )
    ranked = latest.frame
    for rank_col, metric in (
        ("aum_rank", "aum_lakh_crore"),
        ("scheme_count_rank", "num_schemes"),
    ):
        ranked = with_row_number(
            ranked,
            rank_col,
            [desc_nulls_last(metric), asc("fund_house")],
            rows=latest.rows,
        )
    return ranked


def year_end_aum(aum: DataFrame) -> DataFrame:
    """Return each fund house's last report in each calendar year."""
    return (
        aum.groupBy(*exprs("fund_house", "year(report_date) AS report_year"))
        .agg(
            *exprs(
                "max(struct(report_date, aum_lakh_crore, aum_crore, num_schemes)) AS report"
            )
        )
        .select("fund_house", "report_year", "report.*")
    )


def industry_kpis(
    aum: DataFrame, sip_months: DataFrame, folio_months: DataFrame
) -> DataFrame:
    """Return one row with the latest AUM, scheme count, SIP inflow and folio count, each with its period."""

    def get_latest_row(df: DataFrame) -> DataFrame:
        return df.selectExpr("max(struct(*)) AS latest").select("latest.*")

    totals = aum.groupBy(*exprs("report_date AS aum_date")).agg(
        *exprs(
            "sum(aum_lakh_crore) AS total_aum_lakh_crore",
            "sum(num_schemes) AS total_schemes",
        )
    )
    return combine_summaries(
        get_latest_row(totals),
        get_latest_row(
            sip_months.selectExpr("report_month AS sip_month", "sip_inflow_crore")
        ),
        get_latest_row(
            folio_months.selectExpr("report_month AS folio_month", "total_folios_crore")
        ),
    )


def sip_yoy_growth(sip_months: DataFrame, *, unrounded: bool = False) -> DataFrame:
    """Compute year-over-year SIP inflow growth using a 12-row lag. Assumes that no month is missing."""
    raw_growth = f"try_divide(100D * (double(sip_inflow_crore) - prior_year_inflow), prior_year_inflow) AS {UNROUNDED}"
    return sip_months.selectExpr(
        "report_month",
        "sip_inflow_crore",
        "lag(sip_inflow_crore, 12) OVER (ORDER BY month_date) AS prior_year_inflow",
    ).selectExpr(
        "*",
        f"{percent_change('sip_inflow_crore', 'prior_year_inflow')} AS calculated_yoy_growth_pct",
        *([raw_growth] if unrounded else []),
    )


def monthly_last_close(
    closes: DataFrame, index_name: str = NIFTY.calendar
) -> DataFrame:
    """Return an index's last non-null close in each month, keyed by the first day of the month."""
    return (
        non_null_closes(closes, index_name)
        .groupBy(*exprs(f"{month_start('close_date')} AS month_date"))
        .agg(
            *exprs(
                "max(close_date) AS close_date",
                "max_by(close_value, close_date) AS close_value",
            )
        )
    )


def peak_sip_month(sip_months: DataFrame) -> DataFrame:
    """Return one row with the highest-inflow month (earliest on ties), or nulls if there are no inflows."""
    peak_struct = (
        "struct(month_date AS peak_month, sip_inflow_crore AS peak_inflow_crore)"
    )
    return (
        sip_months.filter("sip_inflow_crore IS NOT NULL")
        .selectExpr(
            f"max_by({peak_struct}, struct(sip_inflow_crore, -unix_date(month_date))) AS peak"
        )
        .select("peak.*")
    )


def sip_vs_market(sip_months: DataFrame, closes: DataFrame) -> DataFrame:
    """Join monthly SIP inflows to the month-end index close and add the peak month to every row."""
    return (
        sip_months.select("month_date", "sip_inflow_crore")
        .join(
            monthly_last_close(closes).withColumnRenamed(
                "close_value", "nifty50_close"
            ),
            "month_date",
        )
        .withColumn("peak", peak_sip_month(sip_months).selectExpr("struct(*)").scalar())
        .selectExpr("* EXCEPT (peak)", "peak.*")
    )


def category_flow_matrix(category_flows: DataFrame) -> DataFrame:
    """Return net inflow for every category and observed month, filling missing combinations with 0.

    Each category's inflows are collected into a map, which is then looked up for every observed month.
    """
    flows = category_flows.filter("category IS NOT NULL")
    return (
        flows.groupBy("category", "report_month")
        .agg(*exprs("sum(net_inflow_crore) AS inflow"))
        .groupBy("category")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(report_month, inflow))) AS by_month"
            )
        )
        .withColumn("months", flows.selectExpr("collect_set(report_month)").scalar())
        .selectExpr("category", "by_month", "explode(months) AS report_month")
        .selectExpr(
            "category",
            "report_month",
            "coalesce(by_month[report_month], 0) AS net_inflow_crore",
        )
    )


def category_flow_wide(matrix: DataFrame) -> DataFrame:
    """Pivot `category_flow_matrix` to one row per category and one column per month, in month order."""
    return matrix.groupBy("category").pivot("report_month").sum("net_inflow_crore")


def fiscal_top_categories(
    category_flows: DataFrame, fiscal_year: int = 2025, count: int = 8
) -> DataFrame:
    """Return the top categories by net inflow for the April-March fiscal year ending in `fiscal_year`."""
    totals = (
        category_flows.filter(
            f"category IS NOT NULL AND year(add_months(month_date, 9)) = {fiscal_year}"
        )
        .groupBy("category")
        .agg(*exprs("coalesce(sum(net_inflow_crore), 0) AS net_inflow_crore"))
    )
    order_by = [expr("round(net_inflow_crore, 6)").desc(), asc("category")]
    return top_rows(totals, count, "inflow_rank", order_by).select(
        "category", "inflow_rank", "net_inflow_crore"
    )


def folio_growth(
    folio_months: DataFrame,
    targets: Sequence[int] = FOLIO_MILESTONES_CRORE,
    *,
    first_crossing: bool = False,
) -> DataFrame:
    """Return monthly folio counts, flagging the first month, the last month and milestone months.

    Each target is assigned to the month with the closest count, but only if that count is at least the
    target. With `first_crossing`, it is assigned to the first month that reaches the target instead.
    """

    def build_milestone_expr(target: int) -> str:
        target_reached = f"total_folios_crore >= {target}"
        is_eligible = (
            target_reached if first_crossing else "total_folios_crore IS NOT NULL"
        )
        distance = (
            "0" if first_crossing else f"round(abs(total_folios_crore - {target}), 6)"
        )
        milestone_month = f"min_by(month_date, IF({is_eligible}, struct({distance}, month_date), NULL)) OVER ()"
        return (
            f"IF(month_date = {milestone_month} AND {target_reached}, {target}, NULL)"
        )

    return folio_months.selectExpr(
        "month_date",
        "total_folios_crore",
        "month_date = min(month_date) OVER () AS is_first",
        "month_date = max(month_date) OVER () AS is_last",
        f"int(array_max(array({', '.join(map(build_milestone_expr, targets))}))) AS milestone_crore",
    )
