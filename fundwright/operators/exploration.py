"""Data for the exploratory charts, in a single long-format table that a plotting tool can facet.

Each row is one data point, with columns `chart`, `label`, `measure` and `value`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.sql import exprs
from fundwright.operators import industry
from fundwright.operators.frames import union_by_name
from fundwright.operators.investors import CRORE, IS_SIP
from fundwright.operators.portfolios import latest_weights

UNKNOWN = "Unknown"
TRANSACTION_BREAKDOWNS = (
    "state",
    "age_group",
    "city_tier",
    "gender",
    "payment_mode",
    "transaction_type",
)


def _to_chart_points(
    df: DataFrame, chart_expr: str, label_col: str, *measures: str
) -> DataFrame:
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.selectExpr(
        f"{chart_expr} AS chart",
        f"string({label_col}) AS label",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
    )


def investor_age_distribution(transactions: DataFrame) -> DataFrame:
    """Count distinct investors per age group. A pooled account counts in each of its customers' age groups."""
    investor_counts = transactions.groupBy(
        *exprs(f"coalesce(age_group, '{UNKNOWN}') AS age_group")
    ).agg(*exprs("count(DISTINCT investor_id) AS investors"))
    return _to_chart_points(
        investor_counts, "'investor_age_distribution'", "age_group", "investors"
    )


def transaction_breakdowns(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count, total amount and SIP amount by each breakdown column in one pass."""
    stack_args = ", ".join(
        f"'transactions_by_{column}', coalesce({column}, '{UNKNOWN}')"
        for column in TRANSACTION_BREAKDOWNS
    )
    totals = (
        transactions.selectExpr(
            "amount_inr",
            f"IF({IS_SIP}, amount_inr, 0) AS sip_inr",
            f"stack({len(TRANSACTION_BREAKDOWNS)}, {stack_args}) AS (breakdown, attribute)",
        )
        .groupBy("breakdown", "attribute")
        .agg(
            *exprs(
                "count(*) AS transactions",
                f"sum(amount_inr) / {CRORE} AS amount_crore",
                f"sum(sip_inr) / {CRORE} AS sip_amount_crore",
            )
        )
    )
    return _to_chart_points(
        totals,
        "breakdown",
        "attribute",
        "transactions",
        "amount_crore",
        "sip_amount_crore",
    )


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Compute each sector's share of total weight in the latest portfolios, with schemes equally weighted."""
    sectors = (
        latest_weights(holdings, "sector", positive_only=True)
        .groupBy("sector")
        .agg(*exprs("count(*) AS schemes", "sum(weight) AS weight"))
    )
    allocations = sectors.withColumn(
        "all_weight", sectors.selectExpr("sum(weight)").scalar()
    ).selectExpr(
        "*",
        "100 * weight / all_weight AS allocation_pct",
        "weight / schemes AS mean_weight_pct",
    )
    return _to_chart_points(
        allocations,
        "'sector_allocation'",
        "sector",
        "allocation_pct",
        "mean_weight_pct",
        "schemes",
    )


def exploratory_tables(
    transactions: DataFrame,
    holdings: DataFrame,
    performance: DataFrame,
    aum: DataFrame,
    sip_months: DataFrame,
) -> DataFrame:
    """Union the data for all exploratory charts: investors, sectors, reported performance, AUM and inflows."""
    return union_by_name(
        [
            investor_age_distribution(transactions),
            transaction_breakdowns(transactions),
            sector_allocation(holdings),
            _to_chart_points(
                performance,
                "'returns_3yr_vs_5yr'",
                "amfi_code",
                "return_3yr_pct",
                "return_5yr_pct",
            ),
            _to_chart_points(
                performance,
                "'return_vs_expense'",
                "amfi_code",
                "return_3yr_pct",
                "expense_ratio_pct",
            ),
            _to_chart_points(
                industry.latest_aum(aum),
                "'latest_aum_by_house'",
                "fund_house",
                "aum_lakh_crore",
            ),
            _to_chart_points(
                industry.aum_trend(aum),
                "'aum_trend'",
                "report_date",
                "total_aum_lakh_crore",
            ),
            _to_chart_points(
                sip_months, "'monthly_sip_inflows'", "report_month", "sip_inflow_crore"
            ),
        ]
    ).filter("value IS NOT NULL")
