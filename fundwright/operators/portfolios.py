"""Portfolio holdings analytics: sector concentration per scheme and per investor, and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.sql import exprs
from fundwright.operators.joins import lookup
from fundwright.runtime import (
    checkpoint,
    checkpoint_with_stats,
    parallelism,
    rows_per_task,
)


def latest_weights(
    holdings_df: DataFrame, by: str, *, positive_only: bool
) -> DataFrame:
    """Return the total `weight` and `holdings` count per scheme and `by` value, from each scheme's latest snapshot.

    Rows with a null `by` value or an invalid weight are excluded from the totals, but still count
    when determining the latest snapshot date.
    """
    is_valid = (
        f"{by} IS NOT NULL AND weight_pct {'> 0' if positive_only else 'IS NOT NULL'}"
    )
    return (
        holdings_df.filter("amfi_code IS NOT NULL")
        .groupBy("amfi_code", "portfolio_date", by)
        .agg(
            *exprs(
                f"sum(weight_pct) FILTER (WHERE {is_valid}) AS weight",
                f"count_if({is_valid}) AS holdings",
            )
        )
        .selectExpr(
            "*", "max(portfolio_date) OVER (PARTITION BY amfi_code) AS latest_date"
        )
        .filter("portfolio_date = latest_date AND holdings > 0")
        .select("amfi_code", by, "weight", "holdings")
    )


def sector_hhi(
    holdings_df: DataFrame, funds_df: DataFrame, by: str = "sector"
) -> DataFrame:
    """Compute each equity scheme's Herfindahl-Hirschman index (the sum of its squared sector weights).

    Weights are not normalised to 100, so interpret the index alongside `disclosed_weight_pct`. Pass
    `by="stock_symbol"` for stock-level concentration.
    """
    concentration_df = (
        latest_weights(holdings_df, by, positive_only=False)
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "sum(weight * weight) AS hhi",
                "count(*) AS sectors",
                "sum(holdings) AS holdings",
                "sum(weight) AS disclosed",
            )
        )
    )
    return (
        funds_df.filter("lower(category) = 'equity'")
        .join(concentration_df, "amfi_code", "left")
        .selectExpr(
            "amfi_code",
            "scheme_name",
            "fund_house",
            "category",
            "hhi",
            "coalesce(sectors, 0) AS sector_count",
            "coalesce(holdings, 0) AS holdings_count",
            "disclosed AS disclosed_weight_pct",
            "IF(sectors IS NULL, 'No holdings rows', 'Holdings available') AS coverage_status",
        )
    )


def investor_concentration(
    positions_df: DataFrame, holdings_df: DataFrame
) -> DataFrame:
    """Compute each investor's look-through sector exposure and concentration across all their schemes."""
    # Flag one sector per scheme, so that counting the flags gives the distinct scheme count.
    sector_weights_df = latest_weights(
        holdings_df, "sector", positive_only=True
    ).selectExpr(
        "amfi_code",
        "sector",
        "weight",
        "sector = min(sector) OVER (PARTITION BY amfi_code) AS marked",
    )
    open_positions = checkpoint_with_stats(
        positions_df.filter("market_value_inr > 0").select(
            "investor_id", "amfi_code", "market_value_inr"
        )
    )
    num_partitions = max(
        parallelism(positions_df.sparkSession),
        open_positions.rows // rows_per_task(positions_df.sparkSession),
    )
    return (
        lookup(
            open_positions.frame,
            checkpoint_with_stats(sector_weights_df),
            ["amfi_code"],
            spread_by="investor_id",
        )
        # On data partitioned by scheme, partial aggregation would barely reduce the rows and keep them all in memory.
        .repartition(num_partitions, "investor_id")
        .groupBy("investor_id", "sector")
        .agg(
            *exprs(
                "sum(market_value_inr * weight / 100) AS exposure",
                "count_if(marked) AS schemes",
            )
        )
        .groupBy("investor_id")
        .agg(
            *exprs(
                "sum(schemes) AS scheme_count",
                "count(*) AS sector_count",
                "sum(exposure) AS exposure_inr",
                "100 * try_divide(max(exposure), sum(exposure)) AS top_sector_pct",
                "10000 * try_divide(sum(exposure * exposure), sum(exposure) * sum(exposure)) AS hhi",
            )
        )
    )


def portfolio_turnover(holdings_df: DataFrame) -> DataFrame:
    """Compare each portfolio disclosure with the scheme's previous one.

    `turnover_pct` is half the sum of absolute weight changes. Each weight is emitted twice, as `now`
    on its own date and as `before` on the next disclosure date, so consecutive disclosures can be
    compared in a per-stock aggregation and no task has to hold an entire portfolio.
    """
    weights_df = checkpoint(
        holdings_df.filter(
            "amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND weight_pct > 0"
        )
        .groupBy("amfi_code", "portfolio_date", "stock_symbol")
        .agg(*exprs("sum(weight_pct) AS weight"))
    )
    over_clause = "OVER (PARTITION BY amfi_code ORDER BY portfolio_date)"
    disclosure_dates = checkpoint_with_stats(
        weights_df.select("amfi_code", "portfolio_date")
        .distinct()
        .selectExpr(
            "*",
            f"lag(portfolio_date) {over_clause} AS earlier",
            f"lead(portfolio_date) {over_clause} AS later",
        )
    )
    return (
        lookup(
            weights_df,
            disclosure_dates,
            ["amfi_code", "portfolio_date"],
            spread_by="stock_symbol",
        )
        .selectExpr(
            "amfi_code",
            "stock_symbol",
            """stack(2, portfolio_date, earlier, weight, 0D, later, portfolio_date, 0D, weight)
               AS (portfolio_date, previous_date, now, before)""",
        )
        .dropna(subset=["portfolio_date", "previous_date"])
        .groupBy("amfi_code", "portfolio_date", "previous_date", "stock_symbol")
        .agg(*exprs("sum(now) AS now", "sum(before) AS before"))
        .groupBy("amfi_code", "portfolio_date", "previous_date")
        .agg(
            *exprs(
                "count_if(before = 0) AS stocks_added",
                "count_if(now = 0) AS stocks_dropped",
                "count_if(now > 0 AND before > 0) AS stocks_kept",
                "sum(IF(before = 0, now, 0)) AS added_weight_pct",
                "sum(IF(now = 0, before, 0)) AS dropped_weight_pct",
                "round(sum(abs(now - before)) / 2, 6) AS turnover_pct",
            )
        )
    )
