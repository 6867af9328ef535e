"""Data quality reports: cleaning statistics, data coverage and sanity checks on the results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fundwright.functions.sql import double, exprs
from fundwright.operators.cleaning import (
    clean_performance,
    clean_transactions,
    latest_nav_versions,
)
from fundwright.operators.frames import with_reusable_shuffle, combine_summaries
from fundwright.operators.market import (
    NIFTY,
    MarketIndices,
    market_alignment,
    non_null_closes,
)
from fundwright.operators.quantiles import exact_quantiles
from fundwright.runtime import checkpoint, run_concurrently, staged

EXTREME_RETURN_LEVEL = 0.999
EXTREME_RETURN_LIMIT = 0.25


def audit_cleaning(
    raw_nav: DataFrame, raw_transactions: DataFrame, raw_performance: DataFrame
) -> DataFrame:
    """Return a one-row summary of dropped, deduplicated and filled prices, dropped transactions and flagged schemes."""
    valid_nav_date = "IF(nav > 0, nav_date, NULL)"
    nav_stats = (
        latest_nav_versions(raw_nav, by_scheme=True)
        .rows.groupBy("amfi_code")
        .agg(
            *exprs(
                "sum(versions) AS readable",
                "count(*) AS winners",
                "count_if(nav > 0) AS kept",
                f"datediff(max({valid_nav_date}), min({valid_nav_date})) + 1 AS days",
            )
        )
        .selectExpr(
            *(
                f"coalesce(sum({column}), 0) AS {column}"
                for column in ("readable", "winners", "kept", "days")
            )
        )
    )
    validation = clean_transactions(raw_transactions).screening
    transaction_stats = validation.parsed.selectExpr(
        "count_if((_amount_inr > 0) IS NOT TRUE) AS bad_amounts",
        f"count_if(NOT ({validation.passes()})) AS transactions_dropped",
    )
    performance_stats = clean_performance(raw_performance).rows.selectExpr(
        "count_if(anomaly_flags <> '') AS flagged_schemes",
        "min(expense_ratio_pct) AS min_expense_ratio_pct",
        "max(expense_ratio_pct) AS max_expense_ratio_pct",
    )
    return combine_summaries(
        raw_nav.selectExpr("count(*) AS received"),
        nav_stats,
        transaction_stats,
        performance_stats,
    ).selectExpr(
        "received - readable AS nav_unreadable",
        "readable - winners AS nav_duplicates",
        "winners - kept AS nav_non_positive",
        "kept AS nav_kept",
        "days - kept AS nav_filled_days",
        *transaction_stats.columns,
        *performance_stats.columns,
    )


def coverage_summary(
    funds: DataFrame,
    nav: DataFrame,
    closes: DataFrame,
    transactions: DataFrame,
    indices: MarketIndices = NIFTY,
) -> DataFrame:
    """Return a one-row summary of the schemes, price dates, indices and transactions in the cleaned data."""
    date_aggs = exprs(
        "min(nav_date) AS first_date",
        "max(nav_date) AS last_date",
        "collect_list(nav_date) AS dates",
    )
    schemes = with_reusable_shuffle(
        nav.groupBy("amfi_code").agg(*date_aggs), "amfi_code"
    )
    # A scheme's first and last price dates are enough to determine which market dates it covers.
    boundary_dates = schemes.selectExpr(
        "amfi_code", "explode(array(first_date, last_date)) AS nav_date"
    )
    alignment = market_alignment(boundary_dates, funds, closes, indices)
    # The filled dates are the union of the schemes' date ranges. Merge overlapping ranges using one row per start date.
    prev_max_date = "max(last_date) OVER (ORDER BY first_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    date_range_stats = (
        schemes.groupBy("first_date")
        .agg(*exprs("max(last_date) AS last_date", "count(*) AS schemes"))
        .selectExpr(
            "schemes",
            f"datediff(last_date, greatest(first_date - 1, {prev_max_date})) AS new_days",
        )
        .selectExpr(
            "coalesce(sum(schemes), 0) AS nav_funds",
            "coalesce(sum(greatest(new_days, 0)), 0) AS filled_dates",
        )
    )
    return combine_summaries(
        funds.selectExpr("count(*) AS listed_funds"),
        date_range_stats,
        schemes.selectExpr("explode(dates) AS nav_date").selectExpr(
            "count(DISTINCT nav_date) AS observed_dates",
            "min(nav_date) AS nav_start",
            "max(nav_date) AS nav_end",
        ),
        non_null_closes(closes, indices.calendar).selectExpr(
            "count(*) AS market_dates"
        ),
        closes.selectExpr(
            "array_join(sort_array(collect_set(index_name)), '|') AS index_names"
        ),
        alignment.selectExpr("min(nullif(covered_dates, 0)) - 1 AS fewest_returns"),
        transactions.selectExpr(
            "count(*) AS transaction_count",
            "min(transaction_date) AS transaction_start",
            "max(transaction_date) AS transaction_end",
        ),
    ).selectExpr(
        "listed_funds",
        "nav_funds",
        "observed_dates",
        "* EXCEPT (listed_funds, nav_funds, observed_dates)",
    )


def _compute_return_stats(aligned: DataFrame) -> DataFrame:
    abs_returns = aligned.filter("daily_return IS NOT NULL").selectExpr(
        "abs(daily_return) AS size"
    )
    with staged(
        abs_returns, "count_if(NOT size < double('Infinity')) AS not_finite"
    ) as staged_returns:
        quantile_df = exact_quantiles(
            staged_returns, "size", {"extreme": EXTREME_RETURN_LEVEL}
        )
        return checkpoint(
            quantile_df.selectExpr(
                "*", f"{staged_returns.figures['not_finite']} AS not_finite"
            )
        )


def run_sanity_checks(
    aligned: DataFrame,
    funds: DataFrame,
    scorecard: DataFrame,
    extreme_limit: float = EXTREME_RETURN_LIMIT,
) -> DataFrame:
    """Run six sanity checks on aligned returns and their scorecard. Failures are reported as rows rather than raised.

    The scorecard contains only schemes with complete data, so listed schemes missing from it count as incomplete.
    """
    scorecard_stats = scorecard.selectExpr(
        "count(*) AS scored",
        "count(DISTINCT amfi_code) AS schemes",
        "count(DISTINCT sharpe_rank) AS sharpe_ranks",
        "count_if((fund_score BETWEEN 0 AND 100) IS NOT TRUE) AS bad_scores",
    )
    jobs = {
        "returns": partial(_compute_return_stats, aligned),
        "ranks": partial(checkpoint, scorecard_stats),
    }
    stats_df = combine_summaries(
        *run_concurrently(aligned.sparkSession, jobs).values(),
        funds.selectExpr("count(*) AS listed"),
    )
    violation_counts = {
        "returns_finite": "not_finite",
        "returns_complete": "listed - schemes",
        "unique_schemes": "scored - schemes",
        "score_range": "bad_scores",
        "sharpe_ranks": "scored - sharpe_ranks",
    }
    checks = [
        f"'{name}', double({count_expr}), {count_expr} = 0"
        for name, count_expr in violation_counts.items()
    ]
    checks.append(
        f"'extreme_returns', extreme, (extreme < {double(extreme_limit)}) IS TRUE"
    )
    return stats_df.selectExpr(
        f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, observed, passed)"
    )
