"""Rank comparable schemes on five metrics and combine the ranks into a weighted score."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_last

from fundwright.functions.sql import double, exprs
from fundwright.functions.stats import RISK_FREE_RATE
from fundwright.operators import performance
from fundwright.operators.market import NIFTY
from fundwright.operators.ranking import (
    with_preceding_total,
    with_row_number,
    with_rank_stats,
)

# Weight of each percentile rank in the fund score, in summation order.
SCORE_WEIGHTS = {
    "score_3yr_return_rank": 0.30,
    "score_sharpe_rank": 0.25,
    "score_alpha_rank": 0.20,
    "score_expense_rank": 0.15,
    "score_drawdown_rank": 0.10,
}
RANKED_METRICS = {
    "score_3yr_return_rank": "cagr_3yr",
    "score_sharpe_rank": "sharpe_ratio",
    "score_alpha_rank": "annualized_alpha",
    "score_expense_rank": "expense_ratio_pct",
    "score_drawdown_rank": "max_drawdown",
}
LOWER_IS_BETTER = {"expense_ratio_pct"}
RATIO_RANKS = {"sharpe_rank": "sharpe_ratio", "sortino_rank": "sortino_ratio"}
DESCRIPTIVE_COLUMNS = ("amfi_code", "scheme_name", "fund_house", "category", "plan")

_SCORE_TOLERANCE = 1e-9


def fund_metrics(
    aligned_df: DataFrame,
    funds_df: DataFrame,
    risk_free_rate: float = RISK_FREE_RATE,
    benchmark: str = NIFTY.benchmark,
) -> DataFrame:
    """Return every scheme in `funds_df` with its performance metrics and market date coverage."""
    metrics_df = performance.scheme_metrics(
        aligned_df,
        performance.trailing_cagr(),
        performance.max_drawdown(),
        performance.alpha_beta(benchmark),
        performance.sharpe_sortino(risk_free_rate),
        performance.coverage(),
    )
    return (
        funds_df.select(*DESCRIPTIVE_COLUMNS, "expense_ratio_pct")
        .join(metrics_df, "amfi_code", "left")
        .selectExpr(
            "* EXCEPT (as_of_date, return_count, daily_return_mean, daily_return_std)",
            "daily_return_mean",
            "daily_return_std",
            f"{double(risk_free_rate)} AS annual_risk_free_rate",
            "as_of_date",
        )
    )


def comparable_schemes(metrics_df: DataFrame) -> DataFrame:
    """Filter `fund_metrics` output to schemes that cover every market date and can be ranked against each other."""
    return metrics_df.filter("complete").drop(*performance.coverage().columns)


def excluded_schemes(metrics_df: DataFrame) -> DataFrame:
    """Return the schemes in `fund_metrics` output that lack full market date coverage, with their coverage details."""
    excluded_df = metrics_df.filter("complete IS NOT TRUE").select(
        "amfi_code", "scheme_name", *performance.coverage().columns
    )
    return excluded_df.drop("complete").fillna({"covered_dates": 0})


def with_percentile_ranks(metrics_df: DataFrame, *, rows: int) -> DataFrame:
    """Return the comparable schemes with five percentile ranks and their Sharpe and Sortino ranks.

    Percentile ranks go up to 100 for the best scheme, and ties get their average rank: the values
    1, 2, 2, 3 give 25, 62.5, 62.5, 100. A null metric has a null rank. Throughout this module,
    `rows` is the number of schemes in `metrics_df`, which determines the sort strategy.
    """

    def count_below(metric: str) -> str:
        return f"{metric}_standing.below"

    def count_above(metric: str) -> str:
        return f"({metric}_standing.total - {metric}_standing.tied - {count_below(metric)})"

    def percentile_rank(metric: str) -> str:
        worse_count = (
            count_above(metric) if metric in LOWER_IS_BETTER else count_below(metric)
        )
        return f"({worse_count} + ({metric}_standing.tied + 1) / 2) / {metric}_standing.total * 100"

    metric_cols = list(dict.fromkeys([*RANKED_METRICS.values(), *RATIO_RANKS.values()]))
    comparable_df = comparable_schemes(metrics_df)
    return with_rank_stats(
        comparable_df, metric_cols, key="amfi_code", rows=rows
    ).selectExpr(
        *comparable_df.columns,
        *(
            f"{percentile_rank(metric)} AS {name}"
            for name, metric in RANKED_METRICS.items()
        ),
        *(
            f"{count_above(metric)} + 1 AS {name}"
            for name, metric in RATIO_RANKS.items()
        ),
    )


def _weighted_sum(weights: Mapping[str, float]) -> str:
    return (
        "("
        + " + ".join(
            f"{double(weight)} * {rank_col}" for rank_col, weight in weights.items()
        )
        + ")"
    )


def fund_score(weights: Mapping[str, float] = SCORE_WEIGHTS) -> str:
    """Build SQL for the weighted sum of percentile ranks, rounded half-to-even to two decimals (42.125 gives 42.12)."""
    return f"rint({_weighted_sum(weights)} * 100) / 100"


def scorecard(
    metrics_df: DataFrame, *, rows: int, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Return the comparable schemes with their ranks, `fund_score` and `score_rank`. Null scores rank last."""
    scored_df = with_percentile_ranks(metrics_df, rows=rows).selectExpr(
        f"* EXCEPT ({', '.join(RATIO_RANKS)})",
        f"{fund_score(weights)} AS fund_score",
        *RATIO_RANKS,
    )
    order_by = [
        desc_nulls_last("fund_score"),
        asc_nulls_last("scheme_name"),
        asc("amfi_code"),
    ]
    return with_row_number(scored_df, "score_rank", order_by, rows=rows)


def regression_report(scorecard_df: DataFrame) -> DataFrame:
    """Select the scorecard's regression columns, sorted by annualised alpha in descending order."""
    return scorecard_df.select(
        *DESCRIPTIVE_COLUMNS, *performance.alpha_beta().columns
    ).orderBy(desc_nulls_last("annualized_alpha"), "amfi_code")


def weight_sensitivity(
    metrics_df: DataFrame, *, rows: int, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Compute the range of each scheme's score and rank when any single weight is halved or doubled.

    A rank is one plus the number of schemes scoring more than 1e-9 higher. To count them without a
    self-join, each score gets a marker row at score + 1e-9, and scores and markers are sorted together.
    """
    scenarios = [
        weights,
        *(
            {**weights, rank_col: weights[rank_col] * factor}
            for rank_col in weights
            for factor in (0.5, 2)
        ),
    ]
    scores_sql = ", ".join(
        f"{_weighted_sum(scenario)} / {double(sum(scenario.values()))}"
        for scenario in scenarios
    )
    scores_and_markers_df = (
        with_percentile_ranks(metrics_df, rows=rows)
        .dropna(subset=list(weights))
        .selectExpr(
            "amfi_code", f"posexplode(array({scores_sql})) AS (scenario, score)"
        )
        .selectExpr(
            "*",
            f"stack(2, 1, score, 0, score + {double(_SCORE_TOLERANCE)}) AS (is_score, level)",
        )
    )
    higher_counts_df = with_preceding_total(
        scores_and_markers_df,
        "higher",
        [desc("level"), asc("is_score"), asc("amfi_code")],
        weight="is_score",
        within=["scenario"],
        rows=2 * rows,
    )
    return (
        higher_counts_df.filter("is_score = 0")
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "max(higher) FILTER (WHERE scenario = 0) + 1 AS base_rank",
                "min(higher) + 1 AS best_rank",
                "max(higher) + 1 AS worst_rank",
                "min(score) AS min_score",
                "max(score) AS max_score",
                "int(count_if(higher < 10)) AS top_ten_scenarios",
            )
        )
    )
