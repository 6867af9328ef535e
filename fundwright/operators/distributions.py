"""Distribution statistics for market-aligned daily returns: per scheme, across schemes and pooled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundwright.functions.sql import double, exprs
from fundwright.functions.stats import box_fences, stable_stddev, sorted_quantile
from fundwright.operators.frames import (
    create_report_df,
    combine_summaries,
    union_by_name,
)
from fundwright.operators.quantiles import exact_quantiles
from fundwright.runtime import checkpoint, checkpoint_with_stats, staged

SCHEME_LEVELS = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
POOLED_LEVELS = {
    "p001": 0.001,
    "p01": 0.01,
    "p05": 0.05,
    "p50": 0.5,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
COMPARED_STATISTICS = (
    "observations",
    "mean_return",
    "std_return",
    "min_return",
    "p01",
    "p05",
    "p50",
    "p95",
    "p99",
    "max_return",
)

_MOMENT_AGGREGATES = (
    "count(*) AS observations",
    "avg(daily_return) AS mean_return",
    f"{stable_stddev('daily_return')} AS std_return",
    "min(daily_return) AS min_return",
)


def _non_null_returns(aligned_returns: DataFrame) -> DataFrame:
    return aligned_returns.filter("daily_return IS NOT NULL")


def summary_by_fund(aligned_returns: DataFrame) -> DataFrame:
    """Compute each scheme's moments, exact percentiles and box-plot whiskers."""
    low_fence, high_fence = box_fences("p25", "p75")
    return (
        _non_null_returns(aligned_returns)
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "sort_array(collect_list(daily_return)) AS sorted", *_MOMENT_AGGREGATES
            )
        )
        .selectExpr(
            "*",
            *(
                f"{sorted_quantile('sorted', level)} AS {name}"
                for name, level in SCHEME_LEVELS.items()
            ),
        )
        .selectExpr(
            "* EXCEPT (sorted)",
            "element_at(sorted, -1) AS max_return",
            f"least(p25, array_min(filter(sorted, value -> value >= {low_fence}))) AS whisker_low",
            f"greatest(p75, array_max(filter(sorted, value -> value <= {high_fence}))) AS whisker_high",
        )
    )


def summary_across_funds(
    fund_summary: DataFrame, statistics: Sequence[str] = COMPARED_STATISTICS
) -> DataFrame:
    """Summarise each `summary_by_fund` statistic across schemes, rounded to five decimal places."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in statistics)
    unpivoted = checkpoint_with_stats(
        fund_summary.selectExpr(
            f"stack({len(statistics)}, {stack_args}) AS (statistic, value)"
        ).filter("value IS NOT NULL")
    )
    quartiles = exact_quantiles(unpivoted, "value", QUARTILES, by=["statistic"])
    all_statistics = create_report_df(
        fund_summary.sparkSession, [[name] for name in statistics], "statistic STRING"
    )
    aggregates = {
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
        **{name: f"max({name})" for name in QUARTILES},
        "max_value": "max(value)",
    }
    return (
        union_by_name([unpivoted.frame, quartiles, all_statistics])
        .groupBy("statistic")
        .agg(
            *exprs(
                "count(value) AS funds",
                *(f"round({expr}, 5) AS {name}" for name, expr in aggregates.items()),
            )
        )
    )


def summary_pooled(aligned_returns: DataFrame) -> DataFrame:
    """Summarise all scheme-days in one row, including exact percentiles for both extreme tails."""
    with staged(_non_null_returns(aligned_returns).select("daily_return")) as returns:
        summary = combine_summaries(
            returns.frame.selectExpr(
                *_MOMENT_AGGREGATES, "max(daily_return) AS max_return"
            ),
            exact_quantiles(returns, "daily_return", POOLED_LEVELS),
        )
        return checkpoint(summary.selectExpr("* EXCEPT (max_return)", "max_return"))


def histogram(aligned_returns: DataFrame, bins: int = 120) -> DataFrame:
    """Count scheme-days per equal-width bin of percentage return; the last bin includes its upper edge."""
    percentages = _non_null_returns(aligned_returns).selectExpr(
        "100 * daily_return AS pct"
    )
    with staged(
        percentages, "coalesce(min(pct), 0) AS low", "coalesce(max(pct), 0) AS high"
    ) as values:
        margin = 0.5 if values.figures["low"] == values.figures["high"] else 0
        low = double(values.figures["low"] - margin)
        high = double(values.figures["high"] + margin)
        binned_returns = values.frame.selectExpr(
            f"least(floor((pct - {low}) / ({high} - {low}) * {bins}) + 1, {bins}) AS bin_no",
            "1 AS hit",
        )
        all_bins = aligned_returns.sparkSession.range(
            1, bins + 1 if values.rows else 1, numPartitions=1
        ).toDF("bin_no")
        counts = checkpoint(
            union_by_name([binned_returns, all_bins])
            .groupBy("bin_no")
            .agg(*exprs("count(hit) AS fund_days"))
        )
    return counts.selectExpr(
        "int(bin_no) AS bin_no",
        f"{low} + (bin_no - 1) * ({high} - {low}) / {bins} AS lower_pct",
        f"{low} + bin_no * ({high} - {low}) / {bins} AS upper_pct",
        "fund_days",
    )


def approximate_quantiles(
    aligned_returns: DataFrame,
    levels_per_mille: Sequence[int] = (1, 10, 50, 500, 950, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles overall and per year from mergeable sketches, with a relative rank error of 1/`accuracy`."""
    levels = ", ".join(double(level / 1000) for level in levels_per_mille)
    estimates = f"percentile_approx(daily_return, array({levels}), {accuracy})"
    return (
        _non_null_returns(aligned_returns)
        .selectExpr("year(nav_date) AS year", "daily_return")
        .rollup("year")
        .agg(*exprs("count(*) AS observations", f"{estimates} AS found"))
        .selectExpr("year", "observations", "posexplode(found) AS (level_no, estimate)")
        .selectExpr(
            "coalesce(lpad(string(year), 4, '0'), 'all') AS period",
            f"array({', '.join(map(str, levels_per_mille))})[level_no] AS level_per_mille",
            "observations",
            "estimate",
        )
    )
