"""Per-scheme price time series: returns, forward filling and as-of lookups.

These operators work on observed NAV, which has one row per scheme and date. A scheme's row count is
therefore bounded by the calendar regardless of raw data volume, so its series fits safely in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundwright.functions.dates import date_key, month_start
from fundwright.functions.sql import exprs

SCHEME_WINDOW = "PARTITION BY amfi_code ORDER BY nav_date"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def daily_returns(nav_df: DataFrame) -> DataFrame:
    """Compute returns between consecutive observed prices, regardless of the gap between their dates."""
    return nav_df.selectExpr(
        "amfi_code",
        "nav_date",
        f"lag(nav_date) OVER ({SCHEME_WINDOW}) AS previous_date",
        "nav",
        f"nav / lag(nav) OVER ({SCHEME_WINDOW}) - 1 AS daily_return",
    ).filter("daily_return IS NOT NULL")


def fill_calendar(nav_df: DataFrame) -> DataFrame:
    """Forward-fill each scheme's NAV to one row per calendar day between its first and last dates.

    Each price is repeated until the next observation, with no limit on the gap, which avoids a calendar join.
    """
    return (
        nav_df.selectExpr(
            "amfi_code",
            "nav_date",
            "nav",
            f"coalesce(datediff(lead(nav_date) OVER ({SCHEME_WINDOW}), nav_date), 1) AS days_in_force",
        )
        .selectExpr(
            "amfi_code",
            "nav_date",
            "posexplode(array_repeat(nav, days_in_force)) AS (age, nav)",
        )
        .selectExpr(
            "amfi_code",
            "date_add(nav_date, age) AS nav_date",
            "nav",
            "age > 0 AS is_filled",
        )
        .selectExpr(
            "amfi_code",
            "nav_date",
            f"{date_key('nav_date')} AS date_key",
            "nav",
            "is_filled",
        )
    )


def monthly_returns(daily_nav_df: DataFrame) -> DataFrame:
    """Compute each scheme's last NAV per month and its month-over-month return."""
    month_end_aggs = "max(nav_date) AS nav_date", "max_by(nav, nav_date) AS nav"
    return (
        daily_nav_df.groupBy(
            *exprs("amfi_code", f"{month_start('nav_date')} AS month_date")
        )
        .agg(*exprs(*month_end_aggs, "count_if(NOT is_filled) AS observed_days"))
        .selectExpr(
            "*",
            "nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY month_date) - 1 AS monthly_return",
        )
    )


def with_rolling_moments(df: DataFrame, column: str, window_size: int) -> DataFrame:
    """Add `rolling_mean` and sample `rolling_std` over each scheme's last `window_size` rows.

    Both are null until the window is full. Spark would re-aggregate every sliding frame, and running
    sums lose precision after a single outlier. Instead, each row aggregates a short trailing block,
    and each window is combined from about sqrt(window_size) such blocks.
    """

    def lag_expr(expr: str, offset: int) -> str:
        return f"lag({expr}, {offset}) OVER ({SCHEME_WINDOW})" if offset else expr

    block_size = math.isqrt(window_size)
    recent_size = window_size % block_size or block_size
    block_offsets = range(recent_size, window_size, block_size)
    row_stats = [(1, f"_value_{n}", "0") for n in range(block_size)]
    block_stats = [
        (recent_size, "_recent_mean", "_recent_m2"),
        *((block_size, f"_mean_{n}", f"_m2_{n}") for n in block_offsets),
    ]
    return (
        df.selectExpr(
            "*", *(f"{lag_expr(column, n)} AS _value_{n}" for n in range(block_size))
        )
        .selectExpr(
            *df.columns,
            *_combine_moments(row_stats, "_block"),
            *_combine_moments(row_stats[:recent_size], "_recent"),
        )
        .selectExpr(
            "*",
            *(
                f"{lag_expr(f'_block_{m}', n)} AS _{m}_{n}"
                for n in block_offsets
                for m in ("mean", "m2")
            ),
        )
        .selectExpr(*df.columns, *_combine_moments(block_stats, "rolling"))
        .selectExpr(
            "* EXCEPT (rolling_m2)",
            f"sqrt(try_divide(rolling_m2, {window_size - 1})) AS rolling_std",
        )
    )


def _combine_moments(
    groups: Sequence[tuple[int, str, str]], prefix: str
) -> tuple[str, str]:
    """Build SQL for the combined mean and sum of squared deviations (m2) of (size, mean, m2) groups.

    Means are centred on the first group's mean, which avoids catastrophic cancellation and gives
    identical values an m2 of exactly 0.
    """
    base_mean = groups[0][1]
    count = sum(size for size, _, _ in groups)
    delta_sum = " + ".join(
        f"{size} * ({mean} - {base_mean})" for size, mean, _ in groups
    )
    sum_squares = " + ".join(
        f"{m2} + {size} * ({mean} - {base_mean}) * ({mean} - {base_mean})"
        for size, mean, m2 in groups
    )
    return (
        f"{base_mean} + ({delta_sum}) / {count} AS {prefix}_mean",
        f"{sum_squares} - ({delta_sum}) * ({delta_sum}) / {count} AS {prefix}_m2",
    )


def build_price_arrays(nav_df: DataFrame) -> DataFrame:
    """Build one row per scheme with `prices`, an array of forward-filled daily NAV from its first date to its last.

    At eight bytes per day this is far smaller than the forward-filled table, and it turns an as-of join
    into an equi-join on the scheme followed by a `price_as_of` lookup.
    """
    days_in_effect = (
        "coalesce(datediff(get(quotes, i + 1).nav_date, quote.nav_date), 1)"
    )
    return (
        nav_df.repartition("amfi_code")
        .groupBy("amfi_code")
        .agg(*exprs("sort_array(collect_list(struct(nav_date, nav))) AS quotes"))
        .selectExpr(
            "amfi_code",
            "quotes[0].nav_date AS first_nav_date",
            "element_at(quotes, -1).nav_date AS last_nav_date",
            "element_at(quotes, -1).nav AS last_nav",
            f"flatten(transform(quotes, (quote, i) -> array_repeat(quote.nav, {days_in_effect}))) AS prices",
        )
    )


def price_as_of(date_expr: str) -> str:
    """Build SQL for the latest NAV on or before `date_expr`, or null before the scheme's first NAV date.

    The row must already be joined to the output of `build_price_arrays`.
    """
    return f"IF({date_expr} > last_nav_date, last_nav, get(prices, datediff({date_expr}, first_nav_date)))"
