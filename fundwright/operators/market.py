"""The market calendar, index returns, and scheme NAVs aligned to both.

The calendar has at most one row per date regardless of data volume, so it is safe to sort in an
unpartitioned window and to broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundwright.errors import DataQualityError, fail_on_rows
from fundwright.functions.sql import exprs, text, string_literals
from fundwright.operators.timeseries import (
    SCHEME_WINDOW,
    UNBOUNDED_FRAME,
    fill_calendar,
)


@dataclass(frozen=True)
class MarketIndices:
    """The index whose closes define market dates, and the benchmark that scheme returns are regressed on."""

    calendar: str = "NIFTY50"
    benchmark: str = "NIFTY100"

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([self.calendar, self.benchmark]))


NIFTY = MarketIndices()


def index_column(index_name: str) -> str:
    """Normalise an index name to a snake_case column name."""
    return re.sub(r"\W+", "_", index_name.lower(), flags=re.ASCII)


def non_null_closes(closes: DataFrame, *index_names: str) -> DataFrame:
    """Return the non-null closes of the given indices."""
    return closes.filter(
        f"index_name IN ({string_literals(index_names)}) AND close_value IS NOT NULL"
    )


def index_returns(closes: DataFrame, indices: MarketIndices = NIFTY) -> DataFrame:
    """Add each close's return since the previous date of any index. Returns across a gap are null."""
    dates = (
        closes.groupBy("close_date")
        .agg(
            *exprs(
                f"bool_or(index_name = {text(indices.calendar)} AND close_value IS NOT NULL) AS is_market_date"
            )
        )
        .selectExpr("*", "lag(close_date) OVER (ORDER BY close_date) AS preceding_date")
    )
    index_window = "PARTITION BY index_name ORDER BY close_date"
    return closes.join(broadcast(dates), "close_date").selectExpr(
        "index_name",
        "close_date",
        "close_value",
        f"""IF(lag(close_date) OVER ({index_window}) = preceding_date,
               close_value / lag(close_value) OVER ({index_window}) - 1, NULL) AS index_return""",
        "is_market_date",
    )


def market_calendar(closes: DataFrame, indices: MarketIndices = NIFTY) -> DataFrame:
    """Build one row per market date, with index returns, the latest market date and the market date count."""
    columns = {name: index_column(name) for name in indices.names}
    is_open = f"{columns[indices.calendar]} IS NOT NULL"
    close_exprs = (
        f"max(IF(index_name = {text(name)}, close_value, NULL)) AS {col}"
        for name, col in columns.items()
    )
    return_exprs = (
        f"{col} / lag({col}) OVER (ORDER BY close_date) - 1 AS {col}_return"
        for col in columns.values()
    )
    return (
        closes.groupBy("close_date")
        .agg(*exprs(*close_exprs))
        .selectExpr(
            "close_date AS nav_date",
            *return_exprs,
            f"max(IF({is_open}, close_date, NULL)) OVER (ORDER BY close_date {UNBOUNDED_FRAME}) AS as_of_date",
            f"count_if({is_open}) OVER (ORDER BY close_date {UNBOUNDED_FRAME}) AS market_dates",
            f"{is_open} AS is_open",
        )
        .filter("is_open")
        .drop("is_open")
    )


def align_to_market(
    nav: DataFrame, funds: DataFrame, closes: DataFrame, indices: MarketIndices = NIFTY
) -> DataFrame:
    """Return a row per scheme in `funds` and market date in its NAV history, with the `market_calendar` columns.

    `nav` is forward-filled and `daily_return` is its change since the previous market date.
    The result stays partitioned by scheme, so per-scheme metrics need no further shuffle.
    """
    listed_nav = nav.repartition("amfi_code").join(
        funds.select("amfi_code"), "amfi_code"
    )
    return (
        fill_calendar(listed_nav)
        .select("amfi_code", "nav_date", "nav")
        .join(broadcast(market_calendar(closes, indices)), "nav_date")
        .selectExpr("*", f"nav / lag(nav) OVER ({SCHEME_WINDOW}) - 1 AS daily_return")
    )


def market_alignment(
    nav: DataFrame,
    funds: DataFrame,
    closes: DataFrame,
    indices: MarketIndices = NIFTY,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report how much of the market calendar is covered by the NAV history of each scheme in `funds`.

    Only `complete` schemes, which span every market date, can be ranked against each other.
    Strict mode raises an error if an index is missing or a scheme is incomplete.
    """
    market_dates = non_null_closes(closes, indices.calendar).selectExpr(
        "close_date AS nav_date", "true AS is_open"
    )
    nav_ranges = (
        nav.join(broadcast(market_dates), "nav_date", "left")
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "min(nav_date) AS first_nav_date",
                "max(nav_date) AS last_nav_date",
                "count(is_open) AS priced",
            )
        )
    )
    alignment = (
        funds.select("amfi_code")
        .join(nav_ranges, "amfi_code", "left")
        .withColumn(
            "market",
            market_dates.selectExpr("sort_array(collect_list(nav_date))").scalar(),
        )
        .selectExpr(
            "*",
            "filter(market, d -> (d >= first_nav_date AND d <= last_nav_date) IS NOT TRUE) AS missed",
        )
        .selectExpr("*", "bigint(size(market) - size(missed)) AS covered_dates")
        .selectExpr(
            "amfi_code",
            "first_nav_date",
            "last_nav_date",
            "covered_dates",
            "covered_dates - coalesce(priced, 0) AS carried_dates",
            "bigint(size(missed)) AS missing_dates",
            "get(missed, 0) AS first_missing_date",
            "covered_dates > 0 AND size(missed) = 0 AS complete",
        )
    )
    if strict:
        require_indices(closes, indices)
        incomplete = (
            alignment.filter("NOT complete")
            .select("amfi_code", "missing_dates")
            .orderBy("amfi_code")
        )
        fail_on_rows(incomplete, "Schemes lack a price on market dates")
    return alignment


def require_indices(closes: DataFrame, indices: MarketIndices = NIFTY) -> None:
    """Raise `DataQualityError` listing any required index that has no non-null closes."""
    found = {
        row.index_name
        for row in non_null_closes(closes, *indices.names)
        .select("index_name")
        .distinct()
        .collect()
    }
    missing = [name for name in indices.names if name not in found]
    if missing:
        raise DataQualityError(f"No closes for {', '.join(missing)}")
