"""Mergeable yearly rollups of the large fact tables, updated incrementally without rescanning existing rows.

A rollup keeps its fact table's column names, so a report can run on either, given the right row count expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.functions.dates import month_start
from fundwright.functions.sql import exprs
from fundwright.operators.frames import union_by_name

# Counts the fact rows represented by a group of rollup rows.
FACT_ROW_COUNT_SQL = "sum(row_count)"


@dataclass(frozen=True)
class Rollup:
    """An aggregation of the `fact` table by `year` and `keys`. `measures` must be able to re-aggregate their own output."""

    fact: str
    keys: Mapping[str, str]
    measures: tuple[str, ...]

    def of(self, fact_df: DataFrame) -> DataFrame:
        """Aggregate `fact_df` into a rollup, with a `row_count` for each group."""
        column_exprs = {
            "year": "int(date_key DIV 10000)",
            **self.keys,
            "row_count": "1L",
        }
        return self.merged(
            fact_df.withColumns(
                {name: F.expr(expr) for name, expr in column_exprs.items()}
            )
        )

    def merged(self, *rollup_dfs: DataFrame) -> DataFrame:
        """Union and re-aggregate `rollup_dfs` into a single rollup."""
        return (
            union_by_name(rollup_dfs)
            .groupBy("year", *self.keys)
            .agg(*exprs(*self.measures, f"{FACT_ROW_COUNT_SQL} AS row_count"))
        )


PRICE_MONTHS = "rollup_price_months"
LAST_PRICES = "rollup_last_prices"
PAYMENT_TOTALS = "rollup_payment_totals"
ROLLUPS = {
    PRICE_MONTHS: Rollup(
        "fact_nav", {"nav_date": month_start("nav_date")}, ("sum(nav) AS nav",)
    ),
    LAST_PRICES: Rollup(
        "fact_nav",
        {"amfi_code": "amfi_code"},
        ("max_by(nav, nav_date) AS nav", "max(nav_date) AS nav_date"),
    ),
    PAYMENT_TOTALS: Rollup(
        "fact_transactions",
        {"state": "state", "transaction_type": "transaction_type"},
        ("sum(amount_inr) AS amount_inr",),
    ),
}
