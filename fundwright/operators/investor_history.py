"""The investor dimension, modelled as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundwright.functions.parsing import finite_or_null
from fundwright.functions.sql import exprs
from fundwright.operators.timeseries import UNBOUNDED_FRAME

TRACKED_ATTRIBUTES = (
    "state",
    "city",
    "city_tier",
    "age_group",
    "gender",
    "annual_income_lakh",
    "kyc_status",
)

_INVESTOR_WINDOW = "PARTITION BY investor_id ORDER BY valid_from"


def dim_investor(transactions: DataFrame) -> DataFrame:
    """Build one row per investor version, valid from an attribute change until the day before the next.

    Attributes are forward-filled in order of transaction date, then ingestion order. Nulls therefore never
    overwrite a value, and late-arriving rows take effect on their transaction date. Rows are pre-aggregated
    per investor and day before the shuffle, so even a pooled account has at most one row per calendar day.
    """
    daily_latest = (
        f"max_by({name}, IF({name} IS NULL, NULL, ingest_seq)) AS {name}"
        for name in TRACKED_ATTRIBUTES
    )
    forward_filled = ", ".join(
        f"last({name}, true) OVER ({_INVESTOR_WINDOW}) AS {name}"
        for name in TRACKED_ATTRIBUTES
    )
    return (
        transactions.filter("investor_id IS NOT NULL")
        .withColumn("annual_income_lakh", expr(finite_or_null("annual_income_lakh")))
        .groupBy(*exprs("investor_id", "transaction_date AS valid_from"))
        .agg(*exprs(*daily_latest, "count(*) AS on_the_day"))
        .selectExpr(
            "investor_id",
            "valid_from",
            f"struct({forward_filled}) AS details",
            f"sum(on_the_day) OVER ({_INVESTOR_WINDOW}) - on_the_day AS earlier",
            f"sum(on_the_day) OVER ({_INVESTOR_WINDOW} {UNBOUNDED_FRAME}) AS in_all",
        )
        .selectExpr(
            "*", f"details <=> lag(details) OVER ({_INVESTOR_WINDOW}) AS unchanged"
        )
        .filter("NOT unchanged")
        .selectExpr(
            "investor_id",
            f"row_number() OVER ({_INVESTOR_WINDOW}) AS version_no",
            "valid_from",
            f"date_sub(lead(valid_from) OVER ({_INVESTOR_WINDOW}), 1) AS valid_to",
            "details.*",
            f"coalesce(lead(earlier) OVER ({_INVESTOR_WINDOW}), in_all) - earlier AS transaction_count",
        )
    )
