"""Price transactions at the as-of NAV to compute positions, money-weighted returns and unit flows.

`prices` is always a `MeasuredFrame` of `build_price_arrays` output. Its size determines whether to
use a broadcast join or a salted join that spreads a skewed scheme across several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fundwright.functions.dates import DAYS_PER_YEAR
from fundwright.functions.sql import double, exprs
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.operators.investors import IS_PURCHASE, IS_REDEMPTION, instalments
from fundwright.operators.joins import lookup
from fundwright.operators.timeseries import price_as_of
from fundwright.runtime import MeasuredFrame

MIN_HOLDING_DAYS = 30
GROWTH_FACTOR_RANGE = (0.01, 100.0)

_MAX_NEWTON_STEPS = 30
_NEWTON_TOLERANCE = 1e-7


def investor_positions(transactions_df: DataFrame, prices: MeasuredFrame) -> DataFrame:
    """Aggregate amounts and units per investor and scheme, valued at the scheme's latest NAV.

    Transactions dated before the scheme's first price count towards amounts but not units. An
    oversold position has a market value of 0.
    """
    trades_df = transactions_df.filter(
        "investor_id IS NOT NULL AND amfi_code IS NOT NULL"
    ).selectExpr(
        "investor_id",
        "amfi_code",
        "transaction_date",
        f"IF({IS_PURCHASE}, amount_inr, 0) AS paid_in",
        f"IF({IS_REDEMPTION}, amount_inr, 0) AS paid_out",
        "ingest_seq",
    )
    return (
        lookup(trades_df, prices, ["amfi_code"], spread_by="ingest_seq", how="left")
        .selectExpr("*", f"{price_as_of('transaction_date')} AS price")
        .groupBy("investor_id", "amfi_code")
        .agg(
            *exprs(
                "sum(paid_in) AS invested_inr",
                "sum(paid_out) AS redeemed_inr",
                "coalesce(sum(paid_in / price), 0) AS units_bought",
                "coalesce(sum(paid_out / price), 0) AS units_sold",
                "count_if(price IS NULL) AS unpriced_rows",
                "max(last_nav) AS last_nav",
            )
        )
        .selectExpr(
            "* EXCEPT (last_nav)",
            "round(greatest(units_bought - units_sold, 0) * last_nav * 100) / 100 AS market_value_inr",
        )
    )


def sip_xirr(transactions_df: DataFrame, prices: MeasuredFrame) -> DataFrame:
    """Compute the money-weighted annual growth (1 + XIRR) of SIP instalments per investor and scheme.

    `annual_growth_factor` is the factor g for which the instalments, compounded at g per year up to
    the scheme's last NAV date, sum to the value of their units. It is null for holding periods under
    30 days and for values outside 0.01 to 100, where an annualised figure is not meaningful.
    """
    instalments_df = instalments(transactions_df).filter("amount_inr > 0")
    instalments_df = instalments_df.select(
        "investor_id", "amfi_code", "transaction_date", "amount_inr", "ingest_seq"
    )
    sip_plans_df = (
        lookup(instalments_df, prices, ["amfi_code"], spread_by="ingest_seq")
        .filter("transaction_date BETWEEN first_nav_date AND last_nav_date")
        # Aggregate to one cash flow per day to bound the array size, even for a pooled account.
        .groupBy("investor_id", "amfi_code", "last_nav_date", "transaction_date")
        .agg(
            *exprs(
                "sum(amount_inr) AS amount",
                "count(*) AS paid",
                f"max(last_nav / {price_as_of('transaction_date')}) AS gain",
            )
        )
        .selectExpr("*", "datediff(last_nav_date, transaction_date) AS days")
        # Partial aggregation would build arrays of one or two flows, which cost more to shuffle than the rows.
        .repartition("amfi_code", "investor_id")
        .groupBy("amfi_code", "investor_id")
        .agg(
            *exprs(
                "sum(paid) AS instalments",
                "sum(amount) AS invested_inr",
                "max(last_nav_date) AS valuation_date",
                "sum(amount * gain) AS value_inr",
                "max(days) AS days_held",
                f"sum(double(amount) * days) / sum(amount) / {double(DAYS_PER_YEAR)} AS mean_years",
                f"collect_list(struct(days / {double(DAYS_PER_YEAR)} AS years, double(amount) AS amount)) AS flows",
            )
        )
    )
    min_growth, max_growth = map(double, GROWTH_FACTOR_RANGE)
    growth_df = with_columns_evaluated_once(
        sip_plans_df,
        {
            "growth": f"IF(days_held >= {MIN_HOLDING_DAYS}, exp({_log_growth_sql()}), NULL)"
        },
    )
    return growth_df.selectExpr(
        "investor_id",
        "* EXCEPT (investor_id, days_held, mean_years, flows, growth)",
        f"IF(growth BETWEEN {min_growth} AND {max_growth}, growth, NULL) AS annual_growth_factor",
    )


def _log_growth_sql() -> str:
    """Build SQL that solves ln(sum(amount * exp(years * x))) = ln(value_inr) for x = ln g by Newton's method.

    The left-hand side is increasing, convex and nearly linear in x, so the method converges from any
    initial guess, usually in three iterations, with an error of about the square of the last step.
    x is clamped to slightly beyond the reported range to prevent overflow.
    """
    lower_bound, upper_bound = (
        double(math.log(bound) + margin)
        for bound, margin in zip(GROWTH_FACTOR_RANGE, (-1, 1))
    )

    def clamp(x: str) -> str:
        return f"greatest({lower_bound}, least({upper_bound}, {x}))"

    future_value = "flow.amount * exp(flow.years * guess.x)"
    next_guess = f"""aggregate(
        flows,
        struct(0D AS total, 0D AS slope),
        (sums, flow) -> struct(sums.total + {future_value} AS total, sums.slope + flow.years * {future_value} AS slope),
        sums -> {clamp("guess.x - ln(try_divide(sums.total, value_inr)) * try_divide(sums.total, sums.slope)")})"""
    has_converged = f"abs(guess.x - guess.previous) < {double(_NEWTON_TOLERANCE)}"
    error_message = "concat('The growth of ', investor_id, ' in scheme ', amfi_code, ' did not converge')"
    return f"""aggregate(
        sequence(1, {_MAX_NEWTON_STEPS}),
        struct({clamp("try_divide(ln(value_inr / invested_inr), mean_years)")} AS x, double(NULL) AS previous),
        (guess, step) -> IF({has_converged}, guess, struct({next_guess} AS x, guess.x AS previous)),
        guess -> IF({has_converged}, guess.x, raise_error({error_message})))"""


def scheme_flows(transactions_df: DataFrame, prices: MeasuredFrame) -> DataFrame:
    """Aggregate purchases and redemptions per scheme and day. `nav` is null for days outside the price history."""
    daily_flows_df = (
        transactions_df.filter("amfi_code IS NOT NULL")
        .groupBy("amfi_code", "transaction_date")
        .agg(
            *exprs(
                "count(*) AS transaction_count",
                f"sum(IF({IS_PURCHASE}, amount_inr, 0)) AS purchases_inr",
                f"sum(IF({IS_REDEMPTION}, amount_inr, 0)) AS redemptions_inr",
            )
        )
    )
    priced_df = lookup(
        daily_flows_df, prices, ["amfi_code"], spread_by=None, how="left"
    ).selectExpr(
        *daily_flows_df.columns,
        f"IF(transaction_date <= last_nav_date, {price_as_of('transaction_date')}, NULL) AS nav",
    )
    return _with_net_flows(priced_df)


def merge_scheme_flows(flows: DataFrame) -> DataFrame:
    """Re-aggregate `scheme_flows` output to one row per scheme and day."""
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("transaction_count", "purchases_inr", "redemptions_inr")
    )
    return _with_net_flows(
        flows.groupBy("amfi_code", "transaction_date").agg(
            *exprs(*sum_exprs, "max(nav) AS nav")
        )
    )


def _with_net_flows(daily_flows_df: DataFrame) -> DataFrame:
    net_inflow = "(purchases_inr - redemptions_inr)"
    return daily_flows_df.selectExpr(
        "* EXCEPT (nav)",
        f"{net_inflow} AS net_inflow_inr",
        "nav",
        f"{net_inflow} / nav AS net_units",
    )
