"""Monthly asset roll-forward for each scheme.

An investor's position is cumulative units bought minus units sold, floored at zero. Only position deltas
are aggregated per scheme and day, which avoids generating a row for every investor and day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.dates import month_start, calendar_months_between
from fundwright.functions.sql import double, exprs
from fundwright.operators.frames import union_by_name
from fundwright.operators.investors import IS_PURCHASE, IS_REDEMPTION
from fundwright.operators.joins import SALT, colocated_lookup, lookup
from fundwright.operators.timeseries import build_price_arrays, price_as_of
from fundwright.runtime import MeasuredFrame, checkpoint, checkpoint_with_stats

# An account is open if its month-end value exceeds this many rupees.
OPEN_ACCOUNT_THRESHOLD_INR = 0.5

_MOVEMENT_COLUMNS = ("purchases_inr", "redemptions_inr", "units", "accounts")
_MOVEMENT_SUMS = [f"coalesce(sum({name}), 0) AS {name}" for name in _MOVEMENT_COLUMNS]


def asset_rollforward(
    transactions_df: DataFrame, nav_df: DataFrame, funds_df: DataFrame
) -> DataFrame:
    """Compute opening and closing assets, cash flows, market gain, fees and open accounts per scheme and month.

    Each scheme is covered from its first priced transaction to its last transaction or price.
    `adjustment_inr` reconciles the balances when investors redeemed more than they held. Fees accrue daily
    at the listed expense ratio, and are null if it is missing. Amounts are rounded to paise only on output.
    """
    prices = checkpoint_with_stats(
        build_price_arrays(nav_df).selectExpr(
            "*", "array_min(prices) AS lowest", "array_max(prices) AS highest"
        )
    )
    monthly_window = "PARTITION BY amfi_code ORDER BY month_date"
    amount_exprs = {
        "opening_inr": "opening",
        "purchases_inr": None,
        "redemptions_inr": None,
        "market_gain_inr": "gain",
        "adjustment_inr": "closing + redemptions_inr - opening - purchases_inr - gain",
        "closing_inr": "closing",
        "fees_inr": "asset_days * expense_ratio_pct / 36500",
    }
    return (
        _roll_forward_monthly(_daily_movements(transactions_df, prices), prices)
        .selectExpr("*", f"lag(closing, 1, 0D) OVER ({monthly_window}) AS opening")
        .join(funds_df.select("amfi_code", "expense_ratio_pct"), "amfi_code", "left")
        .selectExpr(
            "amfi_code",
            "month_date",
            *(
                f"round({expr}, 2) AS {name}" if expr else name
                for name, expr in amount_exprs.items()
            ),
            "open_accounts",
        )
    )


def _is_open(units: str, price: str) -> str:
    return f"int({units} * {price} > {double(OPEN_ACCOUNT_THRESHOLD_INR)})"


def _daily_movements(transactions_df: DataFrame, prices: MeasuredFrame) -> DataFrame:
    """Aggregate purchases, redemptions and the deltas in held `units` and open `accounts` per scheme and `day`."""
    account_window = f"PARTITION BY investor_id, amfi_code, {SALT} ORDER BY day"
    trades_df = (
        transactions_df.filter("investor_id IS NOT NULL")
        .groupBy(*exprs("investor_id", "amfi_code", "transaction_date AS day"))
        .agg(
            *exprs(
                f"sum(IF({IS_PURCHASE}, amount_inr, 0)) AS purchases_inr",
                f"sum(IF({IS_REDEMPTION}, amount_inr, 0)) AS redemptions_inr",
            )
        )
    )
    price_exprs = (
        f"{price_as_of('day')} AS price",
        f"{price_as_of('last_day(day)')} AS month_end",
        "lowest",
        "highest",
    )
    # Only tiny (`dust`) positions can cross the open threshold on price moves alone, so they are re-evaluated monthly.
    is_dust = f"{_is_open('held', 'lowest')} < {_is_open('held', 'highest')}"
    open_accounts_delta = (
        f"{_is_open('held', 'month_end')} - {_is_open('had', 'month_end')}"
    )
    # Each account now has at most one row per day, so the windows can reuse the price join's partitioning.
    trade_deltas_df = checkpoint(
        colocated_lookup(
            trades_df,
            prices,
            ["amfi_code"],
            spread_by="investor_id",
            sized_like=transactions_df,
        )
        .selectExpr(*trades_df.columns, SALT, *price_exprs)
        .filter("price IS NOT NULL")
        .selectExpr(
            "*",
            f"greatest(sum((purchases_inr - redemptions_inr) / price) OVER ({account_window}), 0D) AS held",
        )
        .selectExpr(
            "*",
            f"lag(held, 1, 0D) OVER ({account_window}) AS had",
            f"lead(day) OVER ({account_window}) AS until",
        )
        .selectExpr("*", "held - had AS units", f"{open_accounts_delta} AS accounts")
        .groupBy(
            *exprs(
                "amfi_code", "day", f"IF({is_dust}, struct(held, until), NULL) AS dust"
            )
        )
        .agg(*exprs(*_MOVEMENT_SUMS, "count(*) AS holders"))
    )
    num_months = f"greatest({calendar_months_between('day', 'least(dust.until, last_nav_date)')}, 0)"
    is_open, was_open = (
        _is_open("dust.held", price_as_of(month_end))
        for month_end in ("last_day(day)", "date_sub(day, 1)")
    )
    dust_deltas_df = (
        lookup(
            trade_deltas_df.filter("dust IS NOT NULL"),
            prices,
            ["amfi_code"],
            spread_by="day, dust",
        )
        .selectExpr("*", f"posexplode(array_repeat(0, {num_months})) AS (later, _)")
        .selectExpr(
            "* EXCEPT (day)", f"add_months({month_start('day')}, later + 1) AS day"
        )
        .selectExpr(
            "amfi_code", "day", f"holders * ({is_open} - {was_open}) AS accounts"
        )
    )
    return (
        union_by_name([trade_deltas_df.drop("dust"), dust_deltas_df])
        .groupBy("amfi_code", "day")
        .agg(*exprs(*_MOVEMENT_SUMS))
    )


def _roll_forward_monthly(movements_df: DataFrame, prices: MeasuredFrame) -> DataFrame:
    """Forward-fill each scheme's unit balance to every day, value it at the as-of NAV and aggregate by month."""
    daily_window = "PARTITION BY amfi_code ORDER BY day"
    balances_df = movements_df.selectExpr(
        "*",
        f"sum(units) OVER ({daily_window}) AS held",
        f"sum(accounts) OVER ({daily_window}) AS open_accounts",
        f"lead(day) OVER ({daily_window}) AS until",
    )
    num_days = (
        "coalesce(datediff(until, day), greatest(datediff(last_nav_date, day), 0) + 1)"
    )
    nav_change = (
        f"coalesce({price_as_of('today')} - {price_as_of('date_sub(today, 1)')}, 0)"
    )
    return (
        lookup(balances_df, prices, ["amfi_code"], spread_by=None)
        .selectExpr("*", f"posexplode(array_repeat(0, {num_days})) AS (age, _)")
        .selectExpr("*", "date_add(day, age) AS today")
        .groupBy(*exprs("amfi_code", f"{month_start('today')} AS month_date"))
        .agg(
            *exprs(
                *(
                    f"sum(IF(age = 0, {name}, 0)) AS {name}"
                    for name in ("purchases_inr", "redemptions_inr")
                ),
                f"sum({nav_change} * IF(age = 0, held - units, held)) AS gain",
                f"sum(held * {price_as_of('today')}) AS asset_days",
                f"max_by(held * {price_as_of('today')}, today) AS closing",
                "max_by(open_accounts, today) AS open_accounts",
            )
        )
    )
