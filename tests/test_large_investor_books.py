"""Shuffle tests for investor analytics when lookup tables cannot be broadcast. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from fundwright.models.portfolio_risk import compute_investor_tail_risk
from fundwright.operators.portfolios import investor_concentration
from fundwright.operators.rollforward import asset_rollforward
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    day,
    frame,
    nav_frame,
    rows,
    transactions_frame,
)
from tests.workload import get_executed_plan, session_with, shuffled

POSITIONS_SCHEMA = "investor_id STRING, amfi_code BIGINT, market_value_inr DOUBLE"


@pytest.fixture
def large(spark):
    return session_with(spark, LARGE_DATA_SETTINGS)


def test_return_history_is_not_shuffled_per_position(large):
    returns = np.random.default_rng(0).normal(0, 0.01, (3, 1000))
    investors = range(2000)
    history = [
        (code, day(n), r, 1001)
        for code in range(3)
        for n, r in enumerate([None, *returns[code]])
    ]
    aligned = frame(
        large,
        "amfi_code BIGINT, nav_date DATE, daily_return DOUBLE, market_dates BIGINT",
        history,
    )
    positions = [
        (f"{n:04}", code % 3, value)
        for n in investors
        for code, value in ((n, n + 1), (n + 1, 500))
    ]
    with shuffled(large) as shuffle_metrics:
        actual = rows(
            compute_investor_tail_risk(
                frame(large, POSITIONS_SCHEMA, positions), aligned
            ),
            "investor_id",
            "var_95_inr",
        )
    expected = [
        np.quantile((n + 1) * returns[n % 3] + 500 * returns[(n + 1) % 3], 0.05)
        for n in investors
    ]
    assert [risk for _, risk in actual] == pytest.approx(expected)
    assert shuffle_metrics["bytes"] < 1_000_000


def test_sector_exposures_are_aggregated_only_after_partitioning_by_investor(large):
    ddl = "amfi_code BIGINT, portfolio_date DATE, sector STRING, weight_pct DOUBLE"
    holdings = frame(
        large,
        ddl,
        [(1, day(1), "Banks", 50), (1, day(1), "Steel", 50), (2, day(1), "Banks", 100)],
    )
    result = investor_concentration(
        frame(large, POSITIONS_SCHEMA, [("A", 1, 100), ("A", 2, 100)]), holdings
    )
    assert (
        get_executed_plan(result).partition("Exchange")[0].count("HashAggregate") == 4
    )
    assert rows(result) == [("A", 2, 2, 200, 75, 6250)]


def test_rollforward_computes_account_prices_and_balances_in_one_shuffle(large):
    trades = [
        (str(n), day(day_number), 1, "SIP", 100)
        for n in range(2000)
        for day_number in (1, 2)
    ]
    nav = nav_frame(large, [(1, day(1), 10), (1, day(2), 20)])
    funds = frame(large, "amfi_code BIGINT, expense_ratio_pct DOUBLE", [(1, 1)])
    with shuffled(large) as shuffle_metrics:
        result = asset_rollforward(transactions_frame(large, trades), nav, funds)
        assert rows(result, "market_gain_inr", "closing_inr", "open_accounts") == [
            (200_000, 600_000, 2000)
        ]
    assert shuffle_metrics["rows"] < 2.5 * len(trades)
