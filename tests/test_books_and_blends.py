"""Tests for the SCD Type 2 investor dimension, monthly asset roll-forward, portfolio risk and index blends.

Expected values are computed by hand or by brute force. All data is synthetic.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from fundwright.models.index_blends import solve_min_variance_weights
from fundwright.models.portfolio_risk import compute_investor_tail_risk
from fundwright.operators import distributions
from fundwright.plans.catalog import all_queries
from fundwright.runtime import session_setting
from tests.compare import run_sql_definition
from tests.helpers import day, frame, rows
from tests.sample_data import transaction, price, scheme, write_parquet

QUERIES = all_queries()


def test_dim_investor_adds_version_only_when_end_of_day_attributes_change(
    spark, tmp_path
):
    transactions = [
        transaction("A", day(1)),
        transaction("A", day(9), city=None, annual_income_lakh=math.inf),
        transaction("A", day(3), city="Elsewhere"),
        transaction("A", day(3)),
        transaction("A", day(5), city="town"),
        transaction("A", day(12), city=None, kyc_status="Pending"),
        transaction(None, day(1)),
    ]
    versions_df = QUERIES["dim_investor"](
        spark, write_parquet({"investor_transactions": transactions}, tmp_path)
    )
    assert rows(
        versions_df,
        "version_no",
        "valid_from",
        "valid_to",
        "city",
        "kyc_status",
        "transaction_count",
    ) == [
        (1, day(1), day(4), "Town", "Verified", 3),
        (2, day(5), day(11), "town", "Verified", 2),
        (3, day(12), None, "town", "Pending", 1),
    ]


def test_asset_rollforward_reconciles_with_over_redemption_and_small_balance(
    spark, tmp_path
):
    nav_by_date = {"2024-01-30": "10", "2024-02-10": "4", "2024-03-01": "20"}
    tables = {
        "fund_master": [scheme(101, expense_ratio_pct=3.65)],
        "nav_history": [
            price(101, nav_date, nav) for nav_date, nav in nav_by_date.items()
        ],
        "investor_transactions": [
            transaction("too early", "2024-01-02"),
            transaction("A", "2024-01-31"),
            transaction("tiny", "2024-01-31", amount_inr="1"),
            transaction(
                "A", "2024-02-11", transaction_type="Redemption", amount_inr="600"
            ),
            transaction("A", "2024-04-02", amount_inr="1200"),
        ],
    }
    rollforward_df = QUERIES["asset_rollforward"](
        spark, write_parquet(tables, tmp_path)
    )
    assert rows(rollforward_df.drop("amfi_code")) == [
        (date(2024, 1, 1), 0, 1001, 0, 0, 0, 1001, 0.1, 2),
        (date(2024, 2, 1), 1001, 0, 600, -600.6, 200, 0.4, 0.94, 0),
        (date(2024, 3, 1), 0.4, 0, 0, 1.6, 0, 2, 0.01, 1),
        (date(2024, 4, 1), 2, 1200, 0, 0, -1000, 202, 0.02, 2),
    ]


def test_offsetting_positions_have_zero_tail_risk_across_arrow_batches(spark):
    returns = [None, *(n / 128 for n in range(-15, 16))]
    history = [
        (code, day(n), r and sign * r, 32)
        for code, sign in ((1, 1), (2, -1))
        for n, r in enumerate(returns)
    ]
    ddl = "amfi_code BIGINT, nav_date DATE, daily_return DOUBLE, market_dates BIGINT"
    aligned_df = frame(spark, ddl, [*history, (3, day(31), None, 32)])
    positions = [
        ("hedged", 1, 128),
        ("hedged", 2, 128),
        ("plain", 1, 128),
        ("plain", 3, 5),
        ("young", 3, 7),
        ("out", 1, 0),
    ]
    positions_df = frame(
        spark,
        "investor_id STRING, amfi_code BIGINT, market_value_inr DOUBLE",
        positions,
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1"):
        assert rows(compute_investor_tail_risk(positions_df, aligned_df)) == [
            ("hedged", 2, 256, 0, 0, 0, -27),
            ("plain", 1, 128, 5, -13.5, -14.5, -13.5),
            ("young", 0, 0, 7, None, None, None),
        ]


def brute_force_min_tracking_error(active_returns: np.ndarray) -> float:
    """Regress on every column subset and return the lowest tracking error among fits with non-negative weights."""
    centred = active_returns - active_returns.mean(axis=0)
    tracking_errors = []
    for size in range(1, active_returns.shape[1] + 1):
        for first, *others in combinations(range(active_returns.shape[1]), size):
            differences = centred[:, [first]] - centred[:, others]
            weights = np.linalg.lstsq(differences, centred[:, first], rcond=None)[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                tracking_errors.append(
                    (centred[:, first] - differences @ weights).std(ddof=1)
                )
    return min(tracking_errors)


def test_solver_matches_brute_force_including_duplicate_indices():
    rng = np.random.default_rng(0)
    for case in range(400):
        num_indices = case % 6 + 1
        index_returns = rng.normal(0, 0.01, (60, 1)) + rng.normal(
            0, 10.0 ** -rng.integers(2, 6), (60, num_indices)
        )
        index_returns[:, -1] = index_returns[:, rng.integers(num_indices)]
        fund_returns = (
            index_returns
            @ rng.dirichlet(np.ones(num_indices))
            * rng.choice([1, 1, 0.5, 0])
        )
        active_returns = (
            fund_returns[:, None]
            + rng.normal(0, case % 5 / 1000, (60, 1))
            - index_returns
        )
        weights = solve_min_variance_weights(np.atleast_2d(np.cov(active_returns.T)))
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert (active_returns @ weights).std(ddof=1) <= brute_force_min_tracking_error(
            active_returns
        ) + 1e-9


def test_benchmark_mapping_minimizes_tracking_error_per_scheme(
    spark, data_dir, awkward_dir, empty_dir
):
    assert QUERIES["benchmark_mapping"](spark, empty_dir).isEmpty()
    for folder in (awkward_dir, str(data_dir / "sf0.001")):
        closes = (
            run_sql_definition("index_closes", folder)
            .to_pandas()
            .query("is_market_date")
        )
        index_returns = closes.pivot(
            index="close_date", columns="index_name", values="index_return"
        )
        index_returns = index_returns.loc[
            :, index_returns.count() * 2 > len(index_returns)
        ].dropna()
        daily_returns = (
            run_sql_definition("aligned_returns", folder)
            .to_pandas()
            .dropna(subset="daily_return")
        )
        daily_returns = daily_returns.join(index_returns, "nav_date", "inner")
        expected = {
            code: group
            for code, group in daily_returns.groupby("amfi_code")
            if len(group) >= 30
        }
        actual = dict(
            list(
                QUERIES["benchmark_mapping"](spark, folder)
                .toPandas()
                .groupby("amfi_code")
            )
        )
        assert actual.keys() == expected.keys() and actual
        for code, blend in actual.items():
            active_returns = (
                expected[code][["daily_return"]].to_numpy()
                - expected[code][blend.index_name].to_numpy()
            )
            min_tracking_error = pytest.approx(
                brute_force_min_tracking_error(active_returns) * math.sqrt(252),
                abs=1e-9,
            )
            assert sorted(blend.index_name) == list(index_returns) and set(
                blend.observations
            ) == {len(active_returns)}
            assert (active_returns @ blend.weight).std(ddof=1) * math.sqrt(
                252
            ) == min_tracking_error
            assert list(blend.blend_tracking_error) == [min_tracking_error] * len(blend)


def test_summary_across_funds_matches_hand_computed_statistics(spark):
    series = {1: [0.0, 0.02], 2: [0.01, 0.03], 3: [0.0, 0.06, 0.12]}
    values = [
        (code, day(n), value)
        for code, returns in series.items()
        for n, value in enumerate(returns)
    ]
    aligned_df = frame(
        spark, "amfi_code BIGINT, nav_date DATE, daily_return DOUBLE", values
    )
    summary_df = distributions.summary_across_funds(
        distributions.summary_by_fund(aligned_df)
    )
    (mean_stats,) = (row[1:] for row in summary_df.collect() if "mean" in row[0])
    assert mean_stats == pytest.approx(
        (3, 0.03, math.sqrt(7) / 100, 0.01, 0.015, 0.02, 0.04, 0.06), abs=5e-6
    )
