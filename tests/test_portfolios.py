from __future__ import annotations

import random
from itertools import combinations

import pytest

from fundwright.operators import overlap, portfolios
from tests.helpers import day, frame, rows


def holdings_frame(spark, values):
    ddl = "amfi_code BIGINT, stock_symbol STRING, sector STRING, weight_pct DOUBLE, portfolio_date DATE"
    return frame(spark, ddl, [(*row, day(1))[:5] for row in values])


def funds_frame(spark, houses):
    ddl = "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING"
    return frame(
        spark,
        ddl,
        [(code, house, "Scheme", "Equity") for code, house in houses.items()],
    )


def test_hhi_sums_squared_sector_weights_of_latest_snapshot(spark):
    holding_rows = [
        (1, "A", "IT", 30),
        (1, "B", "IT", 20),
        (1, "C", "Banking", 50),
        (1, "D", "Energy", 99, day(0)),
        (2, "A", "IT", 99, day(0)),
        (2, "A", "IT", None),
    ]
    holdings = holdings_frame(spark, holding_rows)
    funds = funds_frame(spark, {1: "H", 2: "H"})
    columns = (
        "amfi_code",
        "hhi",
        "sector_count",
        "holdings_count",
        "disclosed_weight_pct",
        "coverage_status",
    )
    assert rows(portfolios.sector_hhi(holdings, funds), *columns) == [
        (1, 5000.0, 2, 3, 100.0, "Holdings available"),
        (2, None, 0, 0, None, "No holdings rows"),
    ]
    assert rows(portfolios.sector_hhi(holdings, funds, by="stock_symbol"), "hhi") == [
        (None,),
        (3800.0,),
    ]


@pytest.fixture(scope="module")
def random_house():
    """Generate synthetic portfolios that all share one stock, including many duplicates and some very small ones."""
    rng = random.Random(5)
    weights = {
        code: {"all": 5.0}
        | {
            f"S{n}": 5.0 * rng.randint(1, 7)
            for n in rng.sample(range(11), rng.randint(1, 5))
        }
        for code in range(60)
    }
    weights |= {code: weights[code % 6] for code in range(60, 90)}
    houses = {code: "Large" if code % 5 else "Small" for code in weights}
    overlaps = {
        (a, b): sum(
            min(weight, weights[b].get(stock, 0))
            for stock, weight in weights[a].items()
        )
        for a, b in combinations(weights, 2)
        if houses[a] == houses[b]
    }
    holding_rows = [
        (code, stock, "Any", weight)
        for code in weights
        for stock, weight in weights[code].items()
    ]
    return holding_rows, houses, overlaps


def test_overlap_is_unchanged_when_skewed_stocks_are_split_into_blocks(
    spark, monkeypatch, random_house
):
    monkeypatch.setattr(overlap, "_HOLDERS_PER_BLOCK", 7)
    holding_rows, houses, overlaps = random_house
    result = overlap.portfolio_overlap(
        holdings_frame(spark, holding_rows), funds_frame(spark, houses)
    )
    assert rows(result, "code_a", "code_b", "overlap_pct") == [
        (*pair, overlaps[pair]) for pair in sorted(overlaps)
    ]


@pytest.mark.parametrize("threshold", [50, 70])
def test_overlap_groups_match_brute_force_connected_components(
    spark, random_house, threshold
):
    holding_rows, houses, overlaps = random_house
    edges = [pair for pair, overlap_pct in overlaps.items() if overlap_pct >= threshold]
    components = {code: {code} for code in houses}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = [
        (
            code,
            house,
            min(components[code]),
            len(components[code]),
            sum(code in edge for edge in edges),
        )
        for code, house in houses.items()
    ]
    result = overlap.overlap_groups(
        holdings_frame(spark, holding_rows), funds_frame(spark, houses), threshold
    )
    assert rows(result) == expected
