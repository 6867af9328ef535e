from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from fundwright.operators import investors, positions
from fundwright.operators.investors import Segment
from fundwright.operators.timeseries import build_price_arrays
from fundwright.plans.investors import queries
from fundwright.runtime import checkpoint_with_stats
from fundwright.tables import read_tables
from tests.compare import run_sql_definition
from tests.helpers import day, frame, nav_frame, rows, transactions_frame


def sips(investor, days, amount=100):
    return [(investor, day(n), 1, "SIP", amount) for n in days]


def test_first_transaction_of_any_type_sets_cohort(spark):
    history = [
        ("early", date(2023, 5, 1), 1, "Redemption", 5),
        ("early", day(1), 1, "SIP", 100),
        ("early", day(2), 2, "SIP", 300),
        ("early", day(3), None, "SIP", 200),
        ("seller", date(2022, 1, 1), None, "Redemption", 5),
    ]
    funds = frame(spark, "amfi_code BIGINT, scheme_name STRING", [(2, "Named")])
    assert rows(
        investors.investor_cohorts(transactions_frame(spark, history), funds)
    ) == [
        (2022, 1, None, None, None, None, None, None),
        (2023, 1, 200.0, 600, 3, "Named", 2, 1),
    ]


def test_continuity_counts_rows_and_flags_mean_gap_above_35_days(spark):
    history = [
        *sips("35 apart", range(0, 210, 35)),
        *sips("36 apart", range(0, 216, 36)),
        *sips("five", range(0, 500, 100)),
        *sips("one day", [1] * 6),
        *sips(None, range(6)),
    ]
    continuity = investors.sip_continuity(transactions_frame(spark, history))
    assert rows(
        continuity, "investor_id", "avg_gap_days", "max_gap_days", "continuity_status"
    ) == [
        ("35 apart", 35.0, 35, "Continuing"),
        ("36 apart", 36.0, 36, "At-risk"),
        ("one day", 0.0, 0, "Continuing"),
    ]


def test_streak_ends_only_when_gap_exceeds_35_days(spark):
    streaks = investors.sip_streaks(
        transactions_frame(spark, sips("A", [1, 1, 36, 72, 107]))
    )
    assert rows(streaks) == [
        ("A", day(1), day(36), 3, 300),
        ("A", day(72), day(107), 2, 200),
    ]


def test_segment_filters_accept_lists(spark, awkward_dir):
    transactions = read_tables(spark, awkward_dir).transactions
    segment = Segment(
        states=["State 1", "State 2"],
        age_groups=["25-34", "60+"],
        city_tiers=["Tier 1"],
    )
    pdf = run_sql_definition("transactions_clean", awkward_dir).to_pandas()
    segment_pdf = pdf.query(
        "state in @segment.states and age_group in @segment.age_groups and city_tier == 'Tier 1'"
    )
    sip_pdf = segment_pdf[segment_pdf.transaction_type == "SIP"]
    totals = (
        len(segment_pdf),
        sip_pdf.amount_inr.sum() / 1e7,
        sip_pdf.amount_inr.mean(),
    )

    assert rows(investors.segment_totals(transactions, segment)) == [
        pytest.approx(totals)
    ]
    assert rows(investors.segment_kpis(transactions, segment))[-1][4:] == pytest.approx(
        totals
    )
    by_state = rows(
        investors.top_sip_states(transactions, segment), "state", "sip_amount_inr"
    )
    assert dict(by_state) == sip_pdf.groupby("state").amount_inr.sum().to_dict()
    by_age = rows(investors.sip_by_age(transactions, segment), "age_group", "sip_count")
    assert dict(by_age) == sip_pdf.groupby("age_group").size().to_dict()
    assert rows(investors.segment_totals(transactions, Segment(states=[]))) == [
        (0, 0.0, 0.0)
    ]


def test_positions_use_as_of_price_without_staleness_limit(spark, any_size):
    prices = checkpoint_with_stats(
        build_price_arrays(nav_frame(spark, [(1, day(10), 10.0), (1, day(20), 20.0)]))
    )
    history = [
        *sips("A", [9, 10, 19, 400]),
        ("A", day(20), 1, "Redemption", 100),
        ("B", day(15), 1, "Redemption", 50),
        ("B", day(15), 2, "Lumpsum", 50),
    ]
    assert rows(
        positions.investor_positions(transactions_frame(spark, history), prices)
    ) == [
        ("A", 1, 400, 100, 25.0, 5.0, 1, 400.0),
        ("B", 1, 0, 50, 0.0, 5.0, 0, 0.0),
        ("B", 2, 50, 0, 0.0, 0.0, 1, None),
    ]


def expected_growth_by_bisection(cash_flows, market_value):
    def future_value(factor):
        return sum(amount * factor ** (days / 365.2425) for days, amount in cash_flows)

    low, high = 0.01, 100.0
    if max(days for days, _ in cash_flows) < 30 or not future_value(
        low
    ) <= market_value <= future_value(high):
        return None
    for _ in range(70):
        mid = (low + high) / 2
        low, high = (mid, high) if future_value(mid) < market_value else (low, mid)
    return pytest.approx(low, rel=1e-9)


@pytest.mark.parametrize("sources", ["awkward", "realistic"])
def test_xirr_matches_bisection(spark, awkward_dir, data_dir, sources):
    source_dir = awkward_dir if sources == "awkward" else str(data_dir / "sf0.001")
    plans = defaultdict(list)
    for row in run_sql_definition("priced_transactions", source_dir).to_pylist():
        is_paid_sip = row["transaction_type"] == "SIP" and row["amount_inr"] > 0
        if (
            is_paid_sip
            and row["price"]
            and row["transaction_date"] <= row["last_nav_date"]
        ):
            plans[row["investor_id"], row["amfi_code"]].append(row)
    actual = rows(queries.sip_xirr(spark, source_dir))
    assert [row[:2] for row in actual] == sorted(plans)
    for investor, code, count, invested, valued_on, value, growth in actual:
        plan = plans[investor, code]
        flows = [
            ((valued_on - row["transaction_date"]).days, row["amount_inr"])
            for row in plan
        ]
        assert (count, invested, valued_on) == (
            len(plan),
            sum(amount for _, amount in flows),
            plan[0]["last_nav_date"],
        )
        assert value == pytest.approx(
            sum(row["amount_inr"] / row["price"] * row["last_nav"] for row in plan)
        )
        assert growth == expected_growth_by_bisection(flows, value)


def test_xirr_is_null_for_short_holding_periods_and_out_of_range_rates(spark):
    final_navs = {1: 1e-4, 2: 0.02, 3: 1.0, 4: 90.0, 5: 1e9}
    prices = [
        row
        for code, nav in final_navs.items()
        for row in ((code, day(-9000), 1.0), (code, day(365), nav))
    ]
    plans = {
        "year": [(365, 10)],
        "young": [(29, 10)],
        "month": [(30, 10)],
        "lopsided": [(9000, 1), (1, 9), (0, 500)],
    }
    flows = [
        (name, day(365 - days), amount)
        for name in plans
        for days, amount in plans[name]
    ]
    history = [
        (name, txn_date, code, "SIP", amount)
        for name, txn_date, amount in flows
        for code in final_navs
    ]
    result = positions.sip_xirr(
        transactions_frame(spark, history),
        checkpoint_with_stats(build_price_arrays(nav_frame(spark, prices))),
    )
    actual = rows(
        result, "investor_id", "amfi_code", "value_inr", "annual_growth_factor"
    )
    assert [code for name, code, _, growth in actual if name == "year" and growth] == [
        2,
        3,
        4,
    ]
    for name, _, value, growth in actual:
        assert growth == expected_growth_by_bisection(plans[name], value)


@pytest.mark.parametrize("sources", ["awkward", "realistic"])
def test_approx_distinct_investor_counts_are_within_tolerance(
    spark, awkward_dir, data_dir, sources
):
    source_dir = awkward_dir if sources == "awkward" else str(data_dir / "sf0.01")
    houses = {
        row["amfi_code"]: row["fund_house"]
        for row in run_sql_definition("dim_fund", source_dir).to_pylist()
    }
    groups = defaultdict(list)
    for row in run_sql_definition("transactions_clean", source_dir).to_pylist():
        house = houses.get(row["amfi_code"])
        month = f"{row['transaction_date']:%Y-%m}"
        if house is not None and row["investor_id"] is not None:
            rollup_keys = [
                ("house", house, "All"),
                ("month", "All", month),
                ("all", "All", "All"),
            ]
            for key in [("house_month", house, month), *rollup_keys]:
                groups[key].append(row["investor_id"])
    actual = rows(queries.active_investors_approx(spark, source_dir))
    assert [row[:4] for row in actual] == [
        (*key, len(groups[key])) for key in sorted(groups)
    ]
    for *key, _, estimate in actual:
        assert estimate == pytest.approx(len(set(groups[tuple(key)])), rel=0.05, abs=2)
