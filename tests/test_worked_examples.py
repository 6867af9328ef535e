"""Test the predefined queries against hand-calculated results. All schemes, investors and figures are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from fundwright.operators.scorecard import weight_sensitivity
from tests.helpers import day, frame, rows
from tests.sample_data import (
    holding,
    payload,
    transaction,
    price,
    quote,
    api_response,
    scheme,
    vendor_row,
    write_parquet,
)


def records(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def paid(*values: tuple) -> list[dict]:
    return [
        transaction(
            investor, txn_date, code, transaction_type=txn_type, amount_inr=amount
        )
        for investor, txn_date, code, txn_type, amount in values
    ]


# Sample rows for each dataset, covering ties, nulls, restatements and schemes missing from the fund master.
LEDGER_TABLES = {
    "fund_master": records(
        "amfi_code scheme_name category expense_ratio_pct",
        (1, "B", "Equity", 0.5),
        (2, None, "Equity", 0.5),
        (3, "A", "equity", 0.5),
        (4, "D", None, 1.0),
        (5, "E", "Equity", None),
        (6, "F", None, 0.25),
        (4, "Revised", "Debt", 0.1),
    ),
    "scheme_performance": [
        vendor_row(row["amfi_code"], **row)
        for row in records(
            "amfi_code aum_crore return_1yr_pct return_3yr_pct return_5yr_pct benchmark_3yr_pct expense_ratio_pct",
            (1, "300", "1", "10", "5", "8.5", "0.1"),
            (2, "500", "2", "9", "5", "9.0", "2.5"),
            (3, "300", "4", "7", "6", "10", "1"),
            (4, "100", "1", "10", "2", "9", "1"),
            (5, "100", "4", "12", "6", "12.5", "1"),
            (6, "200", "2", "-1", "3", "-1.25", "1"),
            (9, "900", "1", "50", "1", "0", "2.6"),
            (1, "999", "9", "9", "9", "9", "9"),
        )
    ],
    "nav_history": [
        price(1, "2024-02-02", "13"),
        price(1, "2024-02-03", "14"),
        price(1, "02-03-2024", "0"),
        price(1, "2024-02-02", "N.A."),
        price(1, "2024-01-30", "10"),
        price(9, "2024-01-31", "21"),
        price(None, "2024-01-31", "N.A."),
    ],
    "investor_transactions": [
        transaction("A", "2024-01-31", amount_inr="100"),
        transaction("A", "2024-01-31", amount_inr="100"),
        transaction("A", "2024-03-01", amount_inr="301", transaction_type="redeem"),
        transaction(
            "B",
            "2024-03-31",
            amount_inr="399.9",
            transaction_type="One-Time",
            state="north",
        ),
        transaction(None, "2024-03-15", amount_inr="100", state=None),
        transaction("C", "2023-02-29", amount_inr="0"),
        transaction("C", "2024-05-01", transaction_type="switch"),
    ],
    "benchmark_indices": records(
        "index_name close_date close_value",
        ("NIFTY50", "2024-01-29", 100),
        ("NIFTY50", "2024-01-30", 110),
        ("NIFTY50", "2024-02-01", 121),
        ("NIFTY50", "2024-02-02", 130),
        ("NIFTY50", "2024-02-02", 0),
        ("NIFTY100", "2024-01-30", 200),
        ("NIFTY100", "2024-01-31", 210),
        ("NIFTY100", "2024-02-02", 220),
    ),
    "monthly_sip_inflows": records(
        "report_month sip_inflow_crore",
        ("2024-02", None),
        ("2024-1", 50),
        ("2024-01", 90),
        ("2023-12", 90),
        ("2024-13", 999),
    ),
    "industry_folio_count": records(
        "report_month total_folios_crore",
        ("2024-03", 26),
        ("2023-10", 14.9),
        ("2023-12", 20),
        ("2023-11", 15.2),
    ),
    "aum_by_fund_house": records(
        "fund_house report_date aum_lakh_crore aum_crore num_schemes",
        ("X", "2024-03-31", 2, 100, 6),
        ("X", "2023-03-31", 1, 100, 5),
        ("X", "2023-09-30", 9, 900, 9),
        ("X", "30-09-2023", 1.5, 150, None),
        ("Y", "2023-03-31", math.nan, 0, 1),
        ("Y", "2024-03-31", 2, 50, 7),
        ("Z", "2023-09-30", 3, None, 2),
        (None, "2024-06-30", 1, 1, 1),
    ),
    "category_inflows": records(
        "category report_month net_inflow_crore",
        ("B", "2025-03", 10),
        ("B", "2025-04", 100),
        ("A", "2024-03", 100),
        ("A", "2024-04", 5),
        ("A", "2024-04", 5),
        ("C", "2024-05", None),
        ("D", "2024-6", -1),
        (None, "2024-06", 50),
    ),
}

# Three trading days. Scheme 1 gains 20%, then loses 25%; scheme 2 starts on day 2 and has a constant NAV.
MARKET_TABLES = {
    "fund_master": [scheme(1), scheme(2)],
    "nav_history": [
        *(price(1, day(n), nav) for n, nav in enumerate(["10", "12", "9"], 1)),
        *(price(2, day(n), "10") for n in (2, 3)),
    ],
    "benchmark_indices": [
        {"index_name": name, "close_date": str(day(n)), "close_value": close}
        for name, closes in {
            "NIFTY50": [100, 110, 99],
            "NIFTY100": [50, 50, 50],
        }.items()
        for n, close in enumerate(closes, 1)
    ],
    "portfolio_holdings": [
        holding(1, "T", "60", sector="Tech"),
        holding(1, "B", "40", sector="Bank"),
        holding(2, "T", "50", sector="Tech"),
    ],
    "investor_transactions": paid(
        ("A", day(1), 1, "SIP", "1000"),
        ("A", day(2), 2, "Lumpsum", "200"),
        ("B", day(2), 2, "Redemption", "500"),
        ("B", day(4), 2, "Redemption", "100"),
    ),
}

SOURCES = {
    "ledger": LEDGER_TABLES,
    "market": MARKET_TABLES,
    "leap_day": {
        "nav_history": [price(None, "02-28-2024", None)],
        "category_inflows": [{"report_month": "2024-3"}],
        "fund_master": [
            scheme(1, launch_date="2024-03-02"),
            scheme(2, launch_date="2023-02-29"),
        ],
    },
    "months": {
        "monthly_sip_inflows": records(
            "report_month sip_inflow_crore",
            ("2022-01", 300),
            ("2022-02", 0),
            ("2022-03", None),
            *((f"2022-{month}", 400) for month in (4, 5, 7, 8, 9, 10, 11, 12)),
            *((f"2023-{month}", 400) for month in (1, 2, 3, 4)),
        )
    },
    "half_paisa": {
        "investor_transactions": [
            transaction("A", day(1), amount_inr=amount) for amount in "11111112"
        ]
    },
    "sizes": {
        "investor_transactions": [
            transaction("A", day(1), amount_inr=f"{lakhs}e5", age_group=age_group)
            for age_group, amounts in {
                "25-34": [1, 2, 3, 4, 100],
                "60+": [1, 2],
                None: [7],
            }.items()
            for lakhs in amounts
        ]
    },
    "intakes": {
        "investor_transactions": [
            transaction(investor, f"2024-0{month}-10")
            for investor, month in ("A1", "A1", "A3", "B1", "C2")
        ]
    },
    "gaps": {
        "investor_transactions": [
            transaction(investor, day(gap_days * n))
            for investor, gap_days, count in (
                ("A", 35, 6),
                ("B", 36, 6),
                ("C", 90, 5),
                ("D", 0, 6),
                ("E", 30, 9),
            )
            for n in range(count)
        ]
    },
    "feed": {
        "nav_feed": [
            api_response(1, 7, "[1]"),
            api_response(2, 7, payload(7, {})),
            api_response(3, 7, payload(8, [])),
            api_response(4, 7, payload(8, [quote("01-01-2024", None)])),
            api_response(5, 8, payload(7, [quote("01-01-2024", "1")])),
            api_response(
                6,
                7,
                payload(
                    "7",
                    [
                        quote(f"0{n}-01-2024", nav)
                        for n, nav in ((2, "5"), (2, "6"), (3, "0"))
                    ],
                ),
            ),
            *[api_response(7, 7, payload(7, [quote("01-01-2024", "9")], None), hour=9)]
            * 2,
        ]
    },
    "lots": {
        "nav_history": MARKET_TABLES["nav_history"],
        "investor_transactions": paid(
            ("A", day(0), 1, "SIP", "500"),
            ("A", day(1), 1, "SIP", "100"),
            ("A", day(2), 1, "Redemption", "60"),
            ("A", day(2), 1, "Lumpsum", "120"),
            ("A", day(3), 1, "Redemption", "90"),
            ("A", day(3), 1, "Redemption", "90"),
            ("A", day(4), 1, "Redemption", "9"),
            ("A", day(5), 1, "Redemption", "45"),
            ("A", day(5), 1, "SIP", "90"),
            ("B", day(5), 1, "Redemption", "18"),
        ),
    },
    "disclosures": {
        "portfolio_holdings": records(
            "amfi_code portfolio_date stock_symbol weight_pct",
            (1, "2023-03-31", "A", "50"),
            (1, "2023-03-31", "B", "30"),
            (1, "2023-06-30", "A", "0"),
            (1, "2023-09-30", "A", "20"),
            (1, "30-09-2023", "A", "20"),
            (1, "2023-09-30", "C", "25"),
            (1, "2023-12-31", "A", "40"),
            (1, "2023-12-31", "C", "25"),
            (2, "2023-12-31", "A", "40"),
        )
    },
    "quarters": {
        "scheme_performance": [
            vendor_row(code, risk_grade="Low") for code in range(1, 6)
        ],
        "nav_history": [
            price(code, nav_date, nav)
            for code, navs in {
                1: ["10", "11", "13", "6.5"],
                2: ["10", "9", "10", "12"],
                3: ["10", "10", None, None],
                4: ["10", "9", "8", "10"],
                5: [None, None, "10", "99"],
            }.items()
            for nav_date, nav in zip(
                ["2024-01-02", "2024-02-01", "2024-03-28", "2024-06-30"], navs
            )
        ],
    },
}

VOLUME_BY_TYPE = [
    ("2024-01-01", "SIP", 2, 200),
    ("2024-03-01", "Lumpsum", 1, 399),
    ("2024-03-01", "Redemption", 1, 301),
    ("2024-03-01", "SIP", 1, 100),
]


def test_rank_of_cagr_and_sharpe_leader_is_sensitive_to_weights(spark, any_size):
    ddl = """amfi_code BIGINT, complete BOOLEAN, cagr_3yr DOUBLE, sharpe_ratio DOUBLE, sortino_ratio DOUBLE,
             annualized_alpha DOUBLE, expense_ratio_pct DOUBLE, max_drawdown DOUBLE"""
    metrics_df = frame(
        spark,
        ddl,
        [(1, True, 0.2, 2, 1, 0.01, 2, -0.3), (2, True, 0.1, 1, 1, 0.02, 1, -0.1)],
    )
    # Scheme 1 scores 100 on 55% of the weight and 50 on the rest. Doubling alpha's weight gives its minimum score; doubling CAGR's, its maximum.
    min_uplift = 50 * 0.55 / 1.2
    max_uplift = 50 * 0.85 / 1.3
    assert rows(weight_sensitivity(metrics_df, rows=2)) == [
        pytest.approx((1, 1, 1, 2, 50 + min_uplift, 50 + max_uplift, 11)),
        pytest.approx((2, 2, 1, 2, 100 - max_uplift, 100 - min_uplift, 11)),
    ]
