"""Small source datasets for the tests. All names, investors, prices and corrupt values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fundwright.sources.schemas import DATASETS, VENDOR_METRICS
from tests.helpers import raw_table

Tables = dict[str, list[dict]]

LAST_DAY = date(2024, 2, 29)
TRADING_DAYS = [
    day for n in range(1200, -1, -1) if (day := LAST_DAY - timedelta(n)).weekday() < 5
]
SCHEME_CODES = (101, 102, 103, 104, 105, 106, 5_000_000_007)
RISK_GRADES = ("Low", "Moderate", "Moderately High", "High", "Very High")


def scheme(code: int | None, **overrides) -> dict:
    code_suffix = (code or 0) % 100
    return {
        "amfi_code": code,
        "fund_house": f"House {code_suffix % 2}",
        "scheme_name": f"Scheme {code}",
        "category": "Debt" if code_suffix == 6 else "Equity",
        "sub_category": "Large Cap",
        "plan": ("Regular", "Direct")[code_suffix % 2],
        "launch_date": "2019-04-01",
        "expense_ratio_pct": 0.5 + code_suffix % 3 / 4,
        **overrides,
    }


def vendor_row(code: int | None, **overrides) -> dict:
    code_suffix = (code or 0) % 100
    return {
        **{
            key: scheme(code)[key]
            for key in ("amfi_code", "scheme_name", "fund_house", "plan")
        },
        **dict.fromkeys(VENDOR_METRICS, "2"),
        "category": "Large Cap",
        "return_3yr_pct": str(code_suffix % 5),
        "aum_crore": str(100 * (code_suffix % 4)),
        "risk_grade": RISK_GRADES[code_suffix % 5],
        **overrides,
    }


def price(
    code: int | None, nav_date: date | str | None, nav: str | None, **overrides
) -> dict:
    return {
        "amfi_code": code,
        "nav_date": nav_date and str(nav_date),
        "nav": nav,
        **overrides,
    }


def transaction(
    investor: str | None,
    txn_date: date | str | None,
    code: int | None = 101,
    **overrides,
) -> dict:
    return {
        "investor_id": investor,
        "transaction_date": txn_date and str(txn_date),
        "amfi_code": code,
        "transaction_type": "SIP",
        "amount_inr": "1000",
        "state": "North",
        "city": "Town",
        "city_tier": "Tier 1",
        "age_group": "25-34",
        "kyc_status": "Verified",
        **overrides,
    }


def holding(
    code: int | None, stock: str | None, weight: str | None, **overrides
) -> dict:
    sector = stock and f"Sector {ord(stock[-1]) % 3}"
    snapshot = {
        "amfi_code": code,
        "stock_symbol": stock,
        "sector": sector,
        "weight_pct": weight,
    }
    return {**snapshot, "portfolio_date": "2023-12-31", **overrides}


def payload(code: object, records: object, name: str | None = "Scheme") -> str:
    return json.dumps(
        {"meta": {"scheme_code": code, "scheme_name": name}, "data": records}
    )


def api_response(
    fetch_id: int, code: int, body: str | None, hour: int = 0, name: str = "Scheme"
) -> dict:
    fetched_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)
    return {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "requested_code": code,
        "requested_name": name,
        "payload": body,
    }


def quote(nav_date: str | None, nav: str | None) -> dict:
    return {"date": nav_date, "nav": nav}


def build_clean_tables() -> Tables:
    """Build source tables that contain no invalid values and pass all strict-mode checks."""
    rng = random.Random(1)
    market_returns = [rng.gauss(0.0004, 0.01) for _ in TRADING_DAYS]

    def simulate_prices(
        level: float, beta: float, noise: float
    ) -> list[tuple[date, float]]:
        growth_factors = (
            1 + beta * market_return + rng.gauss(0, noise)
            for market_return in market_returns
        )
        return [
            (day, level := level * factor)
            for day, factor in zip(TRADING_DAYS, growth_factors)
        ]

    months = [f"{year}-{month:02d}" for year in (2023, 2024) for month in range(1, 13)]
    return {
        "fund_master": [scheme(code) for code in SCHEME_CODES],
        "scheme_performance": [vendor_row(code) for code in SCHEME_CODES],
        "nav_history": [
            price(code, day, f"{nav:.4f}")
            for n, code in enumerate(SCHEME_CODES)
            for day, nav in simulate_prices(20, n % 4 / 3, 0.004)
        ],
        "benchmark_indices": [
            {"close_date": str(day), "index_name": name, "close_value": close}
            for name in ("NIFTY50", "NIFTY100")
            for day, close in simulate_prices(15_000, 1, 0.001)
        ],
        "investor_transactions": [
            transaction(
                f"I{investor}",
                date(2021, 6, 1)
                + timedelta(37 * investor + (28 + investor) * instalment),
                SCHEME_CODES[(investor + instalment // 6) % len(SCHEME_CODES)],
                transaction_type=rng.choices(
                    ["SIP", "Lumpsum", "Redemption"], [10, 1, 1]
                )[0],
                amount_inr=str(500 * rng.randint(1, 9) ** 2),
                state=f"State {investor % 14}",
                age_group=("18-24", "25-34", "60+")[investor % 3],
                city_tier=f"Tier {investor % 2 + 1}",
            )
            for investor in range(16)
            for instalment in range(4 + investor)
        ],
        "portfolio_holdings": [
            holding(code, f"S{stock}", "20")
            for n, code in enumerate(SCHEME_CODES[:5])
            for stock in range(n, n + 5)
        ],
        "aum_by_fund_house": [
            {
                "report_date": report_date,
                "fund_house": f"House {n}",
                "aum_lakh_crore": 2,
                "aum_crore": aum,
                "num_schemes": n,
            }
            for n in range(5)
            for report_date, aum in (
                ("2022-12-31", 140_000 + n),
                ("2023-03-31", 150_000),
                ("2023-12-31", 149_000),
            )
        ],
        "monthly_sip_inflows": [
            {"report_month": month, "sip_inflow_crore": 900 + 37 * n % 200}
            for n, month in enumerate(months)
        ],
        "industry_folio_count": [
            {"report_month": month, "total_folios_crore": 12 + n * 0.67}
            for n, month in enumerate(months)
        ],
        "category_inflows": [
            {
                "report_month": month,
                "category": f"Category {n}",
                "net_inflow_crore": rng.randint(-50, 200) / 4,
            }
            for n in range(10)
            for month in months[n:]
        ],
        "nav_feed": [
            api_response(
                code,
                code,
                payload(code, [quote("01-03-2024", "31.5"), quote("29-02-2024", "30")]),
            )
            for code in SCHEME_CODES
        ],
    }


def build_dirty_tables() -> Tables:
    """Extend the clean tables with gaps, nulls, duplicates, corrections, invalid values, ties and degenerate series."""
    tables = build_clean_tables()
    for name in ("nav_history", "benchmark_indices"):
        tables[name] = [row for n, row in enumerate(tables[name]) if n % 53 != 20]
    duplicate_nav_series = [
        {**row, "amfi_code": 110}
        for row in tables["nav_history"]
        if row["amfi_code"] == 102
    ]
    extra_rows = {
        "fund_master": [
            scheme(101, scheme_name="A later revision", expense_ratio_pct=0.1),
            scheme(None),
            scheme(
                110,
                scheme_name='O\'Brien ${user.name} \\ "fund",\r\nनिधि',
                expense_ratio_pct=1.0,
            ),
            scheme(
                111, category="EQUITY", launch_date="2023-02-29", exit_load_pct=math.inf
            ),
            scheme(
                112, category=" Equity", scheme_name=None, launch_date=" 13-04-1999\t"
            ),
            scheme(113, fund_house=None, expense_ratio_pct=math.nan),
            scheme(114, plan="", sub_category=None, category=None),
            scheme(115, scheme_name="Scheme 103"),
            scheme(116, expense_ratio_pct=None),
            *(scheme(code) for code in (117, 119, 121, 123)),
        ],
        "scheme_performance": [
            vendor_row(101, return_3yr_pct="99"),
            vendor_row(None),
            vendor_row(110, alpha="N.A."),
            vendor_row(
                110,
                sharpe_ratio="3.1",
                sortino_ratio=" 4e0 ",
                expense_ratio_pct="2.6",
                aum_crore="300.9",
            ),
            vendor_row(
                111, risk_grade="low", morningstar_rating="7", return_3yr_pct="4"
            ),
            vendor_row(
                112,
                risk_grade=None,
                sharpe_ratio="3",
                expense_ratio_pct="0.1",
                return_3yr_pct="50",
            ),
            vendor_row(113, aum_crore="1e19"),
            vendor_row(114, beta=None),
            vendor_row(900, return_3yr_pct="60", aum_crore="9999"),
        ],
        "nav_history": [
            *duplicate_nav_series,
            *(price(111, day, "10") for day in TRADING_DAYS),
            *(
                price(112, day, str(10 + n % 7))
                for n, day in enumerate(TRADING_DAYS[-40:])
            ),
            *(
                price(113, day, str(50 - n / 10))
                for n, day in enumerate(TRADING_DAYS[:100])
            ),
            price(114, "2023-06-05", "7"),
            price(116, "2020-01-05", "5"),
            price(116, "2023-06-04", "4"),
            price(116, "2024-06-02", "9"),
            *(price(900, day, str(5 + n)) for n, day in enumerate(TRADING_DAYS[-21:])),
            price(101, "29-02-2024", "0"),
            price(103, "02-28-2024", "+2.5e1"),
            *(
                price(104, " 2024-02-27 ", invalid_nav)
                for invalid_nav in (
                    "NaN",
                    "12d",
                    "1,000",
                    "",
                    "1e999",
                    "Infinity",
                    None,
                )
            ),
            *(
                price(105, invalid_date, "10")
                for invalid_date in (
                    "2023-02-29",
                    "unknown",
                    "2024-2-1",
                    "2024",
                    "",
                    None,
                )
            ),
            price(None, "2024-02-27", "10"),
            price(106, "2024-02-26", "-3"),
        ],
        "benchmark_indices": [
            {"close_date": close_date, "index_name": name, "close_value": close}
            for close_date, name, close in (
                ("2023-05-02", "NIFTY50", 0.0),
                ("05-09-2023", "NIFTY100", math.nan),
                ("2023-05-16", "NIFTY100", None),
                ("2023-05-23", "NIFTY50", math.inf),
                ("2023-06-03", "BONDS", 100.0),
                ("2023-06-10", None, 100.0),
                ("junk", "NIFTY50", 1.0),
            )
        ],
        "investor_transactions": [
            *(
                transaction(
                    "pooled",
                    LAST_DAY - timedelta(n % 90),
                    SCHEME_CODES[n % 3],
                    state=f"State {n % 5}",
                )
                for n in range(150)
            ),
            *(transaction("same day", "2023-03-01", 112) for _ in range(6)),
            *(
                transaction("I1", "2022-01-10", amount_inr=amount)
                for amount in ("0.5", "12.9", "0", "-3", "NaN", "1e19", " 7 ", None)
            ),
            *(
                transaction("I2", "03-04-2022", transaction_type=t)
                for t in (" S.I.P.\t", "One-Time", "One Time", "", None)
            ),
            *(
                transaction("I3", "13-04-2022", kyc_status=status)
                for status in ("APPROVED", "Pending...", "On Hold", None)
            ),
            transaction(
                "redeemer",
                "2019-12-31",
                transaction_type="REDEEM",
                state=None,
                city='Flat 1, "Rose",\nLane',
            ),
            transaction("I4", "2022-08-01", 113, age_group=None, state="All"),
            transaction(
                "I5", "2022-08-01", 999, city=None, annual_income_lakh=math.nan
            ),
            transaction("I6", "2022-08-01", None, city_tier=None),
            transaction(
                "I7",
                "2023-08-01",
                101,
                transaction_type="Redemption",
                amount_inr="90000000",
            ),
            transaction("", "2020-11-01", None, state=""),
            transaction(None, "2022-08-01"),
            transaction("I8", "2022-02-30"),
            transaction("I8", None),
        ],
        "portfolio_holdings": [
            holding(101, "S0", "20"),
            holding(101, "S9", "90", portfolio_date="2023-09-30"),
            holding(102, "S1", "4.1%", portfolio_date="31-01-2024"),
            holding(103, None, "5", sector="Cash"),
            holding(103, "S8", "-5"),
            holding(104, "S8", "5", sector=None, market_value_cr=math.nan),
            holding(105, "S1", "50", portfolio_date="unknown"),
            *(
                holding(code, stock, "30")
                for code in (115, 117, 119)
                for stock in ("S0", "S1")
            ),
            *(holding(code, "S0", "10") for code in (121, 123)),
            *(holding(code, "S0", "60") for code in (113, 900, None)),
        ],
        "aum_by_fund_house": [
            {
                "report_date": "31-12-2023",
                "fund_house": "House 1",
                "aum_lakh_crore": math.nan,
                "aum_crore": 5,
            },
            {
                "report_date": "2022-12-31",
                "fund_house": "House 2",
                "aum_lakh_crore": 0.0,
                "aum_crore": 0,
            },
            {
                "report_date": "2021-06-30",
                "fund_house": "Closed house",
                "aum_lakh_crore": 9.0,
            },
            {"report_date": "2024-06-30", "fund_house": None, "aum_lakh_crore": 9.0},
            {"report_date": "soon", "fund_house": "House 3"},
        ],
        "monthly_sip_inflows": [
            {
                "report_month": month,
                "sip_inflow_crore": inflow,
                "sip_aum_lakh_crore": math.inf,
            }
            for month, inflow in {
                " 2023-2 ": 0,
                "2023-03": None,
                "2025-4": 5000,
                "2025-06": 5000,
                "2024-13": 1,
            }.items()
        ],
        "industry_folio_count": [
            {"report_month": month, "total_folios_crore": total}
            for month, total in {
                "2022-6": None,
                "2025-02": 25,
                "2025-03": 25,
                "2025-04": math.nan,
                None: 1,
            }.items()
        ],
        "category_inflows": [
            {"report_month": month, "category": category, "net_inflow_crore": inflow}
            for month, category, inflow in (
                ("2024-5", "Category 1", 10.0),
                ("2024-5", "Category 1", 10.0),
                ("2025-03", "category 1", math.nan),
                ("2025-04", "Category 2", None),
                ("2025-05", None, 3.0),
                ("FY total", "Category 3", 1e6),
            )
        ],
        "nav_feed": build_dirty_responses(),
    }
    return {name: rows + extra_rows[name] for name, rows in tables.items()}


def build_dirty_responses() -> list[dict]:
    """Build synthetic NAV API responses, most of them deliberately malformed."""
    valid_quotes = [quote("04-03-2024", "32")]
    bodies = [
        None,
        "",
        "<html>busy</html>",
        payload(101, valid_quotes)[:-9],
        payload(101, valid_quotes) + " trailing",
        f"[{payload(101, valid_quotes)}]",
        payload(101, valid_quotes).replace('"', "'"),
        "{}",
        json.dumps({"meta": [1], "data": valid_quotes}),
        payload(101, "no list"),
        payload(101, valid_quotes[0]),
        payload(101, []),
        payload(101, [{"date": "04-03-2024", "price": "1"}]),
        payload(101, [7, None]),
        *(payload(code, valid_quotes) for code in (102, None, "101 ", 101.0)),
    ]
    dirty_quotes = [
        quote(" 05-03-2024 ", "11"),
        quote("05-03-2024", "12.50"),
        quote("06-03-2024", "0"),
        quote("03-13-2024", "13"),
        quote("07-03-2024", 'N.A., "soon"'),
        quote("", ""),
        {"date": "08-03-2024"},
        None,
    ]
    return [
        *(api_response(n, 101, body, hour=5) for n, body in enumerate(bodies, 1)),
        *[api_response(30, 102, payload("0102", dirty_quotes, None), hour=2)] * 3,
        api_response(
            31,
            103,
            payload(103, [3, quote("01-03-2024", "40")], "growth, ÉCLAIR scheme"),
            name="Scheme Growth",
        ),
        api_response(
            32,
            111,
            payload(111, [quote("29-02-2024", "10.000"), quote("28-02-2024", "11")]),
        ),
        api_response(
            33,
            111,
            payload(111, [quote("28-02-2024", "12"), quote("10-03-2024", "9")]),
            hour=-1,
        ),
        api_response(34, 777, "null"),
    ]


def write_parquet(tables: Tables, folder: Path) -> str:
    """Write each dataset to Parquet in shuffled row order. Datasets missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in DATASETS:
        table = raw_table(name, tables.get(name, []))
        if table.num_rows:
            table = table.take(
                random.Random(2).sample(range(table.num_rows), table.num_rows)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
