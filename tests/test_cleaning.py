"""Tests for parsing and cleaning on hand-written rows. All corrupt values are synthetic."""

from __future__ import annotations

import math
import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest

from fundwright.errors import DataQualityError, SourceError
from fundwright.functions import parsing
from fundwright.functions.sql import text
from fundwright.operators import cleaning
from fundwright.operators.timeseries import fill_calendar
from tests.helpers import day, frame, nav_frame, raw, rows
from tests.sample_data import transaction, price, scheme, vendor_row


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark):
    """Return a function that maps input strings to their parsed values. Runs with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return lambda parse_expr, values: dict(
        frame(session, "cell STRING", zip(values))
        .selectExpr("cell", parse_expr)
        .collect()
    )


def test_parse_date_tries_iso_then_month_first_then_day_first(read):
    expected = {
        "2024-04-03": date(2024, 4, 3),
        "\t2024-02-29 \n": date(2024, 2, 29),
        "03-04-2024": date(2024, 3, 4),
        "13-04-2024": date(2024, 4, 13),
        "04-13-2024": date(2024, 4, 13),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "31-04-2024",
                "2024-4-3",
                "2024",
                "2024-04-03T00",
                "0000-01-01",
                "",
                None,
            ]
        ),
    }
    assert read(parsing.parse_date("cell"), expected) == expected


def test_parse_date_supports_custom_formats(read):
    expected = {
        "03.04.2024": date(2024, 4, 3),
        "20240403": date(2024, 4, 3),
        "03x04x2024": None,
        "2024-04-03": None,
    }
    assert (
        read(parsing.parse_date("cell", ["dd.MM.yyyy", "yyyyMMdd"]), expected)
        == expected
    )
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parsing.parse_date("cell", ["yyyy-MM"])


def test_parse_month_requires_year_and_valid_month(read):
    expected = {
        "2024-03": date(2024, 3, 1),
        " 2024-3\t": date(2024, 3, 1),
        **dict.fromkeys(["2024-13", "2024-0", "2024", "2024-03-01", "FY total", None]),
    }
    assert read(parsing.parse_month("cell"), expected) == expected


def test_parse_number_accepts_only_finite_ascii_decimals(read):
    expected = {
        "12": 12.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "125E-2": 1.25,
        **dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "1e999",
                "12d",
                "0x10",
                "1,000",
                "4.1%",
                "１２",
                ".",
                "1 2",
                "",
                None,
            ]
        ),
    }
    assert read(parsing.parse_number("cell"), expected) == expected


def generate_misspellings(seed_values: list[str]) -> set[str]:
    """Return the single-character edits of each seed value, plus thousands of random double and triple edits."""
    rng = random.Random(6)
    replacements = ["", *"0139-+.,: \tTeEdfxp\x01é"]

    def generate_edits(value: str) -> list[str]:
        return [
            value[:n] + char + value[n + num_deleted :]
            for n in range(len(value) + 1)
            for char in replacements
            for num_deleted in (0, 1)
        ]

    single_edits = [
        edited for seed_value in seed_values for edited in generate_edits(seed_value)
    ]
    double_edits = [
        edited
        for value in single_edits
        for edited in rng.sample(generate_edits(value), 6)
    ]
    return {
        *single_edits,
        *double_edits,
        *(rng.choice(generate_edits(value)) for value in double_edits),
    }


def test_parse_date_matches_python_on_fuzzed_input(read):
    def parse_with_python(value):
        if re.fullmatch(r"\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}", value.strip()):
            for date_format in ("%Y-%m-%d", "%m-%d-%Y", "%d-%m-%Y"):
                with suppress(ValueError):
                    return datetime.strptime(value.strip(), date_format).date()
        return None

    values = generate_misspellings(
        ["2024-01-19", "2023-02-28", "12-11-2024", "0999-10-31"]
    )
    assert read(parsing.parse_date("cell"), values) == {
        value: parse_with_python(value) for value in values
    }


def test_parse_number_matches_python_on_fuzzed_input(read):
    def parse_with_python(value):
        with suppress(ValueError):
            return float(value) if math.isfinite(float(value)) else None
        return None

    values = generate_misspellings(["12.50", "1e99", "0x1p3", "7"]) | {
        "9" * 299,
        "9" * 305,
        "9" * 400,
    }
    assert read(parsing.parse_number("cell"), values) == {
        value: parse_with_python(value) for value in values
    }


def test_truncate_to_bigint_is_exact_up_to_max_bigint(read):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        "9007199254740993": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert (
        read(parsing.truncate_to_bigint(parsing.parse_number("cell"), "cell"), expected)
        == expected
    )


def test_parse_category_matches_normalized_tokens(read):
    expected = {
        "S.I.P.": "SIP",
        "Lump Sum": "Lumpsum",
        "One-Time": "Lumpsum",
        " REDEEM\t": "Redemption",
        **dict.fromkeys(["One Time", "Systematic Investment Plan", "SIP .", "", None]),
    }
    assert (
        read(parsing.parse_category("cell", cleaning.TRANSACTION_TYPES), expected)
        == expected
    )


def test_string_literals_escape_quotes_and_variable_substitution(spark):
    value = 'it\'s \\ "${spark.app.name}" %_\n'
    assert spark.range(1).selectExpr(text(value)).first()[0] == value


CORRECTED_PRICES = [
    price(1, "2024-01-05", "10"),
    price(1, "01-05-2024", "11"),
    price(1, "2024-01-08", "12"),
    price(1, "2024-01-08", "0"),
    price(1, "2024-01-09", "13"),
    price(1, "2024-01-09", "x"),
    price(None, "soon", "5"),
]


@pytest.mark.parametrize("row_limit", [100, 2], ids=["even", "hot"])
def test_later_zero_nav_retracts_price_but_unparseable_nav_does_not(
    spark, monkeypatch, row_limit
):
    monkeypatch.setattr(cleaning, "MAX_RAW_ROWS_PER_SCHEME", row_limit)
    cleaned = cleaning.clean_nav(
        raw(spark, "nav_history", CORRECTED_PRICES).repartition(3)
    )
    assert rows(cleaned.rows) == [(1, day(5), 11.0, 14), (1, day(9), 13.0, 35)]
    assert rows(cleaned.rejects, "nav", "reject_reason") == [
        ("0", "not_positive:nav"),
        ("5", "missing:amfi_code|bad_date:nav_date"),
        ("x", "bad_number:nav"),
    ]


def test_clean_nav_accepts_column_aliases_and_validates_required_columns(spark):
    ddl = "ingest_seq BIGINT, scheme_code STRING, date STRING, nav DOUBLE"
    aliased_df = frame(spark, ddl, [(1, " 7.0", "2024-01-01", 2)])
    assert rows(cleaning.clean_nav(aliased_df).rows) == [(7, day(1), 2.0, 1)]
    with pytest.raises(
        SourceError, match="nav_history lacks required columns: nav_date, nav"
    ):
        cleaning.clean_nav(aliased_df.drop("date", "nav"))
    with pytest.raises(SourceError, match="ingest_seq"):
        cleaning.clean_nav(aliased_df.drop("ingest_seq"))


def test_strict_nav_raises_on_bad_date_or_no_valid_price_but_tolerates_bad_prices(
    spark,
):
    assert (
        cleaning.clean_nav(
            raw(spark, "nav_history", CORRECTED_PRICES[:-1]), strict=True
        ).rows.count()
        == 2
    )
    with pytest.raises(DataQualityError, match="soon"):
        cleaning.clean_nav(raw(spark, "nav_history", CORRECTED_PRICES), strict=True)
    with pytest.raises(DataQualityError, match="no valid price"):
        cleaning.clean_nav(
            raw(spark, "nav_history", CORRECTED_PRICES[2:4]), strict=True
        )


def test_fill_calendar_forward_fills_prices_and_is_idempotent(spark):
    filled_df = fill_calendar(
        nav_frame(spark, [(1, day(5), 11.0), (1, day(8), 13.0), (2, day(6), 1.0)])
    )
    assert rows(filled_df, "amfi_code", "date_key", "nav", "is_filled") == [
        (1, 20240105, 11.0, False),
        (1, 20240106, 11.0, True),
        (1, 20240107, 11.0, True),
        (1, 20240108, 13.0, False),
        (2, 20240106, 1.0, False),
    ]
    assert rows(fill_calendar(filled_df).drop("is_filled")) == rows(
        filled_df.drop("is_filled")
    )


def test_amounts_are_truncated_after_the_sign_check(spark):
    amounts = ["12.9", "0.5", "0", "-3", "NaN", "1e19", None]
    transactions_df = raw(
        spark,
        "investor_transactions",
        [transaction("A", day(1), amount_inr=amount) for amount in amounts],
    )
    cleaned = cleaning.clean_transactions(transactions_df, strict=True)
    assert rows(cleaned.rows, "amount_inr") == [(0,), (12,)]
    rejects = rows(cleaned.rejects, "amount_inr", "reject_reason")
    assert {
        amount: reason.removesuffix(":amount_inr") for amount, reason in rejects
    } == {
        "0": "not_positive",
        "-3": "not_positive",
        "NaN": "bad_number",
        "1e19": "too_large",
        None: "missing",
    }


def test_strict_transactions_report_unknown_types_unless_mapped_by_synonym(spark):
    transactions_df = raw(
        spark,
        "investor_transactions",
        [transaction("A", day(1), transaction_type="Switch In")],
    )
    with pytest.raises(
        DataQualityError, match="unknown_category:transaction_type.*Switch In"
    ):
        cleaning.clean_transactions(transactions_df, strict=True)
    cleaned = cleaning.clean_transactions(
        transactions_df, strict=True, types={"switch in": "Lumpsum"}
    )
    assert rows(cleaned.rows, "transaction_type") == [("Lumpsum",)]


def test_vendor_rows_are_flagged_only_when_thresholds_are_exceeded(spark):
    vendor_rows = [
        vendor_row(1, sharpe_ratio="3", sortino_ratio="3", expense_ratio_pct="2.5"),
        vendor_row(2, alpha="N.A.", beta=None),
        vendor_row(2, sharpe_ratio="3.1", sortino_ratio="3.1", expense_ratio_pct="2.6"),
    ]
    cleaned = cleaning.clean_performance(raw(spark, "scheme_performance", vendor_rows))
    assert rows(cleaned.rows, "amfi_code", "anomaly_flags") == [
        (1, ""),
        (2, "sharpe_ratio_above_3|sortino_ratio_above_3|expense_ratio_out_of_range"),
    ]
    assert rows(cleaned.rejects, "reject_reason") == [
        ("bad_number:alpha|bad_number:beta",)
    ]


def test_strict_performance_reports_up_to_ten_examples_per_column(spark):
    vendor_rows = [
        vendor_row(n, alpha=f"alpha-junk-{n}", beta=f"beta-junk-{n % 3}")
        for n in range(15)
    ]
    with pytest.raises(DataQualityError) as exc_info:
        cleaning.clean_performance(
            raw(spark, "scheme_performance", vendor_rows), strict=True
        )
    assert (
        str(exc_info.value).count("alpha-junk"),
        str(exc_info.value).count("beta-junk"),
    ) == (10, 3)


def test_clean_funds_keeps_first_duplicate_without_merging_fields(spark):
    master_df = raw(
        spark,
        "fund_master",
        [scheme(1, scheme_name=None, launch_date="never"), scheme(1)],
    )
    assert rows(cleaning.clean_funds(master_df).rows, "scheme_name", "launch_date") == [
        (None, None)
    ]
    with pytest.raises(DataQualityError, match="never"):
        cleaning.clean_funds(master_df, strict=True)


def test_strict_sip_months_raise_on_unparseable_month(spark):
    with pytest.raises(DataQualityError, match="2024-13"):
        cleaning.clean_sip_months(
            raw(spark, "monthly_sip_inflows", [{"report_month": "2024-13"}]),
            strict=True,
        )
