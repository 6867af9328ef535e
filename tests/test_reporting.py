"""Tests for profile, audit, screen and industry table options that the predefined queries do not cover."""

from __future__ import annotations

import math
from datetime import date

import pytest
from fundwright.operators import industry
from fundwright.plans.catalog import all_queries
from fundwright.plans.reporting.queries import exploratory_tables
from tests.helpers import frame, rows


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        ("sip_yoy_growth", "report_month", False),
        ("aum_period_change", "fund_house", False),
    ],
)
def test_standard_reports_are_sorted(spark, tidy_dir, report, column, descending):
    values = [row[column] for row in all_queries()[report](spark, tidy_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)


def test_milestones_mark_nearest_month_or_first_crossing(spark):
    counts = [
        (date(2024, month, 1), total)
        for month, total in enumerate([14.9, 15.5, 20.1], 1)
    ]
    folios = frame(spark, "month_date DATE, total_folios_crore DOUBLE", counts)
    assert [row[-1] for row in rows(industry.folio_growth(folios))] == [None, None, 20]
    assert [
        row[-1] for row in rows(industry.folio_growth(folios, first_crossing=True))
    ] == [None, 15, 20]


def test_pivoted_flow_table_orders_month_columns_chronologically(spark):
    flow_rows = [("b", "2024-10", 1.0), ("a", "2023-12", -2.0), ("a", "2023-12", 0.5)]
    flows = frame(
        spark,
        "category STRING, report_month STRING, net_inflow_crore DOUBLE",
        flow_rows,
    )
    pivoted = industry.category_flow_wide(industry.category_flow_matrix(flows))
    assert pivoted.columns == ["category", "2023-12", "2024-10"]
    assert rows(pivoted) == [("a", -1.5, 0.0), ("b", 0.0, 1.0)]
