"""Tests for incremental deliveries, reads and retention on a published warehouse. All data is synthetic."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from fundwright.jobs.increment import FactStore, apply_delivery
from fundwright.operators.timeseries import daily_returns
from fundwright.sources.retention import Retention
from tests.helpers import raw, rows, stop
from tests.sample_data import price

MINIMAL_RETENTION = Retention(versions=1, grace=timedelta())


def prices(spark, *quotes) -> dict:
    return {
        "nav_history": raw(spark, "nav_history", [price(*quote) for quote in quotes])
    }


@pytest.mark.parametrize(
    "copies, restated",
    [(1, {"aum_crore": 40}), (2, {"aum_crore": 40, "num_schemes": 3})],
)
def test_restatement_is_not_treated_as_duplicate_delivery(
    spark, tmp_path, copies, restated
):
    base_row = {"ingest_seq": 1, "report_date": "2024-03-31", "fund_house": "Acorn"}
    for measures in ({"num_schemes": 40}, restated):
        delivery = {
            "aum_by_fund_house": raw(
                spark, "aum_by_fund_house", [base_row | measures] * copies
            )
        }
        apply_delivery(spark, delivery, str(tmp_path))
    assert rows(FactStore(spark, str(tmp_path)).table("fact_aum"), "aum_crore") == [
        (40,)
    ]


def test_forward_fill_and_price_retractions_span_year_boundaries(spark, tmp_path):
    def apply_and_count_navs(*quotes) -> list[tuple]:
        apply_delivery(spark, prices(spark, *quotes), str(tmp_path))
        return rows(
            FactStore(spark, str(tmp_path))
            .table("fact_nav")
            .groupBy("amfi_code", "nav")
            .count()
        )

    apply_and_count_navs(
        (1, "2019-05-01", "9"),
        (1, "2020-12-31", "1"),
        (1, "2022-01-01", "2"),
        (2, "2021-06-01", "5"),
    )
    assert apply_and_count_navs((1, "2023-12-31", "3")) == [
        (1, 1, 366),
        (1, 2, 729),
        (1, 3, 1),
        (1, 9, 610),
        (2, 5, 1),
    ]
    assert apply_and_count_navs((1, "2022-01-01", "0")) == [
        (1, 1, 1095),
        (1, 3, 1),
        (1, 9, 610),
        (2, 5, 1),
    ]
    assert apply_and_count_navs((1, "2023-12-31", "0"), (2, "2021-06-01", "0")) == [
        (1, 1, 1),
        (1, 9, 610),
    ]
