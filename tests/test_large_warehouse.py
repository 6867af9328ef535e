"""Tests that loads, deliveries and audits avoid operations that scale poorly. All data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from fundwright.jobs.increment import apply_delivery
from fundwright.operators import audits, cleaning
from tests.helpers import day, raw, raw_table, rows
from tests.sample_data import transaction, price, write_parquet
from tests.workload import get_executed_plan, shuffled

TRANSACTIONS = [transaction(f"investor {n}", day(1 + n % 3)) for n in range(5000)]
EARLY = list(range(0, 3000, 2))
LATE = list(range(4000, 5200))


def test_delivery_assigns_ids_and_logs_changes_without_shuffling_transactions(
    spark, tmp_path
):
    pq.write_table(
        raw_table("investor_transactions", TRANSACTIONS),
        tmp_path / "investor_transactions.parquet",
    )
    with shuffled(spark) as shuffle_metrics:
        changes = apply_delivery(spark, str(tmp_path), f"{tmp_path}/facts")
    assert rows(changes, "entity", "change_type", "old_value") == sorted(
        (str(n + 1), "inserted", None) for n in range(len(TRANSACTIONS))
    )
    assert shuffle_metrics["rows"] < len(TRANSACTIONS) / 2


@pytest.mark.parametrize("is_hot", [False, True])
def test_audit_hash_aggregates_by_date_only_for_skewed_schemes(
    spark, monkeypatch, is_hot
):
    monkeypatch.setattr(cleaning, "MAX_RAW_ROWS_PER_SCHEME", 3 if is_hot else 100)
    quotes = [
        (1, 1, "9"),
        (1, 1, "10"),
        (1, 1, "junk"),
        (1, 2, "11"),
        (1, 2, "0"),
        (1, 4, "12"),
        (2, 4, "5"),
    ]
    nav = raw(
        spark,
        "nav_history",
        [price(code, day(day_number), value) for code, day_number, value in quotes],
    )
    audit = audits.audit_cleaning(
        nav,
        raw(spark, "investor_transactions", []),
        raw(spark, "scheme_performance", []),
    )
    assert ("partial_max_by" in get_executed_plan(audit)) == is_hot
    assert rows(audit)[0][:5] == (1, 2, 1, 3, 2)
