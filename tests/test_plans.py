"""Tests for physical plan properties that cannot be verified from query results."""

from __future__ import annotations

import re

import pytest

from fundwright.operators import cleaning, performance, risk
from fundwright.plans.catalog import all_queries
from fundwright.tables import read_tables

CROSS_JOIN_OR_PYTHON_UDF_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def tables(spark, tidy_dir):
    """Return tables from a session with automatic broadcast joins disabled, to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return read_tables(session, tidy_dir)


def get_shuffle_partitionings(column: str, formatted_plan: str) -> list[str]:
    """Return the partitioning of every shuffle whose input includes `column`."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", formatted_plan
    )
    return [
        re.sub(r"#\w+", "", keys).partition(", 8)")[0]
        for columns, keys in shuffles
        if f" {column}#" in columns
    ]


@pytest.mark.parametrize(
    "name",
    [
        "category_flow_matrix",
        "cohort_retention",
        "coverage_summary",
        "folio_growth",
        "industry_kpis",
        "market_alignment",
        "portfolio_overlap",
        "score_weight_sensitivity",
        "sip_vs_market",
        "sip_xirr",
        "var_backtest",
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(tables, tidy_dir, plan_of, name):
    assert not CROSS_JOIN_OR_PYTHON_UDF_PATTERN.search(
        plan_of(all_queries()[name](tables.spark, tidy_dir))
    )


def test_performance_metrics_share_one_price_shuffle(tables, plan_of):
    assert get_shuffle_partitionings("nav", plan_of(tables.metrics, "formatted")) == [
        "hashpartitioning(amfi_code"
    ]


def test_skewed_scheme_is_deduplicated_by_date_before_shuffle_by_scheme(
    tables, tidy_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(cleaning, "MAX_RAW_ROWS_PER_SCHEME", 10)
    plan = plan_of(read_tables(tables.spark, tidy_dir).returns, "formatted")
    assert "partial_max_by" in plan
    assert get_shuffle_partitionings("nav_date", plan) == [
        "hashpartitioning(amfi_code, nav_date",
        "hashpartitioning(amfi_code",
    ]


def test_unused_metrics_are_pruned(tables, plan_of):
    metrics = performance.scheme_metrics(
        tables.aligned, performance.max_drawdown(), performance.alpha_beta()
    )
    assert not re.search("trough|reflect", plan_of(metrics.select("beta"), "formatted"))


def test_recommendations_apply_top_n_limit_before_shuffle(tables, plan_of):
    plan = plan_of(
        risk.recommend_funds(risk.sharpe_by_scheme(tables.returns, tables.performance))
    )
    assert re.search("WindowGroupLimit .*, 3, Partial", plan)


@pytest.mark.parametrize("output", ["rows", "rejects"])
def test_widest_cleaner_codegen_stays_below_jit_method_limit(tables, plan_of, output):
    code = plan_of(getattr(tables.cleaned("investor_transactions"), output), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_METHOD_LIMIT
    )


@pytest.mark.parametrize(("name", "sorts", "fills"), [("coverage_summary", 1, 0)])
def test_summaries_avoid_redundant_price_scans_sorts_and_fills(
    tables, tidy_dir, plan_of, name, sorts, fills
):
    result = all_queries()[name](tables.spark, tidy_dir)
    result.collect()
    executed_plan = re.split(r"(?m)^\+- == Initial Plan ==", plan_of(result))[0]
    patterns = [
        r"FileScan parquet \[[^]]*\bnav#",
        r"Window \[lead\(nav_date.*ingest_seq",
        r"posexplode\(array_repeat",
    ]
    assert [len(re.findall(pattern, executed_plan)) for pattern in patterns] == [
        1,
        sorts,
        fills,
    ]


@pytest.mark.parametrize("name", ["rolling_sharpe"])
def test_skew_check_counts_only_selected_schemes(tables, tidy_dir, monkeypatch, name):
    counted_keys = []
    monkeypatch.setattr(
        cleaning,
        "largest_group",
        lambda df, key: counted_keys.extend(df.select(key).collect()) or 0,
    )
    all_queries()[name](tables.spark, tidy_dir, [101])
    assert set(counted_keys) == {(101,)}
