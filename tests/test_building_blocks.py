"""Check joins, ranks, quantiles and connected components against brute force on the small- and large-data code paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import asc, asc_nulls_last, spark_partition_id

from fundwright.operators.components import connected_components
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import (
    with_preceding_total,
    with_row_number,
    with_rank_stats,
)
from fundwright.runtime import checkpoint_with_stats
from tests.helpers import LARGE_DATA_SETTINGS, frame, rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_regular_join(spark, any_size, how):
    facts_df = frame(
        spark,
        "id BIGINT, key BIGINT",
        enumerate([1] * 60 + [None] * 20 + list(range(20))),
    )
    lookup_df = frame(
        spark,
        "key BIGINT, label STRING",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    assert rows(
        lookup(
            facts_df, checkpoint_with_stats(lookup_df), ["key"], spread_by="id", how=how
        )
    ) == rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_skewed_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    for key, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 40,
    }.items():
        session.conf.set(key, value)
    facts_df = session.range(20_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup(
        facts_df,
        checkpoint_with_stats(session.range(100).toDF("key")),
        ["key"],
        spread_by="id",
        how="left",
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 3_000


def test_running_totals_restart_in_each_group(spark, any_size):
    rng = random.Random(3)
    values = [
        (rng.choice("aab"), n, rng.randint(0, 5)) for n in rng.sample(range(1000), 90)
    ]
    df = frame(spark, "grp STRING, place BIGINT, weight BIGINT", values).repartition(4)
    totals_df = with_preceding_total(
        df, "total", [asc("place")], rows=90, weight="weight", within=["grp"]
    )
    expected = []
    for group in "ab":
        group_rows = sorted(row for row in values if row[0] == group)
        expected += [
            (*row, total)
            for row, total in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    assert rows(totals_df) == expected


def test_row_numbers_sort_by_code_point_with_nulls_last(spark, any_size):
    names = ["", "B", "a", "a", "a", "é", "ｚ", "😀", None, None]
    df = frame(spark, "id BIGINT, name STRING", enumerate(names, 1)).repartition(3)
    numbered_df = with_row_number(
        df, "place", [asc_nulls_last("name"), asc("id")], rows=len(names)
    )
    assert rows(numbered_df, "id", "place") == [(n, n) for n in range(1, 11)]


def test_rank_stats_count_ties_and_skip_nulls(spark, any_size):
    values = [1.0, 2.0, 2.0, 3.0, None, 0.0, -0.0]
    ranked_df = with_rank_stats(
        frame(spark, "id BIGINT, x DOUBLE", enumerate(values)), ["x"], key="id", rows=7
    )
    actual = [
        rank_stats and tuple(rank_stats)
        for _, rank_stats in rows(ranked_df, "id", "x_standing")
    ]
    assert actual == [
        (2, 1, 6),
        (3, 2, 6),
        (3, 2, 6),
        (5, 1, 6),
        None,
        (0, 2, 6),
        (0, 2, 6),
    ]


def test_connected_components_handles_long_chains_stars_and_cliques(spark):
    groups = [range(-20_000, 150), range(200, 260), range(300, 308), range(400, 401)]
    edges = [
        *((n, n + 1) for n in groups[0][:-1]),
        *((259, n) for n in groups[1][:-1]),
        *((a, b) for a in groups[2] for b in groups[2] if a < b),
    ]
    nodes_df = frame(spark, "node BIGINT", [(n,) for group in groups for n in group])
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in rows(
        connected_components(
            nodes_df, checkpoint_with_stats(frame(spark, "a BIGINT, b BIGINT", edges))
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]
