"""Tests that optimizations (digests, cached statistics, single-pass parsing) preserve results. Data is synthetic."""

from __future__ import annotations

import random
import re
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fundwright.operators import cleaning, feed
from fundwright.plans.risk.queries import daily_returns
from fundwright.sources.key_statistics import KeyStatistics
from fundwright.sources.raw import RawSources
from tests.helpers import day, frame, raw, raw_table, rows
from tests.sample_data import build_dirty_responses, payload, price, quote, api_response


def count_spark_jobs(spark, action) -> int:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_price_key_statistics_are_cached_until_files_change(
    spark, tmp_path, monkeypatch
):
    nav_dir = tmp_path / "nav_history.parquet"
    nav_dir.mkdir()
    monkeypatch.setattr(cleaning, "MAX_RAW_ROWS_PER_SCHEME", 5)

    def build_plan() -> str:
        return (
            daily_returns(spark.newSession(), str(tmp_path))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    for part, codes, is_hot in ((0, [1, 1, 2, None], False), (1, [2] * 6, True)):
        prices = raw_table("nav_history", [price(code, day(1), "1") for code in codes])
        pq.write_table(prices, nav_dir / f"{part}.parquet")
        assert count_spark_jobs(spark, build_plan) > 1
        # With the statistics cached, the only remaining job reads the schema from a Parquet footer.
        assert count_spark_jobs(spark, build_plan) == count_spark_jobs(
            spark, lambda: spark.read.parquet(str(nav_dir))
        )
        assert ("partial_max_by" in build_plan()) == is_hot
    assert RawSources(spark, str(tmp_path)).key_statistics(
        "nav_history", "amfi_code"
    ) == KeyStatistics(10, 1, 2, 7)


def test_single_pass_parsing_preserves_status_and_raw_text(spark, monkeypatch):
    rng = random.Random(0)
    valid_body = payload(
        101, [quote("04-03-2024", "32.10"), quote("05-03-2024", "1e1")]
    )
    bodies = [
        valid_body.replace('"32.10"', unquoted)
        for unquoted in ("32.10", "\n-0.50", "1E2")
    ]
    bodies += [
        valid_body.replace('"nav": "32.10"', '"nav" :32.10'),
        f"{valid_body},{valid_body}",
        f'{valid_body}],"x":[{valid_body}',
        f" {valid_body}\n",
    ]
    for _ in range(1500):
        offset = rng.randrange(len(valid_body) + 1)
        noise = rng.choice(
            ["", '"', "{", "}", "[", "]", ",", ":", " ", "7", "null", "}]}", "{}", "\\"]
        )
        bodies.append(
            valid_body[:offset]
            + noise
            + valid_body[offset + rng.choice([0, 1, 1, 7, 300]) :]
        )
    responses = [
        *build_dirty_responses(),
        *(api_response(100 + n, 101, body) for n, body in enumerate(bodies)),
    ]
    raw_df = raw(spark, "nav_feed", responses).coalesce(4)
    actual = feed.parse_responses(raw_df).collect()
    assert len(Counter(row.status for row in actual)) == 6
    assert [row.records[0].nav for row in actual if 100 <= row.fetch_id < 104] == [
        "32.10",
        "-0.50",
        "1E2",
        "32.10",
    ]
    monkeypatch.setattr(feed, "_read_if_sound", lambda: "NULL")
    assert actual == feed.parse_responses(raw_df).collect()


def test_valid_payload_is_parsed_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        feed, "_IS_ONE_OBJECT", "boolean(raise_error(concat('read again: ', payload)))"
    )
    valid_body = payload(1, [quote("04-03-2024", "32")])
    assert rows(
        feed.parse_responses(raw(spark, "nav_feed", [api_response(1, 1, valid_body)])),
        "status",
    ) == [("ok",)]
    with pytest.raises(Exception, match="read again"):
        feed.parse_responses(
            raw(spark, "nav_feed", [api_response(1, 1, valid_body + "x")])
        ).collect()
