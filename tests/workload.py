"""Helpers for inspecting Spark execution plans and shuffle metrics in scalability tests."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of shuffle write `rows` and `bytes` for the `with` block, populated when the block exits."""
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing because Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            last_attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=last_attempt.shuffleWriteRecords(),
                bytes=last_attempt.shuffleWriteBytes(),
            )
