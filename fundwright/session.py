"""SparkSession builder with recommended settings for these jobs. None of the settings affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates over a thousand classes, many of them repeatedly; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Lists and sketches here are small, so far more than 128 groups fit in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "fundwright") -> SparkSession.Builder:
    """Return a builder with `RECOMMENDED_SETTINGS`. The master and resource sizing are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
