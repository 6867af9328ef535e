"""Queries on raw responses landed from the NAV feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.jobs.feed import merge_feed, write_extracts
from fundwright.operators import feed
from fundwright.runtime import new_folder
from fundwright.sources.raw import RawSources
from fundwright.tables import read_tables


def nav_feed_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each response's schema, scheme code and scheme name."""
    return feed.feed_audit(
        feed.parse_responses(RawSources(spark, source_dir)["nav_feed"])
    )


def nav_feed_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one flat CSV extract per scheme from its latest valid response and return the rows written."""
    return write_extracts(
        spark,
        RawSources(spark, source_dir)["nav_feed"],
        output_dir or new_folder(spark, "feed"),
    )


def nav_feed_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the NAV history, merge the feed into it and return the merge outcome for each price."""
    tables = read_tables(spark, source_dir)
    return merge_feed(
        spark,
        tables.nav,
        tables.raw["nav_feed"],
        output_dir or new_folder(spark, "prices"),
    )
