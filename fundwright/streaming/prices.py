"""Streaming jobs for prices: raw NAV rows and landed responses from the price service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.sql import exprs
from fundwright.operators import feed
from fundwright.operators.cleaning import latest_nav_versions
from fundwright.runtime import session_setting
from fundwright.sources.versions import UpsertTable
from fundwright.streaming.arrivals import (
    BatchChanges,
    StreamingTable,
    start_upsert_stream,
)

NAV_SCHEMA = "amfi_code BIGINT, nav_date DATE, nav DOUBLE, withdrawn BOOLEAN, ingest_seq BIGINT, versions BIGINT"
QUOTE_SCHEMA = """amfi_code BIGINT, responses BIGINT, rejected_responses BIGINT, nav_date DATE, nav DOUBLE,
                  fetch_id BIGINT, fetched_at TIMESTAMP"""

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _merge_versions(prices: DataFrame) -> DataFrame:
    return prices.groupBy("amfi_code", "nav_date").agg(
        *exprs(
            "max_by(nav, ingest_seq) AS nav",
            "max_by(withdrawn, ingest_seq) AS withdrawn",
            "max(ingest_seq) AS ingest_seq",
            "sum(versions) AS versions",
        )
    )


def nav_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the target table of `upsert_nav`."""
    return UpsertTable(spark, table_dir, NAV_SCHEMA, _merge_versions)


def upsert_nav(
    raw_nav: DataFrame, table_dir: str, every: str | None = None
) -> StreamingTable:
    """Upsert one price per scheme and date, keeping the highest `ingest_seq` regardless of arrival order.

    A non-positive price is a soft delete. The row remains as a tombstone, marked `withdrawn`, so that a
    late-arriving older price cannot restore it.
    """

    def compute_changes(batch_df: DataFrame) -> BatchChanges:
        latest_versions = latest_nav_versions(batch_df)
        prices_df = latest_versions.rows.selectExpr(
            "* EXCEPT (nav)", "IF(nav > 0, nav, NULL) AS nav", "nav <= 0 AS withdrawn"
        )
        return BatchChanges(prices_df, latest_versions.rejects)

    return start_upsert_stream(
        raw_nav, nav_table(raw_nav.sparkSession, table_dir), compute_changes, every
    )


def quote_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the target table of `track_quotes`."""
    return UpsertTable(spark, table_dir, QUOTE_SCHEMA, feed.merge_quotes)


def track_quotes(
    landed: DataFrame, table_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain the latest quote for each scheme. A late-arriving response never overwrites a newer quote.

    Responses are deduplicated by `fetch_id` in Spark's state store. IDs never expire, so the state is
    kept in RocksDB, on disk and off-heap.
    """
    quotes_df = feed.response_quotes(feed.parse_responses(landed)).dropDuplicates(
        ["fetch_id"]
    )
    table = quote_table(landed.sparkSession, table_dir)
    with session_setting(
        landed.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return start_upsert_stream(
            quotes_df,
            table,
            lambda batch_df: BatchChanges(feed.merge_quotes(batch_df)),
            every,
        )
