"""Streaming jobs for raw transactions, using the same cleaning logic and operators as the batch jobs.

All three streams filter out the same invalid rows, so only the volume stream quarantines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.sql import exprs
from fundwright.operators import investors, positions
from fundwright.operators.cleaning import clean_transactions
from fundwright.runtime import MeasuredFrame
from fundwright.sources.versions import UpsertTable
from fundwright.streaming.arrivals import (
    BatchChanges,
    StreamingTable,
    start_upsert_stream,
)

VOLUME_SCHEMA = "month_date DATE, transaction_type STRING, transaction_count BIGINT, total_amount_inr BIGINT"
FLOW_SCHEMA = """amfi_code BIGINT, transaction_date DATE, transaction_count BIGINT, purchases_inr BIGINT,
                 redemptions_inr BIGINT, net_inflow_inr BIGINT, nav DOUBLE, net_units DOUBLE"""
STREAK_SCHEMA = "investor_id STRING, streak_start DATE, streak_end DATE, instalments BIGINT, total_amount_inr BIGINT"

# Column pruning does not cross the `foreachBatch` boundary, so these columns are selected before it.
_REQUIRED_COLUMNS = (
    "investor_id",
    "amfi_code",
    "transaction_date",
    "transaction_type",
    "amount_inr",
)


def _merge_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("month_date", "transaction_type").agg(
        *exprs(
            "sum(transaction_count) AS transaction_count",
            "sum(total_amount_inr) AS total_amount_inr",
        )
    )


def volume_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the target table of `track_monthly_volume`."""
    return UpsertTable(spark, table_dir, VOLUME_SCHEMA, _merge_volumes)


def track_monthly_volume(
    raw: DataFrame, table_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain transaction counts and amounts by month and type. Late rows count toward their transaction month."""

    def compute_changes(batch_df: DataFrame) -> BatchChanges:
        cleaned = clean_transactions(batch_df)
        return BatchChanges(
            investors.monthly_volume_by_type(cleaned.rows), cleaned.rejects
        )

    return start_upsert_stream(
        raw, volume_table(raw.sparkSession, table_dir), compute_changes, every
    )


def flow_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the target table of `track_scheme_flows`."""
    return UpsertTable(spark, table_dir, FLOW_SCHEMA, positions.merge_scheme_flows)


def track_scheme_flows(
    raw: DataFrame, prices: MeasuredFrame, table_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain daily cash and unit flows for each scheme, priced against the static `prices` lookup."""
    table = flow_table(raw.sparkSession, table_dir)
    valid_df = clean_transactions(raw).rows.select(*_REQUIRED_COLUMNS)
    return start_upsert_stream(
        valid_df,
        table,
        lambda batch_df: BatchChanges(positions.scheme_flows(batch_df, prices)),
        every,
    )


def streak_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the target table of `track_sip_streaks`."""
    return UpsertTable(spark, table_dir, STREAK_SCHEMA, investors.merge_streaks)


def track_sip_streaks(
    raw: DataFrame, table_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain each investor's streaks of consecutive SIP instalments. A late-arriving row can merge two streaks."""
    table = streak_table(raw.sparkSession, table_dir)
    valid_df = clean_transactions(raw).rows.select(*_REQUIRED_COLUMNS)
    return start_upsert_stream(
        valid_df,
        table,
        lambda batch_df: BatchChanges(investors.sip_streaks(batch_df)),
        every,
    )
