"""Tests that streams match batch results regardless of micro-batch boundaries or worst-case interruptions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fundwright.streaming import prices, transactions
from fundwright.streaming.arrivals import read_raw_stream
from tests.helpers import frame, raw_table, rows
from tests.sample_data import transaction

STREAMS = {
    "stream_nav_upsert": ("nav_history", prices.upsert_nav),
    "stream_feed_quotes": ("nav_feed", prices.track_quotes),
    "stream_monthly_volume": (
        "investor_transactions",
        transactions.track_monthly_volume,
    ),
    "stream_scheme_flows": ("investor_transactions", transactions.track_scheme_flows),
    "stream_sip_streaks": ("investor_transactions", transactions.track_sip_streaks),
}


def test_late_arriving_instalment_merges_two_streaks_in_running_stream(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_raw_stream(spark, "investor_transactions", str(input_dir))
    stream = transactions.track_sip_streaks(
        stream_df, str(tmp_path / "table"), every="100 milliseconds"
    )

    def ingest_and_read_streaks(filename, *dates):
        pq.write_table(
            raw_table(
                "investor_transactions",
                [transaction("A", txn_date) for txn_date in dates],
            ),
            tmp_path / filename,
        )
        (input_dir / filename).hardlink_to(tmp_path / filename)
        stream.query.processAllAvailable()
        return rows(stream.table.read(), "instalments")

    try:
        assert ingest_and_read_streaks("first.parquet", "2024-01-01", "2024-03-01") == [
            (1,),
            (1,),
        ]
        assert ingest_and_read_streaks("late.parquet", "2024-02-01") == [(3,)]
    finally:
        stream.query.stop()


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, tidy_dir, tmp_path):
    table = transactions.volume_table(spark, str(tmp_path))
    table.commit(
        table.prepare(frame(spark, transactions.VOLUME_SCHEMA, []), batch_id=7)
    )
    stream_df = read_raw_stream(
        spark, "investor_transactions", f"{tidy_dir}/investor_transactions.parquet"
    )
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        transactions.track_monthly_volume(stream_df, str(tmp_path)).finish()
