"""Streaming queries that process all available input files and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.runtime import new_folder
from fundwright.sources.raw import RawSources
from fundwright.streaming import prices, transactions
from fundwright.streaming.arrivals import read_raw_stream
from fundwright.tables import read_tables


def _read_source_stream(
    spark: SparkSession, source_dir: str, dataset: str
) -> DataFrame:
    return read_raw_stream(spark, dataset, RawSources(spark, source_dir).path(dataset))


def stream_nav_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming NAV records into the observed price table, applying corrections and withdrawals."""
    raw_stream = _read_source_stream(spark, source_dir, "nav_history")
    return prices.upsert_nav(
        raw_stream, output_dir or new_folder(spark, "nav")
    ).finish()


def stream_feed_quotes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest quote per scheme from the stream of NAV feed responses."""
    quotes = prices.track_quotes(
        _read_source_stream(spark, source_dir, "nav_feed"),
        output_dir or new_folder(spark, "quotes"),
    )
    return quotes.finish().drop("fetched_at")


def stream_monthly_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate monthly volume by type from the transaction stream."""
    raw_stream = _read_source_stream(spark, source_dir, "investor_transactions")
    return transactions.track_monthly_volume(
        raw_stream, output_dir or new_folder(spark, "volume")
    ).finish()


def stream_scheme_flows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily cash and unit flows per scheme, pricing streaming transactions against the NAV history."""
    raw_stream = _read_source_stream(spark, source_dir, "investor_transactions")
    price_arrays_df = read_tables(spark, source_dir).prices
    return transactions.track_scheme_flows(
        raw_stream, price_arrays_df, output_dir or new_folder(spark, "flows")
    ).finish()


def stream_sip_streaks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each investor's streaks of consecutive SIP instalments from the transaction stream."""
    raw_stream = _read_source_stream(spark, source_dir, "investor_transactions")
    return transactions.track_sip_streaks(
        raw_stream, output_dir or new_folder(spark, "streaks")
    ).finish()
