"""Jobs that turn landed price service responses into per-scheme extracts and merge them into the price history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from fundwright.errors import MAX_EXAMPLES
from fundwright.operators import feed
from fundwright.runtime import checkpoint, run_concurrently, parallelism
from fundwright.sources.csv_export import WRITE_OPTIONS
from fundwright.sources.csv_files import read_csv
from fundwright.sources.parquet_files import append_new_rows, write_table
from fundwright.sources.versions import UpsertTable

log = logging.getLogger(__name__)

EXTRACT_SCHEMA = """scheme_code BIGINT, record_no INT, requested_scheme_name STRING, scheme_name STRING,
                    nav_date STRING, nav STRING"""
PRICE_SCHEMA = "amfi_code BIGINT, nav_date DATE, nav DOUBLE, fetched_at TIMESTAMP, fetch_id BIGINT, record_no INT"


def _parse_and_cache(raw_responses: DataFrame) -> DataFrame:
    """Parse and checkpoint responses for reuse across outputs. Only rejected responses keep their raw payload."""
    responses = feed.parse_responses(raw_responses)
    return checkpoint(
        responses.selectExpr(
            "* EXCEPT (payload)", "IF(status = 'ok', NULL, payload) AS payload"
        )
    )


def _warn_on_name_mismatch(responses: DataFrame, output_dir: str) -> None:
    mismatches = (
        feed.feed_audit(responses)
        .filter("name_warning")
        .select("fetch_id", "requested_code", "scheme_name")
    )
    examples = (
        write_table(mismatches, output_dir, "name_warnings")
        .drop("fetch_id")
        .take(MAX_EXAMPLES)
    )
    if examples:
        log.warning(
            "Returned names differ from the requested ones, for example (scheme: name) %s",
            dict(examples),
        )


def write_extracts(
    spark: SparkSession, raw_responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write each scheme's latest valid response to `<output_dir>/extracts/scheme=<code>/*.csv`.

    Existing extracts are left unchanged for schemes that are absent from `raw_responses` or have only
    rejected responses. Rejected responses are written to `quarantine/responses` and name mismatches to
    `name_warnings`. Returns the rows written.
    """
    responses = _parse_and_cache(raw_responses)
    records = feed.latest_extracts(responses)

    def write_scheme_partitions() -> None:
        # Write cost depends on the number of files, so small data must not be coalesced into a few tasks.
        (
            records.selectExpr("*", "scheme_code AS scheme")
            .repartition(parallelism(spark), xxhash64("scheme"))
            .sortWithinPartitions("scheme", "record_no")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS)
            .partitionBy("scheme")
            .csv(f"{output_dir}/extracts")
        )

    steps = {
        "extracts": write_scheme_partitions,
        "quarantine": lambda: write_table(
            feed.rejected_responses(responses), f"{output_dir}/quarantine", "responses"
        ),
        "names": lambda: _warn_on_name_mismatch(responses, output_dir),
    }
    run_concurrently(spark, steps)
    return records


def read_extracts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all extracts that `write_extracts` has written to `output_dir`."""
    return read_csv(spark, f"{output_dir}/extracts", EXTRACT_SCHEMA).drop("scheme")


def price_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the price history table. Each price records its source fetch, if any; withdrawn prices are null."""
    return UpsertTable(spark, table_dir, PRICE_SCHEMA, feed.newest_prices)


def merge_feed(
    spark: SparkSession, history: DataFrame, raw_responses: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert fetched prices into the table at `table_dir`; return the merge action for each price.

    The same commit syncs the table with `history`, the full set of observed prices, applying additions,
    corrections and withdrawals. The latest fetch always takes precedence, so feeds can be replayed or
    merged out of order, and an interrupted merge is safe to rerun. Rejected responses and records are
    appended to those of earlier merges in `<table_dir>/quarantine`.
    """
    table = price_table(spark, table_dir)
    existing_prices = table.read()

    def process_responses() -> DataFrame:
        responses = _parse_and_cache(raw_responses)
        records = feed.validate_records(responses)
        quarantine_dir = f"{table_dir}/quarantine"
        steps = {
            "prices": lambda: checkpoint(feed.newest_prices(records.valid())),
            "responses": lambda: append_new_rows(
                feed.rejected_responses(responses),
                quarantine_dir,
                "responses",
                ["fetch_id"],
            ),
            "records": lambda: append_new_rows(
                records.rejects().distinct(),
                quarantine_dir,
                "records",
                ["fetch_id", "record_no"],
            ),
        }
        return run_concurrently(spark, steps)["prices"]

    steps = {
        "revised": lambda: checkpoint(feed.history_changes(history, existing_prices)),
        "prices": process_responses,
    }
    revised_prices, fetched_prices = run_concurrently(spark, steps).values()
    table.upsert(feed.newest_prices(revised_prices.unionByName(fetched_prices)))
    return feed.merge_report(
        feed.newest_prices(existing_prices.unionByName(revised_prices)).filter(
            "nav IS NOT NULL"
        ),
        fetched_prices,
    )
