"""Read arriving Parquet files as a stream, and apply each micro-batch to a table exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundwright.runtime import run_concurrently
from fundwright.sources.parquet_files import write_table
from fundwright.sources.schemas import DATASETS
from fundwright.sources.versions import UpsertTable


@dataclass(frozen=True)
class BatchChanges:
    """The output of a micro-batch: one row to upsert per changed key, and the raw rows to quarantine."""

    rows: DataFrame
    rejects: DataFrame | None = None


@dataclass(frozen=True)
class StreamingTable:
    """A target table and the streaming query that writes to it."""

    table: UpsertTable
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def read_raw_stream(
    spark: SparkSession, dataset: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw `dataset` with its declared schema from a Parquet directory or a single file."""
    reader = spark.readStream.schema(DATASETS[dataset].ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob matching only `path` also works for a single file.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


def start_upsert_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    compute_changes: Callable[[DataFrame], BatchChanges],
    every: str | None = None,
) -> StreamingTable:
    """Start a query that upserts `stream_df` into `table`.

    `every` is the trigger interval. If it is omitted, the query processes all available data and stops.

    Each batch ID is committed with its rows, so a batch that Spark replays after a restart is skipped if
    it was already applied. No watermark is set, so late data is never dropped.
    """
    spark = stream_df.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.root} holds batch {last_batch_id}, but its checkpoint is back at {batch_id}"
            )
        if batch_id == last_batch_id:
            # An upstream stateful operator only commits its state once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = compute_changes(batch_df)
        write_tasks = {"rows": lambda: table.prepare(changes.rows, batch_id)}
        if changes.rejects is not None:
            write_tasks["rejects"] = lambda: write_table(
                changes.rejects, f"{table.root}/quarantine", f"batch={batch_id}"
            )
        table.commit(run_concurrently(spark, write_tasks)["rows"])

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{table.root}/_stream"
    )
    return StreamingTable(table, writer.trigger(**trigger).start())
