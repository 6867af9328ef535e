"""Session settings, shared scratch space and checkpoints.

Intermediate results are written to `spark.checkpoint.dir`, which every executor can access, so
they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fundwright.functions.sql import exprs, quote_identifier
from fundwright.sources.filesystem import FileSystem
from fundwright.sources.parquet_files import write_table

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.fundwright.rowsPerTask"
BROADCAST_BYTES = "spark.fundwright.broadcastBytes"
PRICE_BUCKETS = "spark.fundwright.priceBuckets"
GZIP_LEVEL = "zlib.compress.level"

_DISK_SAVING_SETTINGS = {
    # Without this, shuffle files stay on disk until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Parquet v2 delta-encodes ascending ids and file positions.
    "parquet.writer.version": "v2",
    GZIP_LEVEL: "FOUR",
}

_BYTES_PER_CELL = 16
_PRICES_PER_BUCKET = 1_500_000
_checkpoint_setup_lock = threading.Lock()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows one task may sort for a global rank or an exact percentile."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes. Defaults to -1 if auto-broadcast is disabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(BROADCAST_BYTES, "-1" if broadcast_disabled else str(64 << 20))
    )


def price_buckets(spark: SparkSession, price_count: int = 0) -> int:
    """Return the bucket count for stored prices, which is also the task count for later per-scheme processing.

    Defaults to one bucket per core, scaled up with `price_count` to keep each bucket small.
    """
    cores = spark.sparkContext.defaultParallelism
    return int(
        spark.conf.get(
            PRICE_BUCKETS,
            str(cores * (price_count // (cores * _PRICES_PER_BUCKET) + 1)),
        )
    )


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for work that is more expensive than its size in bytes suggests."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage within a `with` block by compressing output and removing shuffle files after each action.

    Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _DISK_SAVING_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _DISK_SAVING_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one, removed at exit."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fundwright-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the `with` block exits."""
    scratch_dir = new_folder(spark, label)
    fs = FileSystem(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    try:
        yield scratch_dir
    finally:
        fs.hadoop.delete(fs.path(scratch_dir), True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count, estimated size and any requested metrics (`figures`)."""

    frame: DataFrame
    rows: int
    bytes: int
    figures: Mapping[str, Any]

    def compact(self) -> DataFrame:
        """Coalesce the DataFrame to a partition count that fits its row count, for repeated reads."""
        return self.frame.coalesce(
            self.rows // rows_per_task(self.frame.sparkSession) + 1
        )


def checkpoint_with_stats(frame: DataFrame, *figures: str) -> MeasuredFrame:
    """Checkpoint `frame`, computing its size and the aliased aggregates in `figures` in the same pass."""
    return _materialize_with_stats(frame, figures, checkpoint)


@contextmanager
def staged(frame: DataFrame, *figures: str) -> Iterator[MeasuredFrame]:
    """Like `checkpoint_with_stats`, but write temporary Parquet, which is much cheaper to reread for large data.

    The files are deleted when the `with` block exits.
    """
    with scratch_folder(frame.sparkSession, "staged") as staging_dir:
        yield _materialize_with_stats(
            frame, figures, lambda df: write_table(df, staging_dir, "rows")
        )


def _materialize_with_stats(
    frame: DataFrame,
    figures: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> MeasuredFrame:
    size_exprs = (
        _variable_size_sql(quote_identifier(field.name), field.dataType)
        for field in frame.schema
    )
    row_bytes = " + ".join(
        [f"{_BYTES_PER_CELL * len(frame.columns)}L", *filter(None, size_exprs)]
    )
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            *exprs("count(*) AS _rows", f"sum({row_bytes}) AS _bytes", *figures),
        )
    )
    metrics = dict(observation.get)
    return MeasuredFrame(
        materialized_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def _variable_size_sql(column: str, data_type: DataType) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * coalesce(array_size({column}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"2L * coalesce(octet_length(to_json({column})), 0)"
    return None


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in input order, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
