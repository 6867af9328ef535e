"""Convert text between Arrow and NumPy in batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundwright.runtime import session_setting

ArrowBatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A task holds several copies of its batch, in the JVM and in Python, so limit text batches to 4 MB.
SMALL_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def small_batch_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply `SMALL_BATCH_CONF` to the jobs that run within a `with` block."""
    return session_setting(spark, *SMALL_BATCH_CONF)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return `df` with `SMALL_BATCH_CONF` applied whenever it is computed, without affecting other DataFrames.

    Spark reads the setting from the DataFrame's session. If that session has a different value, the DataFrame
    is rebound to a new session, which shares the cluster and the other settings but not the temporary views.
    """
    spark, (key, value) = df.sparkSession, SMALL_BATCH_CONF
    if spark.conf.get(key) == value:
        return df
    new_session = spark.newSession()
    view_name = f"handed_{uuid.uuid4().hex}"
    for setting in (
        spark.conf.getAll | {key: value}
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(*setting)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_memory_release(func: ArrowBatchFunction) -> ArrowBatchFunction:
    """Wrap `func` to release unused Arrow memory when it ends, as Spark keeps idle Python workers for later stages."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode binary values to strings, replacing invalid UTF-8 with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their offsets: each value's start, then the last value's end."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over the raw bytes of `items`, with one value per pair of adjacent `offsets`."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * items.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(items)],
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` of up to `max_bytes` each. An oversized value gets its own slice."""
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values[start:stop]
        start = stop
