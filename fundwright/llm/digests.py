"""Checksums for texts that are split across multiple rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = pa.schema({"key": pa.int64(), "sha256": pa.string()})


def hash_lines(parts: DataFrame) -> DataFrame:
    """Compute the `sha256` of each BIGINT `key`'s `lines`, ordered by `part` and joined with newlines.

    A part flagged `whole` is hashed before the shuffle. SHA-256 is sequential, so the other parts of a key
    are shuffled to a single task, which streams them rather than holding them all in memory.
    """
    prehashed = parts.selectExpr(
        "bigint(key) AS key",
        "IF(whole, sha2(array_join(lines, '\\n'), 256), NULL) AS sha256",
        "IF(whole OR size(lines) = 0, NULL, binary(array_join(lines, '\\n'))) AS text",
        "part",
    )
    sorted_parts = (
        prehashed.repartition("key").sortWithinPartitions("key", "part").drop("part")
    )
    return sorted_parts.mapInArrow(_hash_sorted_groups, "key BIGINT, sha256 STRING")


def _hash_sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = ((key, _hash_parts(group)) for key, group in groupby(rows, itemgetter(0)))
    for chunk in batched(digests, 10_000):
        yield pa.record_batch(list(zip(*chunk)), schema=_SCHEMA)


def _hash_parts(parts: Iterable[tuple[int, str | None, bytes | None]]) -> str:
    hasher, separator = hashlib.sha256(), b""
    for _, precomputed_digest, text in parts:
        if precomputed_digest:
            return precomputed_digest
        if text is not None:
            hasher.update(separator + text)
            separator = b"\n"
    return hasher.hexdigest()
