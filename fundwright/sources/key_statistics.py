"""Key distribution statistics for a source, cached until its files change.

Raw directories are often read-only, so the cache lives in the shared checkpoint directory, where later queries
and applications can reuse it. Entries are keyed by a hash of the source's location, size and modification time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from fundwright.runtime import get_checkpoint_dir
from fundwright.sources.filesystem import FileSystem


@dataclass(frozen=True)
class KeyStatistics:
    """Cardinality and skew of a key column.

    `largest_group` is the row count of the most frequent key. Both it and `distinct_keys` exclude nulls.
    """

    row_count: int
    null_keys: int
    distinct_keys: int
    largest_group: int


def compute_key_statistics(df: DataFrame, key: str) -> KeyStatistics:
    """Compute the distribution statistics of `key` in `df`, scanning only that column."""
    stats_df = (
        df.groupBy(key)
        .count()
        .selectExpr(
            "sum(count)",
            f"sum(IF({key} IS NULL, count, 0))",
            f"count({key})",
            f"max(IF({key} IS NULL, 0, count))",
        )
    )
    return KeyStatistics(*(value or 0 for value in stats_df.collect()[0]))


def cached_key_statistics(df: DataFrame, key: str, path: str) -> KeyStatistics:
    """Return cached `compute_key_statistics` results for `df`, which must be the full table at `path`.

    No Spark job runs while the table's files are unchanged.
    """
    spark = df.sparkSession
    cache_key = hashlib.sha256(
        f"{FileSystem(spark, path).signature(path)} {key}".encode()
    ).hexdigest()
    cache_path = f"{get_checkpoint_dir(spark)}/key-statistics/{cache_key}.json"
    fs = FileSystem(spark, cache_path)
    if fs.exists(cache_path):
        return KeyStatistics(**json.loads(fs.read_bytes(cache_path)))
    stats = compute_key_statistics(df, key)
    temp_path = f"{cache_path}.{uuid.uuid4().hex}"
    fs.write_text(temp_path, json.dumps(asdict(stats)))
    fs.rename_if_absent(temp_path, cache_path)
    return stats
