"""Parquet writers. Tables are never overwritten in place, so a failed rerun leaves the previous output intact."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundwright.sources.exports import has_any_table, replacing
from fundwright.sources.filesystem import FileSystem


@contextmanager
def output_folder(
    spark: SparkSession, folder: str, names: Collection[str]
) -> Iterator[str]:
    """Yield the directory to write the tables `names` to.

    This is `folder` if none of them exist yet. Otherwise it is a staging directory whose tables are
    swapped into `folder` together on exit.
    """
    if not has_any_table(spark, folder, names):
        yield folder
        return
    with replacing(spark, folder) as staging_dir:
        yield staging_dir
    for name in names:
        spark.catalog.refreshByPath(f"{folder}/{name}")


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or replace the table `name` in `folder`, and return a DataFrame backed by the written files."""
    with output_folder(frame.sparkSession, folder, [name]) as target_dir:
        frame.write.parquet(f"{target_dir}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def append_new_rows(
    frame: DataFrame, folder: str, name: str, key_columns: list[str]
) -> None:
    """Append only the rows whose key is not already in the table `name` in `folder`, so reruns are idempotent."""
    spark = frame.sparkSession
    path = f"{folder}/{name}"
    if FileSystem(spark, path).exists(path):
        frame = frame.join(
            spark.read.schema(frame.schema).parquet(path), key_columns, "left_anti"
        ).select(*frame.columns)
    frame.write.mode("append").parquet(path)
