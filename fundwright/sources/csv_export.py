"""Write CSV tables atomically, so an interrupted export leaves the previous tables intact. See `exports`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundwright.runtime import GZIP_LEVEL
from fundwright.sources.exports import replacing
from fundwright.sources.filesystem import FileSystem

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**DIALECT, "lineSep": "\n"}

PLAIN_CSV_BYTES = "spark.fundwright.plainCsvBytes"
# Gzip is not splittable, so keep each part file small enough for one task.
RECORDS_PER_PART = 1 << 18


def compression_options_for(spark: SparkSession, source_path: str) -> dict[str, object]:
    """Return CSV write options that enable gzip part files if the input at `source_path` is large."""
    if FileSystem(spark, source_path).size(source_path) <= int(
        spark.conf.get(PLAIN_CSV_BYTES, str(16 << 20))
    ):
        return {}
    level = spark.conf.get(GZIP_LEVEL, "BEST_SPEED")
    return {
        "compression": "gzip",
        GZIP_LEVEL: level,
        "maxRecordsPerFile": RECORDS_PER_PART,
    }


class CsvExport:
    """Stages CSV tables, which readers don't see until the export commits."""

    def __init__(self, staging_dir: str):
        self._staging = staging_dir

    def write(self, df: DataFrame, file_name: str, **options: object) -> str:
        """Stage `df` as `file_name` and return its staging path, which is valid until the export ends.

        Dates are written as yyyy-MM-dd. If `df` is sorted, reading the part files in name order preserves the sort.
        """
        path = f"{self._staging}/{file_name}"
        df.write.options(**WRITE_OPTIONS, **options).csv(path)
        return path


@contextmanager
def csv_export(spark: SparkSession, folder: str) -> Iterator[CsvExport]:
    """Publish all tables written in the `with` block to `folder`, or none if the block raises."""
    with replacing(spark, folder) as staging_dir:
        yield CsvExport(staging_dir)


def write_csv(df: DataFrame, folder: str, file_name: str, **options: object) -> str:
    """Atomically overwrite the table `file_name` in `folder` and return its path."""
    with csv_export(df.sparkSession, folder) as export:
        export.write(df, file_name, **options)
    return f"{folder}/{file_name}"
