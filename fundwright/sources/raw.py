"""Read a directory of raw datasets, each stored as `<name>.parquet` or `<number>_<name>.csv`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundwright.errors import SourceError
from fundwright.runtime import run_concurrently, scratch_folder
from fundwright.sources import csv_files
from fundwright.sources.csv_export import csv_export, compression_options_for
from fundwright.sources.csv_records import ControlTotals, read_header
from fundwright.sources.filesystem import FileSystem
from fundwright.sources.key_statistics import KeyStatistics, cached_key_statistics
from fundwright.sources.parquet_files import write_table
from fundwright.sources.schemas import DATASETS, EXTRACTS, MALFORMED


class RawSources:
    """Lazily loads each dataset in `folder` with its declared schema.

    Loading a CSV dataset also records its control totals in `census`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.census: dict[str, ControlTotals] = {}
        self._files = FileSystem(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        has_parquet = self._files.exists(f"{self.folder}/{name}.parquet")
        return has_parquet or name in csv_files.find_csv_tables(self.spark, self.folder)

    def path(self, name: str) -> str:
        """Return the dataset's path, or raise `SourceError` if it is missing."""
        parquet_path = f"{self.folder}/{name}.parquet"
        if self._files.exists(parquet_path):
            return parquet_path
        csv_path = csv_files.find_csv_tables(self.spark, self.folder).get(name)
        if csv_path is None:
            raise SourceError(f"Dataset {name} is missing from {self.folder}")
        return csv_path

    def require(self, names: Iterable[str] = EXTRACTS) -> dict[str, DataFrame]:
        """Load the datasets up front, so a missing table or column fails the job before it writes anything."""
        return run_concurrently(
            self.spark, {name: partial(self.__getitem__, name) for name in names}
        )

    def parsed_into(self, staging_dir: str) -> RawSources:
        """Return a copy of these sources with the loaded CSV datasets materialized as Parquet in `staging_dir`.

        For jobs that make several passes: each CSV is parsed once, and later reads benefit from column
        pruning. Row counts are reconciled against the control totals in `census`.
        """

        def materialize(name: str) -> DataFrame:
            df = write_table(self[name], staging_dir, name)
            self.census[name].reconcile(name, df.count())
            return df

        parsed = copy(self)
        parsed._opened = self._opened | run_concurrently(
            self.spark, {name: partial(materialize, name) for name in self.census}
        )
        return parsed

    @contextmanager
    def parsed_once(self) -> Iterator[RawSources]:
        """Yield the result of `parsed_into`, using a temporary directory scoped to the `with` block."""
        with scratch_folder(self.spark, "parsed") as temp_dir:
            yield self.parsed_into(temp_dir)

    def as_stored(self, name: str) -> DataFrame:
        """Read the dataset with its original column names, for profiling. CSV columns are read as strings."""
        path = self.path(name)
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        return csv_files.read_csv_text(
            self.spark, path, read_header(self.spark, path)
        ).rows.drop(MALFORMED)

    def key_statistics(self, name: str, key: str) -> KeyStatistics:
        """Return the dataset's distribution statistics for `key`, recomputing them only if its files have changed."""
        return cached_key_statistics(self[name], key, self.path(name))

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        if path.endswith(".parquet"):
            return DATASETS[name].conform(self.spark.read.parquet(path))
        table = csv_files.read_raw_csv(self.spark, path, DATASETS[name])
        self.census[name] = table.census
        return table.rows


def land_as_csv(spark: SparkSession, source_dir: str, raw_dir: str) -> None:
    """Export the ten extracts in `source_dir` to `raw_dir` as numbered CSV tables, with values unchanged.

    Large tables are written as gzipped part files.
    """
    sources = RawSources(spark, source_dir)
    tables = run_concurrently(
        spark, {name: partial(sources.as_stored, name) for name in EXTRACTS}
    )
    for name, df in tables.items():
        EXTRACTS[name].conform(df)
    with csv_export(spark, raw_dir) as export:
        write_tasks = {
            name: partial(
                export.write,
                df,
                csv_files.numbered_file_name(name),
                **compression_options_for(spark, sources.path(name)),
            )
            for name, df in tables.items()
        }
        run_concurrently(spark, write_tasks)


def has_csv_extracts(spark: SparkSession, folder: str) -> bool:
    """Return whether any of the ten extracts in `folder` is CSV, in which case the landing step is skipped."""
    return bool(csv_files.find_csv_tables(spark, folder).keys() & EXTRACTS.keys())


@contextmanager
def landed_as_csv(spark: SparkSession, source_dir: str) -> Iterator[str]:
    """Yield `source_dir` if it contains any CSV extracts, otherwise a temporary CSV export of it."""
    if has_csv_extracts(spark, source_dir):
        yield source_dir
        return
    with scratch_folder(spark, "landing") as raw_dir:
        land_as_csv(spark, source_dir, raw_dir)
        yield raw_dir
