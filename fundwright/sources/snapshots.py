"""Multi-table snapshots that are committed atomically, with each table stored as a list of Parquet directories.

A new version references unchanged directories alongside newly written ones, so only changed data is written.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fundwright.errors import DataQualityError
from fundwright.functions.sql import exprs, quote_identifier
from fundwright.runtime import session_setting
from fundwright.sources.buckets import Buckets
from fundwright.sources.versions import Versions

# Output is partitioned by these columns when they are present. `NO_FAULT` marks accepted rows.
FAULT, YEAR = "_fault", "_year"
NO_FAULT = "none"

_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow at least 32 concurrent file writers per task before Spark falls back to sorting by partition."""
    return session_setting(
        spark,
        _MAX_CONCURRENT_WRITERS,
        str(max(int(spark.conf.get(_MAX_CONCURRENT_WRITERS)), 32)),
    )


@dataclass(frozen=True)
class Part:
    """A data directory of a table, with `path` relative to the root.

    `year` is None unless it is partitioned by year. `fault` is the quarantine reason, or `NO_FAULT` for accepted rows.
    """

    path: str
    rows: int
    year: int | None = None
    fault: str = NO_FAULT


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: its `schema` in Spark's JSON format, its parts and optional bucketing."""

    schema: dict[str, Any]
    parts: tuple[Part, ...]
    buckets: Buckets | None = None

    @classmethod
    def from_json(
        cls, schema: dict[str, Any], parts: list[dict], buckets: dict | None
    ) -> StoredTable:
        return cls(
            schema,
            tuple(Part(**part) for part in parts),
            buckets and Buckets(**buckets),
        )

    @property
    def built_rows(self) -> int:
        return sum(part.rows for part in self.parts)

    @property
    def quarantined_rows(self) -> int:
        return sum(part.rows for part in self.parts if part.fault != NO_FAULT)


class Snapshot:
    """A view of the latest committed tables at `root`, if any, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = Versions(spark, root)
        self.version = self.versions.latest()
        table_metadata = self.version["tables"] if self.version else {}
        self.tables = {
            name: StoredTable.from_json(**table)
            for name, table in table_metadata.items()
        }

    def parts(self, name: str) -> tuple[Part, ...]:
        """Return a table's parts, or an empty tuple if the table does not exist."""
        return self.tables[name].parts if name in self.tables else ()

    def table(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a table's accepted rows. For a table partitioned by year, `years` prunes the partitions read."""
        selected_parts = (
            part for part in self.parts(name) if years is None or part.year in years
        )
        return self.read(
            name, [part for part in selected_parts if part.fault == NO_FAULT]
        )

    def read(self, name: str, parts: Iterable[Part]) -> DataFrame:
        """Read the given `parts` of a table."""
        table = self.tables[name]
        folders = [part.path for part in parts]
        schema = StructType.fromJson(table.schema)
        if table.buckets:
            return table.buckets.read(self.spark, schema, self.root, folders)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


class PendingSnapshot(Snapshot):
    """The next version at `root`, invisible to readers until `commit`.

    It starts from the latest version, or with no tables if `empty` is set.
    """

    def __init__(self, spark: SparkSession, root: str, *, empty: bool = False):
        super().__init__(spark, root)
        if empty:
            self.tables = {}
        self._inherited = {name: table.parts for name, table in self.tables.items()}

    def store(
        self,
        name: str,
        df: DataFrame,
        *,
        keep: Iterable[Part] = (),
        buckets: Buckets | None = None,
    ) -> None:
        """Stage the table `name` as `df` plus the existing parts in `keep`, and verify the written row count.

        An existing table retains its bucketing and column types. Columns missing from either the old or the
        new data are filled with null.
        """
        if name in self.tables:
            df, buckets = (
                _align_to_schema(df, StructType.fromJson(self.tables[name].schema)),
                self.tables[name].buckets,
            )
        partition_columns = [column for column in (FAULT, YEAR) if column in df.columns]
        folder = self.versions.new_folder(self.version)
        observation = Observation()
        observed_df = df.observe(observation, *exprs("count(*) AS rows"))
        path = f"{self.root}/{folder}"
        if buckets:
            buckets.write(observed_df, path, partition_columns)
        else:
            observed_df.write.parquet(path, partitionBy=partition_columns)

        parts = []
        for *values, count in (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .groupBy(*partition_columns)
            .count()
            .collect()
        ):
            partition_spec = dict(zip(partition_columns, values))
            partition_path = "".join(
                f"/{column}={value}" for column, value in partition_spec.items()
            )
            parts.append(
                Part(
                    folder + partition_path,
                    count,
                    partition_spec.get(YEAR),
                    partition_spec.get(FAULT, NO_FAULT),
                )
            )
        # Spark prunes an empty input from the plan together with its observation.
        expected_count = observation.get["rows"] if parts else df.count()
        actual_count = sum(part.rows for part in parts)
        if actual_count != expected_count:
            raise DataQualityError(
                f"{name} should hold {expected_count} new rows but holds {actual_count}"
            )
        self.tables[name] = StoredTable(
            df.drop(*partition_columns).schema.jsonValue(), (*keep, *parts), buckets
        )

    def added(self, name: str) -> list[Part]:
        """Return the accepted parts written by this pending snapshot."""
        return _accepted_parts(self.parts(name), unless=self._inherited.get(name, ()))

    def dropped(self, name: str) -> list[Part]:
        """Return the accepted parts replaced by this pending snapshot."""
        return _accepted_parts(self._inherited.get(name, ()), unless=self.parts(name))

    def commit(self, **metadata: Any) -> None:
        """Commit all tables atomically, recording any `metadata` for the next writer."""
        folders = {
            "/".join(part.path.split("/")[:2])
            for table in self.tables.values()
            for part in table.parts
        }
        tables = {name: asdict(self.tables[name]) for name in sorted(self.tables)}
        self.versions.commit(
            {**metadata, "folders": sorted(folders), "tables": tables},
            after=self.version,
        )


def _accepted_parts(parts: Iterable[Part], unless: Iterable[Part]) -> list[Part]:
    excluded = set(unless)
    return [part for part in parts if part.fault == NO_FAULT and part not in excluded]


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    aligned_columns = (
        expr(quote_identifier(field.name) if field.name in df.columns else "NULL")
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return df.select(
        *aligned_columns,
        *(quote_identifier(name) for name in df.columns if name not in schema.names),
    )
