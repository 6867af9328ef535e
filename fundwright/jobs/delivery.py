"""Ingest and validate one dataset's CSV delivery, reconciling input and output record counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundwright.errors import SourceError
from fundwright.jobs.outputs import row_counts, write_tables
from fundwright.operators.cleaning import CLEANERS
from fundwright.runtime import scratch_folder
from fundwright.sources.csv_files import read_raw_csv
from fundwright.sources.parquet_files import write_table
from fundwright.sources.schemas import EXTRACTS


@dataclass(frozen=True)
class ValidatedDelivery:
    """The accepted and quarantined tables of a validated delivery, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_delivery(
    spark: SparkSession,
    path: str,
    dataset: str,
    output_dir: str,
    *,
    strict: bool = False,
) -> ValidatedDelivery:
    """Split the CSV file, or folder of files, at `path` into `accepted` and `quarantined` in `output_dir`.

    Accepted records are typed and keep their undeclared columns as strings; duplicate keys are not
    resolved here. All other records keep their raw values and get a `reject_reason`. Empty strings are
    read as null. Strict mode fails on a malformed record or an unparseable value before any output is
    written. The row counts of the two written tables must sum to the record count taken from the lines
    of the source files.
    """
    if dataset not in EXTRACTS:
        raise SourceError(
            f"Unknown dataset {dataset!r}; choose from {', '.join(EXTRACTS)}"
        )
    schema = EXTRACTS[dataset]
    raw_csv = read_raw_csv(spark, path, schema, empty_is_null=True)
    with scratch_folder(spark, "parsed") as staging_dir:
        cleaned = CLEANERS[dataset](write_table(raw_csv.rows, staging_dir, dataset))
        if strict:
            cleaned.screening.enforce(also=["bad_number"])
        builders = {
            "accepted": lambda: schema.with_undeclared(cleaned.accepted),
            "quarantined": lambda: schema.with_undeclared(cleaned.screening.rejects()),
        }
        outputs = write_tables(spark, builders, output_dir)
    raw_csv.census.reconcile(dataset, sum(row_counts(outputs).values()))
    return ValidatedDelivery(**outputs)
