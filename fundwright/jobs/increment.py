"""Incrementally load the price, transaction and AUM fact tables, one delivery at a time.

A delivery is ordered after all earlier ones, as if its rows were appended to their files. Prices are read
and rewritten only for the affected years, and transactions are append-only. A single commit publishes all
tables with the change log and the quarantine, so an interrupted run leaves the previous version intact.

If a full load has been published, the delivery goes through its `src_` tables, date dimension, validation
rules and reports, and the result matches a full reload. In an empty folder it creates a standalone store
of the three fact tables, which has no dimensions and therefore keeps rule violations and orphan rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundwright.errors import DataQualityError, SourceError
from fundwright.functions.sql import quote_identifier
from fundwright.jobs.standing_reports import write_reports
from fundwright.jobs.warehouse import PRICE_SPANS, WarehouseDraft
from fundwright.operators import revisions, star
from fundwright.operators.cleaning import (
    CleaningResult,
    clean_aum,
    clean_transactions,
    latest_nav_versions,
)
from fundwright.operators.frames import union_by_name
from fundwright.operators.timeseries import fill_calendar
from fundwright.runtime import checkpoint, run_concurrently
from fundwright.sources.raw import RawSources
from fundwright.sources.schemas import EXTRACTS, FILE_ORDER
from fundwright.sources.snapshots import Part, Snapshot, concurrent_output_writers

CHANGE_SCHEMA = "table_name STRING, entity STRING, date_key INT, change_type STRING, old_value DOUBLE, new_value DOUBLE"


class _IncrementalUpdate:
    """Merges one delivery's cleaned rows into the fact tables of `draft`."""

    def __init__(self, draft: WarehouseDraft):
        self._draft = draft
        self._is_loaded = draft.is_loaded
        self._schemes = draft.stored_schemes() if self._is_loaded else None

    def prices(self, incoming_df: DataFrame) -> None:
        draft = self._draft
        name = self._unchecked("fact_nav")
        if name in draft.tables:
            incoming_df = checkpoint(incoming_df)
            affected_years = revisions.touched_years(
                draft.table(PRICE_SPANS), incoming_df
            )
            revised_df = revisions.revise_prices(
                draft.table(name, affected_years), incoming_df
            )
            unchanged_spans = [
                draft.table(PRICE_SPANS).filter(~col("year").isin(affected_years))
            ]
        else:
            affected_years, revised_df, unchanged_spans = (
                [],
                fill_calendar(incoming_df.filter("nav > 0")),
                [],
            )
        self._write(
            "fact_nav", revised_df, keep=lambda part: part.year not in affected_years
        )
        draft.write(
            PRICE_SPANS,
            union_by_name(
                [
                    *unchanged_spans,
                    revisions.price_spans(draft.read(name, draft.added(name))),
                ]
            ),
        )

    def transactions(self, incoming_df: DataFrame) -> None:
        id_offset = sum(part.rows for part in self._draft.parts("fact_transactions"))

        def assign_transaction_ids(df: DataFrame) -> DataFrame:
            return star.fact_transactions(df).withColumn(
                "transaction_id", col("transaction_id") + id_offset
            )

        self._write(
            "fact_transactions",
            incoming_df,
            keep=lambda part: True,
            build=assign_transaction_ids,
        )

    def asset_reports(self, incoming_df: DataFrame) -> None:
        """Upsert AUM reports. The table is fully rewritten, as it has only a few rows per fund house and year."""
        if (name := self._unchecked("fact_aum")) in self._draft.tables:
            unchanged_df = self._draft.table(name).join(
                incoming_df, ["date_key", "fund_house"], "left_anti"
            )
            incoming_df = union_by_name([unchanged_df, incoming_df])
        self._write("fact_aum", incoming_df, keep=lambda part: False)

    def _unchecked(self, fact: str) -> str:
        """Return the name of the table that holds all rows of a fact, including those that fail validation."""
        return f"src_{FACTS[fact].dataset}" if self._is_loaded else fact

    def _write(
        self,
        fact: str,
        df: DataFrame,
        keep: Callable[[Part], bool],
        build: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        draft, dataset = self._draft, FACTS[fact].dataset
        retained_parts = filter(keep, draft.parts(fact))
        if self._is_loaded:
            draft.write(
                f"src_{dataset}", df, keep=filter(keep, draft.parts(f"src_{dataset}"))
            )
            draft.write_checked(
                fact,
                build(draft.new_source_rows(dataset)),
                self._schemes,
                keep=retained_parts,
            )
        else:
            draft.write(
                fact,
                build(EXTRACTS[dataset].without_undeclared(df)),
                keep=retained_parts,
            )


def _clean_delivered_prices(raw: DataFrame) -> CleaningResult:
    """Keep the latest price per scheme and date. Withdrawals are not rejected, as they must update stored prices."""
    latest = latest_nav_versions(raw, by_scheme=True)
    return replace(latest, kept=latest.kept.drop(FILE_ORDER, "versions"))


@dataclass(frozen=True)
class _FactSpec:
    """A fact table definition. `entity` and `date_key` form the row key; `value` is the measure in the change log."""

    dataset: str
    clean: Callable[[DataFrame], CleaningResult]
    update: Callable[[_IncrementalUpdate, DataFrame], None]
    entity: str
    value: str


FACTS = {
    "fact_nav": _FactSpec(
        "nav_history",
        _clean_delivered_prices,
        _IncrementalUpdate.prices,
        "amfi_code",
        "nav",
    ),
    "fact_transactions": _FactSpec(
        "investor_transactions",
        clean_transactions,
        _IncrementalUpdate.transactions,
        "transaction_id",
        "amount_inr",
    ),
    "fact_aum": _FactSpec(
        "aum_by_fund_house",
        clean_aum,
        _IncrementalUpdate.asset_reports,
        "fund_house",
        "aum_crore",
    ),
}


class FactStore(Snapshot):
    """The latest published fact tables at `root`, with the change logs and rejects since the last full load, if any."""

    def changes(self) -> DataFrame:
        """Return the change logs of all deliveries."""
        return _read_changes(
            self, (part for name in FACTS for part in self.parts(f"changes_{name}"))
        )

    def quarantined(self, name: str) -> DataFrame:
        """Return a fact's rejected raw rows as strings, with reject reasons. The fact must have had a delivery."""
        return self.table(f"rejects_{name}")


def apply_delivery(
    spark: SparkSession, delivery: str | Mapping[str, DataFrame], warehouse_dir: str
) -> DataFrame:
    """Apply a folder, or mapping, of raw prices, transactions and AUM reports; return the change log.

    Any of the three datasets may be absent. No earlier raw data is read. Each dataset is identified by a
    content hash of its rows, so applying it is idempotent. CSV files are parsed only once.
    """
    raw = RawSources(spark, delivery) if isinstance(delivery, str) else delivery
    datasets = {
        name: spec.dataset for name, spec in FACTS.items() if spec.dataset in raw
    }
    if not datasets:
        raise SourceError(
            f"The delivery has none of {', '.join(spec.dataset for spec in FACTS.values())}"
        )
    with ExitStack() as stack:
        if isinstance(raw, RawSources):
            raw.require(datasets.values())
            raw = stack.enter_context(raw.parsed_once())
        return _commit_delivery(
            spark,
            {name: raw[dataset] for name, dataset in datasets.items()},
            warehouse_dir,
        )


def _commit_delivery(
    spark: SparkSession, raw_by_fact: Mapping[str, DataFrame], warehouse_dir: str
) -> DataFrame:
    """Apply each fact's raw rows in a single commit, skipping datasets that were already applied."""
    draft = WarehouseDraft(spark, warehouse_dir)
    applied_hashes = (draft.version or {}).get("deliveries", [])
    hashes = run_concurrently(
        spark,
        {
            name: partial(_compute_content_hash, name, df)
            for name, df in raw_by_fact.items()
        },
    )
    if pending := {
        name: df
        for name, df in raw_by_fact.items()
        if hashes[name] not in applied_hashes
    }:
        update = _IncrementalUpdate(draft)
        is_loaded = draft.is_loaded
        steps = {
            name: partial(_apply_fact_update, draft, update, name, df)
            for name, df in pending.items()
        }
        if is_loaded:
            conformed = {
                FACTS[name].dataset: EXTRACTS[FACTS[name].dataset].conform(df)
                for name, df in pending.items()
            }
            steps["dim_date"] = partial(
                draft.write,
                "dim_date",
                star.dim_date(conformed, draft.table("dim_date")),
            )
        if "fact_nav" in pending:
            draft.expect_prices(pending["fact_nav"])
        with concurrent_output_writers(spark):
            run_concurrently(spark, steps)
        if is_loaded:
            run_concurrently(
                spark,
                {"checks": draft.verify, "reports": partial(write_reports, draft)},
            )
        draft.commit(deliveries=[*applied_hashes, *(hashes[name] for name in pending)])
    return _read_changes(
        draft, (part for name in pending for part in draft.added(f"changes_{name}"))
    )


def _compute_content_hash(name: str, raw: DataFrame) -> str:
    """Return an order-independent hash of the rows in `raw`.

    Spark's hash skips nulls, so null flags are hashed too. Row hashes are summed so that duplicates don't cancel out.
    """
    null_flags = ", ".join(
        f"{quote_identifier(column)} IS NULL" for column in raw.columns
    )
    count, checksum = raw.selectExpr(
        "count(*)", f"sum(CAST(xxhash64(*, {null_flags}) AS DECIMAL(28, 0)))"
    ).first()
    return f"{name}:{count}:{checksum}"


def _apply_fact_update(
    draft: WarehouseDraft, update: _IncrementalUpdate, name: str, raw: DataFrame
) -> None:
    """Write one fact's rejects, rows and change log, then reconcile the log with the stored row counts."""
    spec = FACTS[name]
    changelog_table = f"changes_{name}"
    cleaned = spec.clean(raw)
    rejects = cleaned.rejects.selectExpr(
        *(f"string({column}) AS {column}" for column in cleaned.rejects.columns)
    )
    draft.write(f"rejects_{name}", rejects, keep=draft.parts(f"rejects_{name}"))
    spec.update(update, EXTRACTS[spec.dataset].with_undeclared(cleaned.kept))

    dropped_parts = draft.dropped(name)
    added_parts = draft.added(name)
    changes = revisions.changed_rows(
        draft.read(name, dropped_parts),
        draft.read(name, added_parts),
        spec.entity,
        spec.value,
    )
    draft.write(
        changelog_table,
        changes.selectExpr(f"'{name}' AS table_name", "*"),
        keep=draft.parts(changelog_table),
    )
    row_delta_expr = (
        "count_if(change_type = 'inserted') - count_if(change_type = 'deleted')"
    )
    logged_delta = (
        draft.read(changelog_table, draft.added(changelog_table))
        .selectExpr(row_delta_expr)
        .first()[0]
    )
    if logged_delta != (
        stored_delta := sum(part.rows for part in added_parts)
        - sum(part.rows for part in dropped_parts)
    ):
        raise DataQualityError(
            f"By its log {name} should have gained {logged_delta} rows, but it has gained {stored_delta}"
        )


def _read_changes(store: Snapshot, parts: Iterable[Part]) -> DataFrame:
    return store.spark.read.schema(CHANGE_SCHEMA).parquet(
        *(f"{store.root}/{part.path}" for part in parts)
    )
