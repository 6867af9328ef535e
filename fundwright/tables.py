"""Cleaned input tables for the analyses, built from raw sources or read from the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from fundwright.errors import SourceError
from fundwright.operators import industry, investors, portfolios, risk
from fundwright.operators.cleaning import CLEANERS, CleaningResult, clean_nav
from fundwright.operators.frames import with_reusable_shuffle
from fundwright.operators.market import align_to_market, index_returns
from fundwright.operators.scorecard import fund_metrics, scorecard
from fundwright.operators.timeseries import (
    daily_returns,
    fill_calendar,
    build_price_arrays,
)
from fundwright.runtime import (
    MeasuredFrame,
    run_concurrently,
    checkpoint_with_stats,
    staged,
)
from fundwright.sources.parquet_files import write_table
from fundwright.sources.raw import RawSources
from fundwright.sources.schemas import EXTRACTS, UNDECLARED

# Join keys for reattaching undeclared columns to datasets that are rebuilt from their cleaned rows.
_REBUILD_KEYS = {
    "nav_history": ["amfi_code", "nav_date"],
    "benchmark_indices": ["index_name", "close_date"],
}


class FundTables:
    """Cleaned tables and derived results shared across analyses. Each is built lazily on first access.

    `price_tasks` sets the number of tasks used to clean the NAV history; see `clean_nav`.
    """

    has_bucketed_prices = False

    def __init__(
        self,
        spark: SparkSession,
        raw: RawSources | Mapping[str, DataFrame],
        *,
        strict: bool = False,
        price_tasks: int | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self._strict = strict
        self._price_tasks = price_tasks
        self._cleaned: dict[str, CleaningResult] = {}

    def cleaned(self, dataset: str) -> CleaningResult:
        """Return the memoized cleaning result for a raw dataset, including its rejected rows."""
        if dataset not in self._cleaned:
            cleaner = CLEANERS[dataset]
            if dataset == "nav_history" and isinstance(self.raw, RawSources):
                max_scheme_rows = self.raw.key_statistics(
                    dataset, "amfi_code"
                ).largest_group
                cleaner = partial(
                    cleaner, largest_scheme=max_scheme_rows, tasks=self._price_tasks
                )
            self._cleaned[dataset] = cleaner(self.raw[dataset], strict=self._strict)
        return self._cleaned[dataset]

    def quarantine(self, dataset: str, output_dir: str) -> int | None:
        """Write a dataset's invalid rows to `output_dir`, each with its rejection reason.

        For CSV sources, return the number of rejected rows, or raise `DataQualityError` if the
        valid and rejected counts do not add up to the source record count. Otherwise return None.
        """
        validation = self.cleaned(dataset).screening
        if not isinstance(self.raw, RawSources) or dataset not in self.raw.census:
            write_table(validation.rejects(), output_dir, dataset)
            return None
        observation = Observation()
        rejected_count = write_table(
            validation.rejects(observation), output_dir, dataset
        ).count()
        self.raw.census[dataset].reconcile(
            dataset, observation.get["passed"] + rejected_count
        )
        return rejected_count

    def require(self, datasets: Iterable[str] = EXTRACTS) -> None:
        """Open the datasets eagerly to fail fast if one is missing or, in strict mode, invalid."""
        run_concurrently(
            self.spark, {dataset: partial(self.rows, dataset) for dataset in datasets}
        )

    def rows(self, dataset: str) -> DataFrame:
        """Return the cleaned rows of a dataset."""
        return self.cleaned(dataset).rows

    def processed(self, dataset: str) -> DataFrame:
        """Return a dataset in its stored form, with NAV calendar gaps filled and index returns added."""
        if dataset == "nav_history":
            return fill_calendar(self.nav)
        return (
            index_returns(self.closes)
            if dataset == "benchmark_indices"
            else self.rows(dataset)
        )

    def exported(self, dataset: str) -> DataFrame:
        """Return `processed` with the source's undeclared columns appended. These are null on filled dates."""
        df = self.cleaned(dataset).kept
        if UNDECLARED not in df.columns:
            return self.processed(dataset)
        if join_keys := _REBUILD_KEYS.get(dataset):
            df = self.processed(dataset).join(
                df.select(*join_keys, UNDECLARED), join_keys, "left"
            )
        return EXTRACTS[dataset].with_undeclared(df)

    def nav_of(self, amfi_codes: Sequence[int]) -> DataFrame:
        """Return the observed NAVs of the given schemes, filtering first so that no others are processed."""
        return clean_nav(
            self.raw["nav_history"].filter(col("amfi_code").isin(list(amfi_codes)))
        ).rows

    def scorecard_and_metrics(self) -> tuple[DataFrame, DataFrame]:
        """Return the scorecard and metrics so that a plan using both aligns prices and computes metrics once."""
        if "scorecard" in vars(self):
            return self.scorecard, self.metrics
        metrics = with_reusable_shuffle(self.metrics, "amfi_code")
        return scorecard(metrics, rows=self.scheme_count), metrics

    @contextmanager
    def cleaned_once(self, dataset: str, *columns: str) -> Iterator[DataFrame]:
        """Materialize the given cleaned columns for reuse by several outputs within a `with` block."""
        with staged(self.rows(dataset).select(*columns)) as materialized:
            yield materialized.frame

    @cached_property
    def funds(self) -> DataFrame:
        """The schemes in the fund master."""
        return self.rows("fund_master")

    @cached_property
    def nav(self) -> DataFrame:
        """Observed NAVs, excluding filled dates."""
        return self.rows("nav_history")

    @cached_property
    def daily_nav(self) -> DataFrame:
        """NAVs for every calendar day."""
        return self.processed("nav_history")

    @cached_property
    def aum(self) -> DataFrame:
        """Assets under management per fund house and reporting date."""
        return self.rows("aum_by_fund_house")

    @cached_property
    def sip_months(self) -> DataFrame:
        """Monthly industry SIP figures."""
        return self.rows("monthly_sip_inflows")

    @cached_property
    def category_flows(self) -> DataFrame:
        """Industry net inflows by month and category."""
        return self.rows("category_inflows")

    @cached_property
    def folio_months(self) -> DataFrame:
        """Monthly industry folio counts."""
        return self.rows("industry_folio_count")

    @cached_property
    def performance(self) -> DataFrame:
        """Vendor-reported performance metrics per scheme."""
        return self.rows("scheme_performance")

    @cached_property
    def transactions(self) -> DataFrame:
        """Valid purchases and redemptions."""
        return self.rows("investor_transactions")

    @cached_property
    def holdings(self) -> DataFrame:
        """Stock holdings by scheme and date."""
        return self.rows("portfolio_holdings")

    @cached_property
    def closes(self) -> DataFrame:
        """One closing value per index and date."""
        return self.rows("benchmark_indices")

    @cached_property
    def returns(self) -> DataFrame:
        """Returns between consecutive observed NAVs, used as input to the risk metrics."""
        return daily_returns(self.nav)

    @cached_property
    def aligned(self) -> DataFrame:
        """Prices and returns aligned to market dates, used as input to the performance metrics."""
        self.require(["nav_history", "fund_master", "benchmark_indices"])
        return align_to_market(self.nav, self.funds, self.closes)

    @cached_property
    def prices(self) -> MeasuredFrame:
        """Checkpointed daily price arrays for each scheme, used to price transactions."""
        return checkpoint_with_stats(build_price_arrays(self.nav))

    @cached_property
    def scheme_count(self) -> int:
        """The number of schemes in the fund master, which determines the ranking strategy."""
        return self.funds.count()

    @cached_property
    def metrics(self) -> DataFrame:
        """Performance metrics for every scheme in the fund master."""
        return fund_metrics(self.aligned, self.funds)

    @cached_property
    def scorecard(self) -> DataFrame:
        """Scores and ranks of the comparable schemes."""
        return scorecard(self.metrics, rows=self.scheme_count)

    @cached_property
    def value_at_risk(self) -> DataFrame:
        """Daily 95% value at risk and tail loss per scheme."""
        return risk.value_at_risk(self.returns)

    @cached_property
    def risk_report(self) -> DataFrame:
        """`value_at_risk` enriched with the vendor's scheme names and risk grades."""
        return risk.risk_report(self.returns, self.performance)

    @cached_property
    def sector_hhi(self) -> DataFrame:
        """Sector concentration (Herfindahl-Hirschman index) per equity scheme."""
        return portfolios.sector_hhi(self.holdings, self.funds)

    @cached_property
    def sip_continuity(self) -> DataFrame:
        """Gaps between SIP instalments for each regular investor."""
        return investors.sip_continuity(self.transactions)

    @cached_property
    def industry_kpis(self) -> DataFrame:
        """The latest industry KPIs."""
        self.require(
            ["aum_by_fund_house", "monthly_sip_inflows", "industry_folio_count"]
        )
        return industry.industry_kpis(self.aum, self.sip_months, self.folio_months)


class StoredTables(FundTables):
    """`FundTables` backed by previously written processed tables, keyed by dataset name.

    Precomputed `results` from the same tables, such as `scorecard=...`, are reused rather than recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        processed: Mapping[str, DataFrame],
        **results: DataFrame,
    ):
        super().__init__(spark, {})
        self._processed = processed
        for name, result in results.items():
            if not isinstance(getattr(FundTables, name, None), cached_property):
                raise TypeError(f"There is no result called {name}")
            setattr(self, name, result)

    def require(self, datasets: Iterable[str] = EXTRACTS) -> None:
        missing = [dataset for dataset in datasets if dataset not in self._processed]
        if missing:
            raise SourceError(f"No processed table for {', '.join(missing)}")

    @contextmanager
    def cleaned_once(self, dataset: str, *columns: str) -> Iterator[DataFrame]:
        yield self.rows(dataset).select(*columns)

    def processed(self, dataset: str) -> DataFrame:
        return EXTRACTS[dataset].without_undeclared(self._processed[dataset])

    def exported(self, dataset: str) -> DataFrame:
        return self._processed[dataset]

    def nav_of(self, amfi_codes: Sequence[int]) -> DataFrame:
        return self.nav.filter(col("amfi_code").isin(list(amfi_codes)))

    def rows(self, dataset: str) -> DataFrame:
        df = self.processed(dataset)
        if dataset == "nav_history":
            return df.filter("NOT is_filled").select("amfi_code", "nav_date", "nav")
        return (
            df.drop("index_return", "is_market_date")
            if dataset == "benchmark_indices"
            else df
        )


class BucketedTables(StoredTables):
    """`StoredTables` with prices bucketed by scheme, so per-scheme time series operations avoid a shuffle."""

    has_bucketed_prices = True


Source = str | FundTables


def read_tables(spark: SparkSession, source: Source) -> FundTables:
    """Return `FundTables` for a directory of raw Parquet or CSV datasets, or pass an existing instance through."""
    return (
        source
        if isinstance(source, FundTables)
        else FundTables(spark, RawSources(spark, source))
    )
