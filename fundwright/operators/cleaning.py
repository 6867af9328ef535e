"""Cleaning functions, one per raw dataset.

Each function accepts the dataset with its declared column names or their aliases and returns typed
rows together with the rejected rows. With `strict=True` it raises on invalid values instead.
Deduplication uses aggregation, so duplicate keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fundwright.errors import DataQualityError
from fundwright.functions.dates import date_key, month_label
from fundwright.functions.parsing import (
    DATE_FORMATS,
    finite_or_null,
    parse_category,
    parse_date,
    parse_month,
    parse_number,
    truncate_to_bigint,
)
from fundwright.functions.sql import exprs
from fundwright.operators.frames import largest_group, with_columns_evaluated_once
from fundwright.operators.screening import (
    ValidationRule,
    TableValidator,
    present,
    readable,
)
from fundwright.sources import schemas
from fundwright.sources.schemas import FILE_ORDER, UNDECLARED, VENDOR_METRICS, Dataset

# Map normalised spellings of transaction types and KYC statuses to their canonical values.
TRANSACTION_TYPES = {
    "sip": "SIP",
    "systematicinvestmentplan": "SIP",
    "lumpsum": "Lumpsum",
    "lump sum": "Lumpsum",
    "onetime": "Lumpsum",
    "onetimeinvestment": "Lumpsum",
    "redemption": "Redemption",
    "redeem": "Redemption",
}
KYC_STATES = {"verified": "Verified", "approved": "Verified", "pending": "Pending"}

# The plausible range of an expense ratio, and the flags for implausible vendor metrics.
EXPENSE_IN_RANGE = "expense_ratio_pct BETWEEN 0.1D AND 2.5D"
ANOMALY_FLAGS = {
    "sharpe_ratio_above_3": "sharpe_ratio > 3",
    "sortino_ratio_above_3": "sortino_ratio > 3",
    "expense_ratio_out_of_range": f"NOT {EXPENSE_IN_RANGE}",
}

# Forty years of daily prices. A scheme with more raw rows than this is treated as a hot key.
MAX_RAW_ROWS_PER_SCHEME = 15_000


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned dataset and the validator that produced it.

    `kept` holds the cleaned rows, including any undeclared columns. `replacements` holds expressions that
    override parsed column values, and `despite` lists the reject reasons to ignore.
    """

    kept: DataFrame
    screening: TableValidator
    replacements: Mapping[str, str] = field(default_factory=dict)
    despite: Sequence[str] = ()

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows without undeclared columns."""
        return (
            self.kept.drop(UNDECLARED) if UNDECLARED in self.kept.columns else self.kept
        )

    @property
    def accepted(self) -> DataFrame:
        """The typed rows that passed validation, before deduplication."""
        return self.screening.valid(self.replacements, self.despite)

    @property
    def rejects(self) -> DataFrame:
        """The invalid raw rows, each with its `reject_reason`. Superseded rows are not invalid."""
        return self.screening.rejects(despite=self.despite)


def _validate(
    dataset: Dataset,
    raw: DataFrame,
    parsers: Mapping[str, str],
    rules: Sequence[ValidationRule],
    strict: bool,
) -> TableValidator:
    return TableValidator(
        dataset.name, dataset.conform(raw), parsers, rules, strict=strict
    )


def _finite_double_conditions(dataset: Dataset) -> dict[str, str]:
    return {
        column: finite_or_null(column)
        for column, data_type in dataset.types.items()
        if data_type == "double"
    }


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(
        column for column in rows.columns if column not in (*keys, FILE_ORDER)
    )
    return (
        rows.groupBy(*keys)
        .agg(*exprs(f"{agg_func}(struct({value_columns}), {FILE_ORDER}) AS kept"))
        .select(*keys, "kept.*")
    )


def keep_first(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row in file order."""
    return _deduplicate_by_key(rows, keys, "min_by")


def keep_last(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire last row in file order."""
    return _deduplicate_by_key(rows, keys, "max_by")


def clean_funds(
    raw: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> CleaningResult:
    """Keep the first fund master row per scheme code. An unparseable launch date becomes null."""
    parsers = {"launch_date": parse_date("launch_date", date_formats)}
    rules = [present("amfi_code"), readable("launch_date", "bad_date", rejecting=False)]
    validator = _validate(schemas.FUND_MASTER, raw, parsers, rules, strict)
    return CleaningResult(
        keep_first(
            validator.valid(_finite_double_conditions(schemas.FUND_MASTER)), "amfi_code"
        ),
        validator,
    )


def _validate_nav(
    raw: DataFrame, strict: bool, date_formats: Sequence[str]
) -> TableValidator:
    parsers = {
        "nav_date": parse_date("nav_date", date_formats),
        "nav": parse_number("nav"),
    }
    rules = [
        present("amfi_code", fatal=False),
        present("nav_date", fatal=False),
        readable("nav_date", "bad_date"),
        present("nav", fatal=False),
        readable("nav", "bad_number", fatal=False),
        ValidationRule("nav", "not_positive", "(_nav <= 0) IS TRUE", fatal=False),
    ]
    return _validate(schemas.NAV_HISTORY, raw, parsers, rules, strict)


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    value_exprs = (
        f"max_by({name}, ingest_seq) AS {name}"
        for name in ("nav", UNDECLARED)
        if name in prices.columns
    )
    return prices.groupBy("amfi_code", "nav_date").agg(
        *exprs(*value_exprs, "max(ingest_seq) AS ingest_seq", "count(*) AS versions")
    )


def _deduplicate_prices_by_scheme(prices: DataFrame) -> DataFrame:
    """Deduplicate like `_deduplicate_prices`, using one sort per scheme instead of a hash aggregation by date."""
    scheme_window = "OVER (PARTITION BY amfi_code ORDER BY nav_date, ingest_seq)"
    value_exprs = (
        f"nvl2(ingest_seq, {name}, NULL) AS {name}"
        for name in ("nav", UNDECLARED)
        if name in prices.columns
    )
    version_count = f"bigint(place - lag(place, 1, 0) {scheme_window}) AS versions"
    return (
        prices.selectExpr(
            "*",
            f"lead(nav_date) {scheme_window} AS next_date",
            f"row_number() {scheme_window} AS place",
        )
        .filter("NOT next_date <=> nav_date")
        .selectExpr("amfi_code", "nav_date", *value_exprs, "ingest_seq", version_count)
    )


def latest_nav_versions(
    raw: DataFrame,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    by_scheme: bool = False,
) -> CleaningResult:
    """Return the latest parseable price per scheme and date, positive or not, with its `versions` count.

    Use `by_scheme` for long histories that are then processed per scheme. As in `clean_nav`, it counts the
    rows per scheme and deduplicates within the per-scheme sort unless a scheme is a hot key.
    """
    validator = _validate_nav(raw, False, date_formats)
    ignored_reasons = ["not_positive"]
    can_sort = (
        by_scheme
        and largest_group(validator.raw, "amfi_code") <= MAX_RAW_ROWS_PER_SCHEME
    )
    deduplicate = _deduplicate_prices_by_scheme if can_sort else _deduplicate_prices
    return CleaningResult(
        deduplicate(validator.valid(despite=ignored_reasons)),
        validator,
        despite=ignored_reasons,
    )


def clean_nav(
    raw: DataFrame,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
    largest_scheme: int | None = None,
    tasks: int | None = None,
) -> CleaningResult:
    """Return the observed NAV: the latest parseable price per scheme and date, if it is positive.

    Deduplication runs before the sign check, so a later 0 deletes a price while a later unparseable
    value leaves it unchanged. Strict mode raises on an unparseable date or if no valid price remains.

    Nearly every analysis sorts each scheme's prices by date, and deduplicating in that same sort
    halves its cost. That is only safe without skew; if a scheme is a hot key, duplicates are
    aggregated per date before any partitioning by scheme. Both paths return the same rows.
    `largest_scheme` is the maximum row count per scheme from source statistics; if omitted, it is computed first.
    `tasks` sets the sort's partition count, so that a write with as many buckets needs no further shuffle.
    """
    validator = _validate_nav(raw, strict, date_formats)
    prices = validator.valid(despite=["not_positive"])
    if largest_scheme is None:
        largest_scheme = largest_group(validator.raw, "amfi_code")
    if largest_scheme > MAX_RAW_ROWS_PER_SCHEME:
        latest_prices = _deduplicate_prices(prices).drop("versions")
    else:
        next_date = (
            "lead(nav_date) OVER (PARTITION BY amfi_code ORDER BY nav_date, ingest_seq)"
        )
        partitioned_prices = prices.repartition(tasks, "amfi_code") if tasks else prices
        latest_prices = partitioned_prices.selectExpr(
            "*", f"{next_date} <=> nav_date AS superseded"
        ).filter("NOT superseded")
    columns = (
        name
        for name in ("amfi_code", "nav_date", "nav", FILE_ORDER, UNDECLARED)
        if name in prices.columns
    )
    observed_prices = latest_prices.filter("nav > 0").selectExpr(*columns)
    if strict and observed_prices.isEmpty():
        raise DataQualityError("nav_history has no valid price")
    return CleaningResult(observed_prices, validator)


def clean_transactions(
    raw: DataFrame,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
    types: Mapping[str, str] = TRANSACTION_TYPES,
    kyc_states: Mapping[str, str] = KYC_STATES,
) -> CleaningResult:
    """Keep transactions with a date, a known type and KYC status, and a positive amount, truncated to rupees.

    The source has no transaction id, so rows are not deduplicated. Strict mode raises on an invalid date
    or an unknown category; rows with invalid amounts are rejected without raising.
    """
    parsers = {
        "transaction_date": parse_date("transaction_date", date_formats),
        "transaction_type": parse_category("transaction_type", types),
        "amount_inr": parse_number("amount_inr"),
        "kyc_status": parse_category("kyc_status", kyc_states),
    }
    truncated_amount = truncate_to_bigint("_amount_inr", "amount_inr")
    rules = [
        present("transaction_date"),
        readable("transaction_date", "bad_date"),
        ValidationRule(
            "transaction_type", "unknown_category", "_transaction_type IS NULL"
        ),
        present("amount_inr", fatal=False),
        readable("amount_inr", "bad_number", fatal=False),
        ValidationRule(
            "amount_inr", "not_positive", "(_amount_inr <= 0) IS TRUE", fatal=False
        ),
        ValidationRule(
            "amount_inr",
            "too_large",
            f"(_amount_inr > 1e18) IS TRUE AND {truncated_amount} IS NULL",
            fatal=False,
        ),
        ValidationRule("kyc_status", "unknown_category", "_kyc_status IS NULL"),
    ]
    validator = _validate(schemas.INVESTOR_TRANSACTIONS, raw, parsers, rules, strict)
    return CleaningResult(
        validator.valid({"amount_inr": truncated_amount}),
        validator,
        {"amount_inr": truncated_amount},
    )


def clean_performance(raw: DataFrame, *, strict: bool = False) -> CleaningResult:
    """Keep each scheme's first vendor row whose thirteen metrics are all numeric, and add `anomaly_flags`."""
    bigint_exprs = {
        metric: truncate_to_bigint(f"_{metric}", metric)
        for metric in ("aum_crore", "morningstar_rating")
    }
    rules = [
        present("amfi_code"),
        *(
            ValidationRule(metric, "bad_number", f"_{metric} IS NULL")
            for metric in VENDOR_METRICS
        ),
        *(
            ValidationRule(name, "too_large", f"_{name} IS NOT NULL AND {expr} IS NULL")
            for name, expr in bigint_exprs.items()
        ),
    ]
    # Inlining the parser thirteen times would generate a method too large for the JVM to compile.
    parsed_metrics = (
        f"transform(array({', '.join(VENDOR_METRICS)}), cell -> {parse_number('cell')})"
    )
    parsed_df = with_columns_evaluated_once(
        schemas.SCHEME_PERFORMANCE.conform(raw), {"_numbers": parsed_metrics}
    )
    parsers = {metric: f"_numbers[{i}]" for i, metric in enumerate(VENDOR_METRICS)}
    validator = TableValidator(
        "scheme_performance", parsed_df, parsers, rules, strict=strict
    )
    flag_exprs = ", ".join(
        f"IF({condition}, '{flag}', NULL)" for flag, condition in ANOMALY_FLAGS.items()
    )
    schemes = keep_first(validator.valid(bigint_exprs), "amfi_code")
    return CleaningResult(
        schemes.selectExpr("*", f"concat_ws('|', {flag_exprs}) AS anomaly_flags"),
        validator,
        bigint_exprs,
    )


def _validate_with_date(
    dataset: Dataset,
    raw: DataFrame,
    date: str,
    keys: Sequence[str],
    strict: bool,
    date_formats: Sequence[str],
) -> TableValidator:
    rules = [present(date), readable(date, "bad_date"), *map(present, keys)]
    return _validate(
        dataset, raw, {date: parse_date(date, date_formats)}, rules, strict
    )


def clean_aum(
    raw: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> CleaningResult:
    """Keep the last report per fund house and date; a restatement replaces the entire earlier report."""
    dataset = schemas.AUM_BY_FUND_HOUSE
    validator = _validate_with_date(
        dataset, raw, "report_date", ["fund_house"], strict, date_formats
    )
    reports = keep_last(
        validator.valid(_finite_double_conditions(dataset)), "fund_house", "report_date"
    )
    return CleaningResult(
        reports.selectExpr(f"{date_key('report_date')} AS date_key", "*"), validator
    )


def clean_closes(
    raw: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> CleaningResult:
    """Keep the last close per index and date. A close that is not a positive, finite number becomes null."""
    validator = _validate_with_date(
        schemas.BENCHMARK_INDICES,
        raw,
        "close_date",
        ["index_name"],
        strict,
        date_formats,
    )
    replacements = {
        "close_value": f"IF(close_value > 0, {finite_or_null('close_value')}, NULL)"
    }
    return CleaningResult(
        keep_last(validator.valid(replacements), "index_name", "close_date"), validator
    )


def clean_holdings(
    raw: DataFrame, *, strict: bool = False, date_formats: Sequence[str] = DATE_FORMATS
) -> CleaningResult:
    """Keep all holdings with a valid date, including duplicates. A non-numeric weight becomes null."""
    parsers = {
        "weight_pct": parse_number("weight_pct"),
        "portfolio_date": parse_date("portfolio_date", date_formats),
    }
    rules = [present("portfolio_date"), readable("portfolio_date", "bad_date")]
    validator = _validate(schemas.PORTFOLIO_HOLDINGS, raw, parsers, rules, strict)
    return CleaningResult(
        validator.valid(_finite_double_conditions(schemas.PORTFOLIO_HOLDINGS)),
        validator,
    )


def _clean_monthly(dataset: Dataset, raw: DataFrame, strict: bool) -> CleaningResult:
    rules = [present("report_month"), readable("report_month", "bad_month")]
    validator = _validate(
        dataset, raw, {"report_month": parse_month("report_month")}, rules, strict
    )
    rows = validator.valid(_finite_double_conditions(dataset)).withColumnRenamed(
        "report_month", "month_date"
    )
    if dataset.ordered:
        rows = keep_last(rows, "month_date")
    return CleaningResult(
        rows.selectExpr(f"{month_label('month_date')} AS report_month", "*"), validator
    )


def clean_sip_months(raw: DataFrame, *, strict: bool = False) -> CleaningResult:
    """Clean industry SIP inflows, keeping the last row per valid month."""
    return _clean_monthly(schemas.MONTHLY_SIP_INFLOWS, raw, strict)


def clean_folio_months(raw: DataFrame, *, strict: bool = False) -> CleaningResult:
    """Clean industry folio counts, keeping the last row per valid month."""
    return _clean_monthly(schemas.INDUSTRY_FOLIO_COUNT, raw, strict)


def clean_category_flows(raw: DataFrame, *, strict: bool = False) -> CleaningResult:
    """Clean net inflows by category, keeping all rows with a valid month, including duplicates."""
    return _clean_monthly(schemas.CATEGORY_INFLOWS, raw, strict)


CLEANERS: dict[str, Callable[..., CleaningResult]] = {
    "fund_master": clean_funds,
    "nav_history": clean_nav,
    "aum_by_fund_house": clean_aum,
    "monthly_sip_inflows": clean_sip_months,
    "category_inflows": clean_category_flows,
    "industry_folio_count": clean_folio_months,
    "scheme_performance": clean_performance,
    "investor_transactions": clean_transactions,
    "portfolio_holdings": clean_holdings,
    "benchmark_indices": clean_closes,
}
