"""Raw dataset definitions: schemas, required columns and column aliases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fundwright.errors import SourceError
from fundwright.functions.parsing import parse_double, parse_integer
from fundwright.functions.sql import quote_identifier

FILE_ORDER = "ingest_seq"

# Auxiliary columns that a conformed table may carry in addition to its declared ones: the raw text of a record
# with the wrong field count, the raw text of each parsed column, and a struct of all undeclared columns.
MALFORMED = "_malformed"
TEXT_PREFIX = "_text_"
UNDECLARED = "_undeclared"

# Columns that cleaning adds to the declared ones.
DERIVED_COLUMNS = (
    "date_key",
    "month_date",
    "anomaly_flags",
    "is_filled",
    "index_return",
    "is_market_date",
    "reject_reason",
    "raw_record",
)

VENDOR_METRICS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "aum_crore",
    "expense_ratio_pct",
    "morningstar_rating",
)


@dataclass(frozen=True)
class Dataset:
    """Schema of a raw table. Columns parsed during cleaning are STRING, so that invalid values can be reported."""

    name: str
    ddl: str
    required: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.lower().split(","))

    @property
    def ordered(self) -> bool:
        """Whether row order in the source file is the tiebreaker for duplicate keys."""
        return FILE_ORDER in self.types

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return spark.range(0).selectExpr(
            *(f"{dtype}(NULL) AS {name}" for name, dtype in self.types.items())
        )

    def locate(self, columns: Sequence[str]) -> dict[str, str]:
        """Map declared columns to their source names in `columns`. Raise `SourceError` if a required one is missing."""
        if "is_filled" in columns:
            raise SourceError(
                f"{self.name} is already processed; read as raw, its filled days would pass for prices"
            )
        column_map = {
            name: alias for name, alias in self.aliases.items() if alias in columns
        }
        column_map |= {name: name for name in self.types if name in columns}
        missing = [name for name in self.required if name not in column_map]
        if missing:
            raise SourceError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        return column_map

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast `df` to the declared schema without data loss. Missing optional columns become null.

        A value that fails to parse becomes null, and its raw text is preserved for validation to report.
        """
        source_types = dict(df.dtypes)
        aux_columns = [
            name
            for name in source_types
            if name in (MALFORMED, UNDECLARED) or name.startswith(TEXT_PREFIX)
        ]
        if [
            item for item in source_types.items() if item[0] not in aux_columns
        ] == list(self.types.items()):
            return df
        column_map = self.locate(list(source_types))
        if self.ordered and FILE_ORDER not in column_map:
            raise SourceError(
                f"{self.name} needs {FILE_ORDER}, each row's position in its source file"
            )

        undeclared_columns = [
            quote_identifier(name)
            for name in source_types
            if name not in (*column_map.values(), *aux_columns)
        ]
        declared_exprs = []
        for name, dtype in self.types.items():
            source = (
                quote_identifier(column_map[name]) if name in column_map else "NULL"
            )
            if (
                name not in column_map
                or dtype == "string"
                or source_types[column_map[name]]
                in (dtype, *_UPCASTABLE_TYPES.get(dtype, ()))
            ):
                declared_exprs.append(f"CAST({source} AS {dtype}) AS {name}")
            else:
                declared_exprs.append(
                    f"{_TYPE_PARSERS[dtype](f'string({source})')} AS {name}"
                )
                aux_columns.append(f"string({source}) AS {TEXT_PREFIX}{name}")
        if undeclared_columns:
            aux_columns.append(
                f"struct({', '.join(undeclared_columns)}) AS {UNDECLARED}"
            )
        return df.selectExpr(*declared_exprs, *aux_columns)

    def with_undeclared(self, df: DataFrame) -> DataFrame:
        """Flatten the `UNDECLARED` struct into trailing columns.

        Names that collide with a declared or derived column get a `_source` suffix.
        """
        if UNDECLARED not in df.columns:
            return df
        reserved_names = (*self.types, *DERIVED_COLUMNS)
        aliases = {
            name: name + "_source" * (name.lower() in reserved_names)
            for name in df.schema[UNDECLARED].dataType.names
        }
        flattened_exprs = (
            f"{UNDECLARED}.{quote_identifier(name)} AS {quote_identifier(alias)}"
            for name, alias in aliases.items()
        )
        return df.selectExpr(f"* EXCEPT ({UNDECLARED})", *flattened_exprs)

    def without_undeclared(self, df: DataFrame) -> DataFrame:
        """Select only the declared and derived columns of a cleaned table, for downstream analysis."""
        return df.select(
            *(name for name in df.columns if name in (*self.types, *DERIVED_COLUMNS))
        )


_UPCASTABLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int"),
    "timestamp": ("timestamp_ntz",),
}
_TYPE_PARSERS = {
    "bigint": parse_integer,
    "double": parse_double,
    "timestamp": "try_cast({} AS TIMESTAMP)".format,
}


FUND_MASTER = Dataset(
    "fund_master",
    """ingest_seq BIGINT, amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING,
       sub_category STRING, plan STRING, launch_date STRING, benchmark STRING, expense_ratio_pct DOUBLE,
       exit_load_pct DOUBLE, min_sip_amount BIGINT, min_lumpsum_amount BIGINT, fund_manager STRING,
       risk_category STRING, sebi_category_code STRING""",
    required=(
        "amfi_code",
        "fund_house",
        "scheme_name",
        "category",
        "sub_category",
        "plan",
    ),
    aliases={"amfi_code": "scheme_code"},
)
NAV_HISTORY = Dataset(
    "nav_history",
    "ingest_seq BIGINT, amfi_code BIGINT, nav_date STRING, nav STRING",
    required=("amfi_code", "nav_date", "nav"),
    aliases={"amfi_code": "scheme_code", "nav_date": "date"},
)
AUM_BY_FUND_HOUSE = Dataset(
    "aum_by_fund_house",
    """ingest_seq BIGINT, report_date STRING, fund_house STRING, aum_lakh_crore DOUBLE, aum_crore BIGINT,
       num_schemes BIGINT""",
    required=(
        "report_date",
        "fund_house",
        "aum_lakh_crore",
        "aum_crore",
        "num_schemes",
    ),
    aliases={"report_date": "date"},
)
MONTHLY_SIP_INFLOWS = Dataset(
    "monthly_sip_inflows",
    """ingest_seq BIGINT, report_month STRING, sip_inflow_crore BIGINT, active_sip_accounts_crore DOUBLE,
       new_sip_accounts_lakh DOUBLE, sip_aum_lakh_crore DOUBLE""",
    required=("report_month", "sip_inflow_crore"),
    aliases={"report_month": "month"},
)
CATEGORY_INFLOWS = Dataset(
    "category_inflows",
    "report_month STRING, category STRING, net_inflow_crore DOUBLE",
    required=("report_month", "category", "net_inflow_crore"),
    aliases={"report_month": "month"},
)
INDUSTRY_FOLIO_COUNT = Dataset(
    "industry_folio_count",
    """ingest_seq BIGINT, report_month STRING, total_folios_crore DOUBLE, equity_folios_crore DOUBLE,
       debt_folios_crore DOUBLE, hybrid_folios_crore DOUBLE, others_folios_crore DOUBLE""",
    required=("report_month", "total_folios_crore"),
    aliases={"report_month": "month"},
)
SCHEME_PERFORMANCE = Dataset(
    "scheme_performance",
    f"""ingest_seq BIGINT, amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING,
        plan STRING, {", ".join(f"{metric} STRING" for metric in VENDOR_METRICS)}, risk_grade STRING""",
    required=("amfi_code", *VENDOR_METRICS),
    aliases={"amfi_code": "scheme_code"},
)
INVESTOR_TRANSACTIONS = Dataset(
    "investor_transactions",
    """ingest_seq BIGINT, investor_id STRING, transaction_date STRING, amfi_code BIGINT,
       transaction_type STRING, amount_inr STRING, state STRING, city STRING, city_tier STRING,
       age_group STRING, gender STRING, annual_income_lakh DOUBLE, payment_mode STRING, kyc_status STRING""",
    required=(
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
        "kyc_status",
    ),
    aliases={"amfi_code": "scheme_code"},
)
PORTFOLIO_HOLDINGS = Dataset(
    "portfolio_holdings",
    """amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, weight_pct STRING,
       market_value_cr DOUBLE, current_price_inr DOUBLE, portfolio_date STRING""",
    required=("amfi_code", "sector", "weight_pct", "portfolio_date"),
    aliases={"amfi_code": "scheme_code"},
)
BENCHMARK_INDICES = Dataset(
    "benchmark_indices",
    "ingest_seq BIGINT, close_date STRING, index_name STRING, close_value DOUBLE",
    required=("close_date", "index_name", "close_value"),
    aliases={"close_date": "date"},
)
NAV_FEED = Dataset(
    "nav_feed",
    "fetch_id BIGINT, fetched_at TIMESTAMP, requested_code BIGINT, requested_name STRING, payload STRING",
    required=("fetch_id", "fetched_at", "requested_code", "requested_name", "payload"),
)

# The ten extracts in a refresh. Their order determines the numeric prefix of their file names.
EXTRACTS = {
    dataset.name: dataset
    for dataset in (
        FUND_MASTER,
        NAV_HISTORY,
        AUM_BY_FUND_HOUSE,
        MONTHLY_SIP_INFLOWS,
        CATEGORY_INFLOWS,
        INDUSTRY_FOLIO_COUNT,
        SCHEME_PERFORMANCE,
        INVESTOR_TRANSACTIONS,
        PORTFOLIO_HOLDINGS,
        BENCHMARK_INDICES,
    )
}
DATASETS = {**EXTRACTS, NAV_FEED.name: NAV_FEED}
