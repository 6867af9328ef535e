"""Investor behaviour: cohorts, SIP continuity and customer segment metrics.

A pooled platform account can hold a large share of all transactions. To avoid skew, an investor's
rows are always pre-aggregated by day, month or scheme before being shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from fundwright.functions.dates import month_label, month_start, calendar_months_between
from fundwright.functions.sql import exprs, text
from fundwright.functions.stats import box_fences
from fundwright.operators.joins import lookup
from fundwright.operators.quantiles import exact_quantiles
from fundwright.operators.ranking import top_rows, with_row_number
from fundwright.runtime import checkpoint_with_stats

LAKH = 100_000
CRORE = 10_000_000
IS_SIP = "transaction_type = 'SIP'"
IS_PURCHASE = "transaction_type IN ('SIP', 'Lumpsum')"
IS_REDEMPTION = "transaction_type = 'Redemption'"
MIN_INSTALMENTS = 6
MAX_GAP_DAYS = 35


@dataclass(frozen=True)
class Segment:
    """Filters on state, age group and city tier. `None` disables a filter."""

    states: Sequence[str] | None = None
    age_groups: Sequence[str] | None = None
    city_tiers: Sequence[str] | None = None

    def select(self, transactions: DataFrame) -> DataFrame:
        filters = {
            "state": self.states,
            "age_group": self.age_groups,
            "city_tier": self.city_tiers,
        }
        for column, values in filters.items():
            if values is not None:
                transactions = transactions.filter(col(column).isin(list(values)))
        return transactions


ALL_INVESTORS = Segment()


def instalments(transactions: DataFrame) -> DataFrame:
    """Return the SIP transactions that have a non-null investor ID."""
    return transactions.filter(f"{IS_SIP} AND investor_id IS NOT NULL")


def investor_cohorts(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Summarise investors by the year of their first transaction, with each cohort's top scheme by SIP count."""
    metrics = {
        "sips": f"count_if({IS_SIP})",
        "sip_amount": f"sum(amount_inr) FILTER (WHERE {IS_SIP})",
        "purchases": f"count_if({IS_PURCHASE})",
        "invested": f"sum(amount_inr) FILTER (WHERE {IS_PURCHASE})",
    }
    investor_window = "OVER (PARTITION BY investor_id)"
    scheme_sort_key = (
        "-sips AS fewer, scheme_name IS NULL AS unnamed, scheme_name, amfi_code, sips"
    )
    return (
        transactions.filter("investor_id IS NOT NULL")
        .groupBy("investor_id", "amfi_code")
        .agg(
            *exprs(
                "min(transaction_date) AS opened",
                *(f"{expr} AS {name}" for name, expr in metrics.items()),
            )
        )
        .selectExpr(
            "*",
            f"year(min(opened) {investor_window}) AS cohort_year",
            # Count each investor under exactly one of their schemes to avoid a distinct count.
            f"min(amfi_code) {investor_window} AS counted_on",
        )
        .groupBy("cohort_year", "amfi_code")
        .agg(
            *exprs(
                "count_if(amfi_code <=> counted_on) AS investors",
                *(f"sum({name}) AS {name}" for name in metrics),
            )
        )
        .join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left")
        .groupBy("cohort_year")
        .agg(
            *exprs(
                "sum(investors) AS investor_count",
                "try_divide(sum(sip_amount), sum(sips)) AS avg_sip_amount_inr",
                "sum(invested) AS total_invested_inr",
                "nullif(sum(purchases), 0) AS investment_transactions",
                f"min(struct({scheme_sort_key})) FILTER (WHERE sips > 0 AND amfi_code IS NOT NULL) AS favourite",
            )
        )
        .selectExpr(
            "* EXCEPT (favourite)",
            "favourite.scheme_name AS top_sip_fund",
            "favourite.amfi_code",
            "favourite.sips AS sip_transaction_count",
        )
    )


def sip_continuity(
    transactions: DataFrame,
    min_instalments: int = MIN_INSTALMENTS,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return regular SIP investors, flagged 'At-risk' if their mean gap exceeds `max_gap_days`.

    The mean is over transactions, not distinct dates: a second instalment on the same day adds a gap
    of 0. The maximum gap needs only the distinct dates, so the collected set is bounded by the calendar.
    """
    first_date = "dates[0]"
    last_date = "element_at(dates, -1)"
    return (
        instalments(transactions)
        # collect_set makes Spark sort by the grouping keys; a leading hash speeds this up for IDs with a common prefix.
        .groupBy(*exprs("xxhash64(investor_id)", "investor_id"))
        .agg(
            *exprs(
                "count(*) AS paid", "sort_array(collect_set(transaction_date)) AS dates"
            )
        )
        .filter(f"paid >= {min_instalments}")
        .selectExpr(
            "investor_id",
            "paid AS sip_transaction_count",
            f"{first_date} AS first_sip_date",
            f"{last_date} AS last_sip_date",
            f"try_divide(datediff({last_date}, {first_date}), paid - 1) AS avg_gap_days",
            "coalesce(array_max(transform(dates, (day, i) -> datediff(get(dates, i + 1), day))), 0) AS max_gap_days",
        )
        .selectExpr(
            "*",
            f"IF(avg_gap_days > {max_gap_days}, 'At-risk', 'Continuing') AS continuity_status",
        )
    )


def continuity_summary(
    continuity: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Summarise `sip_continuity` in one row. Both rates are null if there are no eligible investors."""
    at_risk = "count_if(continuity_status = 'At-risk')"
    continuing = "count_if(continuity_status = 'Continuing')"
    return continuity.selectExpr(
        "count(*) AS eligible_investors",
        f"{at_risk} AS at_risk_investors",
        f"{continuing} AS continuing_investors",
        f"try_divide(100D * {at_risk}, count(*)) AS at_risk_pct",
        f"try_divide(100D * {continuing}, count(*)) AS continuity_rate_pct",
        f"{text(f'instalments are on average more than {max_gap_days} days apart')} AS at_risk_rule",
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of SIP investors.

    Each cohort's activity is collected into a map, so inactive months are filled without a calendar join.
    """
    cohort_age = calendar_months_between("cohort_month", "month_date")
    return (
        instalments(transactions)
        .groupBy(
            *exprs("investor_id", f"{month_start('transaction_date')} AS month_date")
        )
        .agg(*exprs("sum(amount_inr) AS amount"))
        .selectExpr(
            "*", "min(month_date) OVER (PARTITION BY investor_id) AS cohort_month"
        )
        .groupBy("cohort_month", "month_date")
        .agg(*exprs("count(*) AS active", "sum(amount) AS amount"))
        .groupBy("cohort_month")
        .agg(
            *exprs(
                f"map_from_entries(collect_list(struct({cohort_age}, struct(active, amount)))) AS by_age",
                "max(month_date) AS last_month",
            )
        )
        .selectExpr("cohort_month", "by_age", "max(last_month) OVER () AS month_date")
        .selectExpr(
            "cohort_month",
            "by_age",
            f"explode(sequence(0, {cohort_age})) AS months_since",
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "by_age[0].active AS cohort_size",
            "coalesce(by_age[months_since].active, 0) AS active_investors",
            "coalesce(by_age[months_since].amount, 0) AS sip_amount_inr",
        )
        .selectExpr("*", "100D * active_investors / cohort_size AS retention_pct")
    )


def _aggregate_by_segment(transactions: DataFrame, segment: Segment) -> DataFrame:
    return (
        segment.select(transactions)
        .dropna(subset=["state", "age_group", "city_tier"])
        .groupBy("state", "age_group", "city_tier")
        .agg(
            *exprs(
                "count(*) AS all_rows",
                f"count_if({IS_SIP}) AS sips",
                f"sum(IF({IS_SIP}, amount_inr, 0)) AS paid",
            )
        )
    )


_SEGMENT_AGGREGATES = (
    "coalesce(sum(all_rows), 0) AS transaction_count",
    f"coalesce(sum(paid), 0) / {CRORE} AS sip_total_crore",
    "coalesce(try_divide(sum(paid), sum(sips)), 0) AS average_sip_inr",
)


def segment_totals(
    transactions: DataFrame, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Return one row of KPIs for a segment. Rows with a null state, age group or city tier are excluded."""
    return _aggregate_by_segment(transactions, segment).selectExpr(*_SEGMENT_AGGREGATES)


def segment_kpis(
    transactions: DataFrame, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Compute `segment_totals` over a cube of state, age group and city tier, labelling rollups 'All'."""
    return (
        _aggregate_by_segment(transactions, segment)
        .cube("state", "age_group", "city_tier")
        .agg(*exprs("int(grouping_id()) AS filters_off", *_SEGMENT_AGGREGATES))
        .fillna("All", subset=["state", "age_group", "city_tier"])
        .selectExpr("filters_off", "* EXCEPT (filters_off)")
    )


def segment_transaction_mix(
    transactions: DataFrame, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Return count, amount and share of amount by transaction type for each grouping in `segment_kpis`."""
    dimensions = ["state", "age_group", "city_tier"]
    grouping_bits = [
        (column, 1 << len(dimensions) - 1 - i) for i, column in enumerate(dimensions)
    ]
    segment_amount = f"sum(double(total_amount_inr)) OVER (PARTITION BY filters_off, {', '.join(dimensions)})"
    return (
        segment.select(transactions)
        .dropna(subset=dimensions)
        .groupBy(*dimensions, "transaction_type")
        .agg(*exprs("count(*) AS moves", "sum(amount_inr) AS moved"))
        .selectExpr(
            "*", f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS filters_off"
        )
        .withColumns(
            {
                column: F.expr(f"IF(filters_off & {bit} = 0, {column}, 'All')")
                for column, bit in grouping_bits
            }
        )
        .groupBy("filters_off", *dimensions, "transaction_type")
        .agg(
            *exprs("sum(moves) AS transaction_count", "sum(moved) AS total_amount_inr")
        )
        .selectExpr(
            "*",
            f"try_divide(100D * total_amount_inr, {segment_amount}) AS amount_share_pct",
        )
    )


def top_sip_states(
    transactions: DataFrame, segment: Segment = ALL_INVESTORS, count: int = 12
) -> DataFrame:
    """Return the top states by total SIP amount."""
    state_totals = (
        segment.select(transactions)
        .filter(f"{IS_SIP} AND state IS NOT NULL")
        .groupBy("state")
        .agg(*exprs("sum(amount_inr) AS sip_amount_inr"))
    )
    return top_rows(
        state_totals, count, "state_rank", [desc("sip_amount_inr"), asc("state")]
    ).selectExpr(
        "state",
        "state_rank",
        "sip_amount_inr",
        f"sip_amount_inr / {CRORE} AS sip_amount_crore",
    )


def sip_by_age(transactions: DataFrame, segment: Segment = ALL_INVESTORS) -> DataFrame:
    """Return the mean, exact quartiles and box-plot whiskers of SIP amounts per age group."""
    histogram = checkpoint_with_stats(
        segment.select(transactions)
        .filter(f"{IS_SIP} AND age_group IS NOT NULL")
        .groupBy("age_group", "amount_inr")
        .agg(*exprs("count(*) AS sips"))
    )
    levels = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = checkpoint_with_stats(
        exact_quantiles(
            histogram, "amount_inr", levels, by=["age_group"], weight="sips"
        )
    )
    low_fence, high_fence = box_fences("q1", "q3")
    within_fences = (
        f"FILTER (WHERE amount_inr >= {low_fence} AND amount_inr <= {high_fence})"
    )
    group_stats = (
        lookup(histogram.frame, quartiles, ["age_group"], spread_by="amount_inr")
        .groupBy("age_group", *levels)
        .agg(
            *exprs(
                "sum(sips) AS sip_count",
                "sum(double(amount_inr) * sips) / sum(sips) AS average_sip_inr",
                *(f"{level} / {LAKH} AS {level}_lakh" for level in levels),
                f"least(q1, min(amount_inr) {within_fences}) / {LAKH} AS whisker_low_lakh",
                f"greatest(q3, max(amount_inr) {within_fences}) / {LAKH} AS whisker_high_lakh",
            )
        )
    )
    ranked = with_row_number(
        group_stats, "place", [asc("median"), asc("age_group")], rows=quartiles.rows
    )
    return ranked.selectExpr(
        "* EXCEPT (q1, median, q3, place)", "int(place) AS median_rank"
    )


def monthly_volume_by_type(
    transactions: DataFrame, segment: Segment = ALL_INVESTORS
) -> DataFrame:
    """Return transaction count and amount by month and type, omitting combinations with no transactions."""
    return (
        segment.select(transactions)
        .groupBy(
            *exprs(
                f"{month_start('transaction_date')} AS month_date", "transaction_type"
            )
        )
        .agg(
            *exprs(
                "count(*) AS transaction_count", "sum(amount_inr) AS total_amount_inr"
            )
        )
    )


def monthly_volume_dense(transactions: DataFrame) -> DataFrame:
    """Return monthly transaction counts, filling gaps between the first and last month with 0."""
    months_to_next = (
        f"coalesce({calendar_months_between('month_date', 'next_month')}, 1)"
    )
    return (
        transactions.groupBy(*exprs(f"{month_start('transaction_date')} AS month_date"))
        .agg(*exprs("count(*) AS transaction_count"))
        .selectExpr("*", "lead(month_date) OVER (ORDER BY month_date) AS next_month")
        .selectExpr("*", f"explode(sequence(0, {months_to_next} - 1)) AS later")
        .selectExpr(
            "add_months(month_date, later) AS month_date",
            "IF(later = 0, transaction_count, 0) AS transaction_count",
        )
    )


def active_investors(
    transactions: DataFrame, funds: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct investors per fund house and month, with subtotals and a grand total.

    HyperLogLog sketches are built once per fund house and month, then merged for the totals. The
    standard error is about 0.8% at the default precision.
    """
    fund_houses = checkpoint_with_stats(
        funds.select("amfi_code", "fund_house").filter("fund_house IS NOT NULL")
    )
    activity = transactions.filter("investor_id IS NOT NULL").selectExpr(
        "ingest_seq",
        "amfi_code",
        f"{month_start('transaction_date')} AS month_date",
        "xxhash64(investor_id) AS investor",
    )
    return (
        lookup(activity, fund_houses, ["amfi_code"], spread_by="ingest_seq")
        .groupBy("fund_house", "month_date")
        .agg(
            *exprs(
                "count(*) AS all_rows",
                f"hll_sketch_agg(investor, {precision_bits}) AS sketch",
            )
        )
        .cube("fund_house", "month_date")
        .agg(
            *exprs(
                "array('house_month', 'house', 'month', 'all')[int(grouping_id())] AS scope",
                "sum(all_rows) AS transaction_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS investors",
            )
        )
        .selectExpr(
            "scope",
            "coalesce(fund_house, 'All') AS fund_house",
            f"coalesce({month_label('month_date')}, 'All') AS activity_month",
            "transaction_count",
            "investors",
        )
    )


def merge_streaks(spans: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each investor's SIP streaks that overlap or are at most `max_gap_days` apart."""
    window = "PARTITION BY investor_id ORDER BY streak_start, streak_end"
    previous_max_end = f"max(streak_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*",
            f"(datediff(streak_start, {previous_max_end}) <= {max_gap_days}) IS NOT TRUE AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({window}) AS streak_no")
        .groupBy("investor_id", "streak_no")
        .agg(
            *exprs(
                "min(streak_start) AS streak_start",
                "max(streak_end) AS streak_end",
                "sum(instalments) AS instalments",
                "sum(total_amount_inr) AS total_amount_inr",
            )
        )
        .drop("streak_no")
    )


def sip_streaks(transactions: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionise each investor's instalments into streaks, split at gaps longer than `max_gap_days`.

    Rows in the same bucket of `max_gap_days + 1` days always share a streak, so they are pre-aggregated.
    """
    spans = (
        instalments(transactions)
        .groupBy(
            *exprs(
                "investor_id",
                f"floor(unix_date(transaction_date) / {max_gap_days + 1}) AS period",
            )
        )
        .agg(
            *exprs(
                "min(transaction_date) AS streak_start",
                "max(transaction_date) AS streak_end",
                "count(*) AS instalments",
                "sum(amount_inr) AS total_amount_inr",
            )
        )
    )
    return merge_streaks(spans, max_gap_days)
