"""Point-in-time backtest of the recommender at past quarter ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from fundwright.functions.sql import double, exprs, translate
from fundwright.functions.stats import RISK_FREE_RATE, TRADING_DAYS, annualised_ratio
from fundwright.operators.risk import APPETITE_FOR_GRADE, SHARPE_RANK_ORDER
from fundwright.operators.timeseries import SCHEME_WINDOW
from fundwright.runtime import checkpoint_with_stats

_REVIEW_KEY = ["review_date", "risk_appetite"]


def backtest_recommendations(
    nav: DataFrame,
    performance: DataFrame,
    count: int = 3,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Return the top `count` schemes per quarter end and risk appetite, with their next-quarter return.

    Candidates are the risk-graded schemes with a return in the quarter. A closed scheme is valued at its
    last price, and a quarter is evaluated only once the following quarter is complete.
    """
    quarterly_metrics = checkpoint_with_stats(
        _compute_quarter_end_metrics(nav, risk_free_rate), "max(nav_date) AS latest"
    )
    graded_schemes = performance.selectExpr(
        "amfi_code",
        "scheme_name",
        f"{translate('risk_grade', APPETITE_FOR_GRADE)} AS risk_appetite",
    )
    candidates = (
        quarterly_metrics.frame.filter(
            expr(_quarter_end("review_date + 1"))
            <= lit(quarterly_metrics.figures["latest"])
        )
        .join(graded_schemes, "amfi_code")
        .filter("has_return AND risk_appetite IS NOT NULL")
    )
    recommendations = candidates.selectExpr(
        *_REVIEW_KEY,
        f"row_number() OVER (PARTITION BY {', '.join(_REVIEW_KEY)} ORDER BY {SHARPE_RANK_ORDER}) AS pick_rank",
        "amfi_code",
        "sharpe_ratio_daily",
        "forward_return",
    ).filter(f"pick_rank <= {count}")
    return (
        candidates.selectExpr(*_REVIEW_KEY, "forward_return AS rival")
        # Safe to broadcast: at most `count` rows per risk appetite and calendar quarter.
        .join(broadcast(recommendations), _REVIEW_KEY)
        .groupBy(*recommendations.columns)
        .agg(
            *exprs(
                "count(*) AS candidates",
                "avg(rival) AS mean_forward_return",
                "count_if(rival < forward_return) AS candidates_beaten",
            )
        )
    )


def _quarter_end(date_expr: str) -> str:
    return f"last_day(add_months(trunc({date_expr}, 'quarter'), 2))"


def _compute_quarter_end_metrics(nav: DataFrame, risk_free_rate: float) -> DataFrame:
    """Compute the Sharpe ratio to date and next-quarter return at each scheme's last price in each quarter."""
    scheme_window = f"OVER ({SCHEME_WINDOW})"
    expanding_window = f"OVER ({SCHEME_WINDOW} ROWS UNBOUNDED PRECEDING)"
    excess_return = (
        f"avg(change) {expanding_window} - {double(risk_free_rate / TRADING_DAYS)}"
    )
    has_next_quarter_price = (
        f"lead(review_date) {scheme_window} = {_quarter_end('review_date + 1')}"
    )
    return (
        nav.selectExpr(
            "amfi_code",
            "nav_date",
            "nav",
            f"nav / lag(nav) {scheme_window} - 1 AS change",
        )
        .selectExpr(
            "*",
            f"{_quarter_end('nav_date')} AS review_date",
            f"lead(nav_date) {scheme_window} AS next_date",
            f"{annualised_ratio(excess_return, f'stddev_samp(change) {expanding_window}')} AS sharpe_ratio_daily",
        )
        .filter("(next_date <= review_date) IS NOT TRUE")
        .selectExpr(
            "amfi_code",
            "nav_date",
            "review_date",
            "sharpe_ratio_daily",
            "change IS NOT NULL AS has_return",
            f"IF({has_next_quarter_price}, lead(nav) {scheme_window} / nav - 1, 0) AS forward_return",
        )
    )
