"""Predict risk grades from price behaviour, to impute missing grades and flag suspect ones.

The model is a kernel-weighted vote on volatility: every graded scheme votes for its grade, with a weight
that decays with distance in log volatility. It needs only a fixed-size histogram of schemes per
volatility bin and grade, which Spark aggregates. Subtracting a scheme's own vote from the histogram
gives a leave-one-out prediction for that scheme.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fundwright.functions.sql import double, exprs, text, string_literals
from fundwright.functions.stats import TRADING_DAYS
from fundwright.operators.risk import APPETITE_FOR_GRADE
from fundwright.runtime import checkpoint

GRADES = tuple(APPETITE_FOR_GRADE)
DEFAULT_GRADE = "Moderate"
MIN_RETURNS = 90

# Bins are log-spaced 2% apart, starting at an annualized volatility of 0.01%; the last bin is above 1,000%.
_NUM_BINS = 600
_BIN_WIDTH = 0.02
_MIN_VOLATILITY = 1e-4
_KERNEL_BINS = 4


def _leave_one_out_vote(
    counts: np.ndarray, bin_index: int, own_grade: str | None
) -> str:
    """Return the grade with the highest weighted vote at `bin_index`, excluding the scheme's own grade from `counts`."""
    other_counts = counts.copy()
    if own_grade is not None:
        other_counts[bin_index, GRADES.index(own_grade)] -= 1
    if not other_counts.any():
        return DEFAULT_GRADE
    weights = (1 + ((np.arange(_NUM_BINS) - bin_index) / _KERNEL_BINS) ** 2) ** -2
    return GRADES[int(np.argmax(weights @ other_counts))]


def predict_grades(
    returns: DataFrame, performance: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return the vendor grade, predicted grade and a mismatch flag for each scheme with at least `min_returns` returns."""
    scaled_volatility = f"greatest(stddev_samp(daily_return) * sqrt({TRADING_DAYS}) / {double(_MIN_VOLATILITY)}, 1)"
    bin_expr = (
        f"int(least(ln({scaled_volatility}) / {double(_BIN_WIDTH)}, {_NUM_BINS - 1}))"
    )
    vendor_grades = performance.filter(
        f"risk_grade IN ({string_literals(GRADES)})"
    ).selectExpr("amfi_code", "risk_grade AS given_grade")
    schemes = checkpoint(
        returns.groupBy("amfi_code")
        .agg(*exprs("count(*) AS return_observations", f"{bin_expr} AS band"))
        .filter(f"return_observations >= {min_returns}")
        .join(vendor_grades, "amfi_code", "left")
        .selectExpr("*", "concat_ws(' ', band, given_grade) AS cell")
    )
    histogram_rows = (
        schemes.groupBy("cell", "band", "given_grade")
        .agg(*exprs("count(*) AS schemes"))
        .collect()
    )
    counts = np.zeros((_NUM_BINS, len(GRADES)), dtype=np.int64)
    for row in histogram_rows:
        if row.given_grade is not None:
            counts[row.band, GRADES.index(row.given_grade)] = row.schemes
    prediction_entries = ", ".join(
        f"{text(row.cell)}, {text(_leave_one_out_vote(counts, row.band, row.given_grade))}"
        for row in histogram_rows
    )
    return schemes.selectExpr(
        "amfi_code",
        "return_observations",
        "given_grade",
        f"CAST(map({prediction_entries}) AS MAP<STRING, STRING>)[cell] AS predicted_grade",
    ).selectExpr("*", "given_grade <> predicted_grade AS disputed")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute leave-one-out accuracy per vendor grade. The row with a null grade is the total over all graded schemes."""
    return (
        predictions.filter("given_grade IS NOT NULL")
        .rollup("given_grade")
        .agg(
            *exprs(
                "count(*) AS schemes", "count_if(NOT disputed) / count(*) AS accuracy"
            )
        )
    )
