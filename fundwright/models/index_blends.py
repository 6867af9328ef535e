"""Find the blend of market indices that each scheme tracks most closely (Sharpe's style analysis).

Blend weights sum to 1, so the active return against a blend is the weighted sum of the scheme's active returns
against the individual indices. Spark aggregates their covariance matrix per scheme. The optimal blend is the
minimum-norm point of their convex hull, which Wolfe's algorithm (1976) finds exactly in a few iterations.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from fundwright.functions.sql import double, exprs
from fundwright.functions.stats import TRADING_DAYS
from fundwright.operators.frames import create_report_df
from fundwright.operators.joins import lookup
from fundwright.runtime import checkpoint, checkpoint_with_stats

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tracking error below this is rounding noise.
_TOLERANCE = 1e-7
_SCHEMA = "amfi_code BIGINT, index_name STRING, observations BIGINT, weight DOUBLE, blend_tracking_error DOUBLE"


def fit_index_blends(
    aligned: DataFrame, index_returns: DataFrame, min_days: int = 30
) -> DataFrame:
    """Return each candidate index's `weight` in the long-only blend that minimizes a scheme's annual tracking error.

    Candidates are indices with a return on more than half of the market dates. Each scheme is fitted on the dates
    where it and all candidates have a return, and is excluded if there are fewer than `min_days` such dates.
    """
    market_df = checkpoint(index_returns.filter("is_market_date"))
    num_market_dates = market_df.selectExpr("count(DISTINCT close_date)").scalar()
    non_null_df = market_df.filter("index_return IS NOT NULL")
    candidates = checkpoint_with_stats(
        non_null_df.groupBy("index_name")
        .count()
        .filter(col("count") * 2 > num_market_dates)
    )
    if not candidates.rows:
        return create_report_df(aligned.sparkSession, [], _SCHEMA)
    returns_by_date = checkpoint_with_stats(
        non_null_df.join(candidates.frame, "index_name", "left_semi")
        .groupBy(*exprs("close_date AS nav_date"))
        .agg(
            *exprs(
                "sort_array(collect_list(struct(index_name, index_return))).index_return AS indices"
            )
        )
        .filter(f"size(indices) = {candidates.rows}")
    )
    upper_indices = np.triu_indices(candidates.rows)
    covariance_exprs = (
        f"covar_samp(daily_return - indices[{i}], daily_return - indices[{j}])"
        for i, j in zip(*upper_indices)
    )

    @arrow_udf("weights ARRAY<DOUBLE>, variance DOUBLE")
    def solve_blends(upper_triangles: pa.Array) -> pa.Array:
        blends = []
        for upper_triangle in (
            upper_triangles.flatten().to_numpy().reshape(len(upper_triangles), -1)
        ):
            covariance = np.empty((upper_indices[0][-1] + 1,) * 2)
            covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
            weights = solve_min_variance_weights(covariance)
            blends.append(
                {"weights": weights, "variance": weights @ covariance @ weights}
            )
        return pa.array(
            blends,
            pa.struct({"weights": pa.list_(pa.float64()), "variance": pa.float64()}),
        )

    tracking_error = f"sqrt({TRADING_DAYS} * greatest(blend.variance, 0))"
    return (
        lookup(
            aligned.filter("daily_return IS NOT NULL"),
            returns_by_date,
            ["nav_date"],
            spread_by="amfi_code",
        )
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "count(*) AS observations",
                f"array({', '.join(covariance_exprs)}) AS triangle",
            )
        )
        .filter(f"observations >= {max(min_days, 2)}")
        .withColumn("blend", solve_blends("triangle"))
        .withColumn(
            "names",
            candidates.frame.selectExpr(
                "sort_array(collect_list(index_name))"
            ).scalar(),
        )
        .selectExpr("*", "posexplode(blend.weights) AS (n, weight)")
        .selectExpr(
            "amfi_code",
            "names[n] AS index_name",
            "observations",
            "weight",
            f"IF({tracking_error} < {double(_TOLERANCE)}, 0, {tracking_error}) AS blend_tracking_error",
        )
    )


def solve_min_variance_weights(covariance: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize `weights @ covariance @ weights`."""
    scaled_cov = covariance / (covariance.diagonal().max() or 1.0)
    weights = np.eye(len(scaled_cov))[scaled_cov.diagonal().argmin()]
    while True:
        active = weights > 0
        active[(scaled_cov @ weights).argmin()] = True
        trial = weights
        while ((target := _solve_active_set(scaled_cov, active)) < 0).any():
            step_sizes = np.divide(
                trial, trial - target, out=np.full(len(trial), np.inf), where=target < 0
            )
            trial = np.maximum(trial + step_sizes.min() * (target - trial), 0)
            active[step_sizes.argmin()] = False
        if not target @ scaled_cov @ target < weights @ scaled_cov @ weights:
            return weights
        weights = target


def _solve_active_set(covariance: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Return the minimum-variance weights over the `active` indices, without the non-negativity constraint."""
    kkt_matrix = np.pad(covariance[np.ix_(active, active)], (0, 1), constant_values=1)
    kkt_matrix[-1, -1] = 0
    weights = np.zeros(len(covariance))
    weights[active] = np.linalg.lstsq(
        kkt_matrix, np.eye(len(kkt_matrix))[-1], rcond=None
    )[0][:-1]
    return weights / weights.sum()
