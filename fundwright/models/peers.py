"""Cluster schemes into peer groups using k-means on standardised return, volatility, beta and drawdown."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundwright.functions.sql import double, exprs
from fundwright.functions.stats import stable_stddev
from fundwright.runtime import run_concurrently, checkpoint_with_stats

FEATURES = ("daily_return_mean", "daily_return_std", "beta", "max_drawdown")

_MIN_STARTS = 3
_MAX_STARTS = 30
_MAX_ITERATIONS = 300


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence with several seeds and return the best model, retrying while it has an empty cluster."""

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0,
            maxIter=_MAX_ITERATIONS,
            initSteps=2 + seed // _MIN_STARTS,
        ).fit(features_df)
        summary = model.summary
        if summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"The clusters did not converge in {_MAX_ITERATIONS} iterations"
            )
        return (
            num_clusters - sum(size > 0 for size in summary.clusterSizes),
            summary.trainingCost,
            model,
        )

    for first_seed in range(0, _MAX_STARTS, _MIN_STARTS):
        fits = run_concurrently(
            features_df.sparkSession,
            {
                str(seed): partial(fit_with_seed, seed)
                for seed in range(first_seed, first_seed + _MIN_STARTS)
            },
        )
        num_empty, _, model = min(fits.values(), key=lambda fit: fit[:2])
        if not num_empty:
            return model
    raise RuntimeError(f"Each of {_MAX_STARTS} starts left a cluster empty")


def cluster_peers(metrics: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign a `cluster_id` to each scheme that has all four features. IDs are ordered by ascending mean volatility.

    Fewer than `num_clusters` clusters are returned only if there are fewer distinct feature vectors.
    """
    schemes = checkpoint_with_stats(
        metrics.select("amfi_code", *FEATURES).dropna(),
        *(f"coalesce(avg({name}), 0) AS {name}_mean" for name in FEATURES),
        *(f"coalesce({stable_stddev(name)}, 0) AS {name}_spread" for name in FEATURES),
    )

    def standardise(name: str) -> str:
        mean = schemes.figures[f"{name}_mean"]
        stddev = schemes.figures[f"{name}_spread"]
        return f"({name} - {double(mean)}) / {double(stddev)}" if stddev else "0D"

    features_expr = f"array({', '.join(map(standardise, FEATURES))})"
    if (
        schemes.frame.select(*FEATURES).distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        clustered_df = schemes.frame.withColumn("prediction", expr(features_expr))
    else:
        features_df = schemes.compact().withColumn(
            "features", array_to_vector(expr(features_expr))
        )
        clustered_df = _fit_kmeans(features_df, num_clusters).transform(features_df)
    cluster_ids_df = (
        clustered_df.groupBy("prediction")
        .agg(
            *exprs(
                "avg(daily_return_std) AS volatility", "min(amfi_code) AS first_member"
            )
        )
        .selectExpr(
            "prediction",
            "row_number() OVER (ORDER BY volatility, first_member) AS cluster_id",
        )
    )
    return clustered_df.join(broadcast(cluster_ids_df), "prediction").select(
        "amfi_code", *FEATURES, "cluster_id"
    )
