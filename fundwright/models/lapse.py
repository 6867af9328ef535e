"""Predict the probability that a regular SIP investor stops paying, as a successor to the fixed gap rule.

Predictions are made as of a cutoff 180 days before the data ends, so that their outcomes are
known. To avoid leaking data from after that cutoff, the model is trained on examples from a second
cutoff another 180 days earlier, whose labels were known by the prediction cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, lit

from fundwright.functions.dates import DAYS_PER_YEAR
from fundwright.functions.sql import double, exprs
from fundwright.operators.investors import MAX_GAP_DAYS, MIN_INSTALMENTS, instalments
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import checkpoint, checkpoint_with_stats

HORIZON_DAYS = 180
LAPSE_DAYS = 90

# The period length divides the horizon evenly, so no period spans a cutoff.
_PERIOD_DAYS = 30
_MONTH_DAYS = double(DAYS_PER_YEAR / 12)
_FEATURES = {
    "missed_share": f"missed / (tenure / {_MONTH_DAYS} + 3)",
    "missed_lately": "log1p(missed_in_last_year)",
    "overdue": "double(silence > 31)",
    "silence_months": f"silence / {_MONTH_DAYS}",
    "log_tenure": "log1p(tenure)",
    "log_recent_sips": "log1p(sips_in_last_quarter)",
    "log_amount": "log1p(paid / sip_count)",
}
_CATEGORIES = ("payment_mode", "age_group")


def _aggregate_periods(sips: DataFrame, last_day: int) -> DataFrame:
    """Aggregate instalments per investor and period. `newest` and `oldest` are in days before `last_day`."""
    gap_days = "lead(newest) OVER (PARTITION BY investor_id ORDER BY period) - oldest"
    return (
        sips.selectExpr("*", f"{last_day} - unix_date(transaction_date) AS age")
        .groupBy(*exprs("investor_id", f"age DIV {_PERIOD_DAYS} AS period"))
        .agg(
            *exprs(
                "count(*) AS sips",
                "sum(double(amount_inr)) AS paid",
                "min(age) AS newest",
                "max(age) AS oldest",
                *(f"max(hash({category})) AS {category}" for category in _CATEGORIES),
            )
        )
        .selectExpr(
            "*", f"greatest(rint(({gap_days}) / {_MONTH_DAYS}) - 1, 0) AS missed"
        )
    )


def _build_examples(periods: DataFrame) -> DataFrame:
    """Build labelled examples for regular investors at the prediction cutoff and the earlier `is_training` cutoff."""
    cutoff_filter = "FILTER (WHERE before_cutoff >= 0)"
    return (
        periods.selectExpr("*", f"explode(array(0, {HORIZON_DAYS})) AS shift")
        .filter("newest >= shift")
        .selectExpr("*", f"newest - shift - {HORIZON_DAYS} AS before_cutoff")
        .groupBy(*exprs("investor_id", "shift > 0 AS is_training"))
        .agg(
            *exprs(
                f"min(newest - shift) >= {LAPSE_DAYS} AS lapsed",
                f"sum(sips) {cutoff_filter} AS sip_count",
                f"sum(paid) {cutoff_filter} AS paid",
                f"sum(missed) {cutoff_filter} AS missed",
                f"min(before_cutoff) {cutoff_filter} AS silence",
                f"max(before_cutoff + oldest - newest) {cutoff_filter} AS tenure",
                f"sum(IF(before_cutoff < 360, missed, 0)) {cutoff_filter} AS missed_in_last_year",
                f"sum(IF(before_cutoff < 90, sips, 0)) {cutoff_filter} AS sips_in_last_quarter",
                *(
                    f"min_by({category}, period) {cutoff_filter} AS {category}"
                    for category in _CATEGORIES
                ),
            )
        )
        .filter(f"sip_count >= {MIN_INSTALMENTS} AND silence < {MAX_GAP_DAYS}")
    )


def _with_probability(examples: DataFrame) -> DataFrame:
    features_df = examples.selectExpr(
        "*",
        "double(lapsed) AS label",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    categorical_cols = list(_CATEGORIES)
    hasher = FeatureHasher(
        numFeatures=64,
        inputCols=categorical_cols,
        categoricalCols=categorical_cols,
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*_FEATURES, "categories"], outputCol="features"
    )
    assembled_df = assembler.transform(hasher.transform(features_df))
    model = LogisticRegression(regParam=0.005, tol=1e-4, family="binomial").fit(
        assembled_df.filter("is_training")
    )
    # Score in SQL: `model.transform` would serialize the training summary, and with it the session, to the executors.
    terms = [
        f"{double(weight)} * x[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
        if weight
    ]
    log_odds = " + ".join([double(model.intercept), *terms])
    return assembled_df.withColumn("x", vector_to_array("features")).selectExpr(
        "*", f"1 / (1 + exp(-({log_odds}))) AS lapse_probability"
    )


def predict_lapses(transactions: DataFrame) -> DataFrame:
    """Return the lapse probability and actual outcome for each investor who was paying regularly at the cutoff.

    An investor has `lapsed` if their last instalment was 90 or more days before the data ends.
    If the training set lacks either class, every investor gets its Laplace-smoothed lapse rate.
    """
    sips = instalments(transactions)
    (last_day,) = sips.selectExpr(
        "coalesce(max(unix_date(transaction_date)), 0)"
    ).first()
    examples = checkpoint_with_stats(
        _build_examples(_aggregate_periods(sips, last_day)),
        "count_if(is_training) AS cases",
        "count_if(is_training AND lapsed) AS lapses",
    )
    num_training = examples.figures["cases"]
    num_lapses = examples.figures["lapses"]
    if 0 < num_lapses < num_training:
        scored_df = _with_probability(examples.compact())
    else:
        scored_df = examples.frame.withColumn(
            "lapse_probability", lit((num_lapses + 1) / (num_training + 2))
        )
    cutoff_expr = f"date_from_unix_date({last_day - HORIZON_DAYS}) AS cutoff_date"
    return checkpoint(
        scored_df.filter("NOT is_training").selectExpr(
            "investor_id", cutoff_expr, "sip_count", "lapsed", "lapse_probability"
        )
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: calibration, Brier score and exact ROC AUC."""
    stats_by_probability = checkpoint_with_stats(
        predictions.groupBy("lapse_probability").agg(
            *exprs(
                "count_if(lapsed) AS lapses",
                "count_if(NOT lapsed) AS stays",
                "sum(lapse_probability) AS expected",
                "sum(pow(lapse_probability - int(lapsed), 2)) AS squared_error",
            )
        )
    )
    order_by = [asc("lapse_probability")]
    return with_preceding_total(
        stats_by_probability.frame,
        "stays_below",
        order_by,
        weight="stays",
        rows=stats_by_probability.rows,
    ).selectExpr(
        "coalesce(sum(lapses + stays), 0) AS investors",
        "sum(lapses) / sum(lapses + stays) AS lapsed_share",
        "sum(expected) / sum(lapses + stays) AS mean_probability",
        "sum(squared_error) / sum(lapses + stays) AS brier_score",
        "try_divide(sum(lapses * (stays_below + stays / 2)), double(sum(lapses)) * sum(stays)) AS roc_auc",
    )
