"""Model tests on held-out outcomes and on small synthetic inputs with little training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import datediff, lit

from fundwright.models import lapse, peers, risk_grades
from fundwright.operators.scorecard import comparable_schemes
from fundwright.plans.catalog import all_queries
from fundwright.tables import read_tables
from tests.compare import run_sql_definition
from tests.helpers import day, frame, returns_frame, rows, transactions_frame


@pytest.fixture(scope="module")
def large(spark, data_dir):
    return read_tables(spark, str(data_dir / "sf0.1"))


def test_lapse_predictions_meet_holdout_auc_and_calibration_thresholds(large):
    predictions = lapse.predict_lapses(large.transactions)
    pdf = predictions.toArrow().to_pandas()
    report = lapse.evaluate_predictions(predictions).first()
    n_pos = pdf.lapsed.sum()
    n_neg = (~pdf.lapsed).sum()
    auc = (pdf.lapse_probability.rank()[pdf.lapsed].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert min(n_pos, n_neg) >= 200
    assert pdf.lapse_probability.between(0, 1).all()
    assert auc >= 0.65
    assert abs(pdf.lapse_probability.mean() - pdf.lapsed.mean()) <= 0.04
    assert (report.investors, report.roc_auc) == (
        len(pdf),
        pytest.approx(auc, abs=1e-12),
    )


def test_lapse_population_and_labels_match_pandas_reference(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    pdf = run_sql_definition("transactions_clean", source_dir).to_pandas(
        date_as_object=False
    )
    sip_pdf = pdf[pdf.transaction_type == "SIP"].dropna(subset=["investor_id"])
    end_date = sip_pdf.transaction_date.max()
    cutoff = end_date - pd.Timedelta(days=180)
    expected = [
        (investor, cutoff.date(), len(prior_dates), (end_date - dates.max()).days >= 90)
        for investor, dates in sip_pdf.groupby("investor_id").transaction_date
        if len(prior_dates := dates[dates <= cutoff]) >= 6
        and (cutoff - prior_dates.max()).days < 35
    ]
    assert (
        rows(
            lapse.predict_lapses(read_tables(spark, source_dir).transactions).drop(
                "lapse_probability"
            )
        )
        == expected
    )


def test_lapse_probabilities_have_no_post_cutoff_leakage(spark, data_dir):
    transactions = read_tables(spark, str(data_dir / "sf0.01")).transactions
    predictions = lapse.predict_lapses(transactions)
    days_after = datediff("transaction_date", lit(predictions.first().cutoff_date))
    masked_predictions = lapse.predict_lapses(
        transactions.where((days_after <= 0) | (days_after == 180))
    )
    assert dict(
        rows(masked_predictions, "investor_id", "lapse_probability")
    ) == pytest.approx(dict(rows(predictions, "investor_id", "lapse_probability")))


def test_lapse_probability_is_constant_without_training_data(spark):
    history = [("A", day(n), 1, "SIP", 0) for n in range(6)]
    history += [("B", day(185), None, "SIP", 5), (None, day(999), 1, "SIP", 5)]
    assert rows(lapse.predict_lapses(transactions_frame(spark, history))) == [
        ("A", day(5), 6, True, 0.5)
    ]


def test_predicted_grades_meet_holdout_accuracy_threshold(large):
    predictions = risk_grades.predict_grades(large.returns, large.performance)
    pdf = predictions.toArrow().to_pandas()
    labelled_pdf = pdf.dropna(subset=["given_grade"])
    accuracy = (labelled_pdf.given_grade == labelled_pdf.predicted_grade).mean()
    assert set(pdf.predicted_grade) <= set(risk_grades.GRADES)
    assert len(labelled_pdf) >= 200
    assert accuracy >= 0.7
    assert rows(risk_grades.compute_accuracy(predictions))[0] == (
        None,
        len(labelled_pdf),
        pytest.approx(accuracy),
    )


def test_grade_prediction_excludes_own_label(spark):
    volatilities = {1: 0.02, 2: 0.0201, 3: 0.0, 4: 1e-5}
    returns = returns_frame(
        spark,
        {code: [vol, -vol] * 45 for code, vol in volatilities.items()}
        | {5: [0.1] * 89},
    )

    def predict(grades):
        vendor = frame(spark, "amfi_code BIGINT, risk_grade STRING", grades.items())
        return [row[2:] for row in rows(risk_grades.predict_grades(returns, vendor))]

    assert predict({1: "High", 2: "Very High", 3: "Low", 4: "low", 5: "Low"})[:2] == [
        ("High", "Very High", True),
        ("Very High", "High", True),
    ]
    assert predict({3: "Low"})[2:] == [("Low", "Moderate", True), (None, "Low", None)]


def metrics_frame(spark, points):
    ddl = "amfi_code BIGINT, " + ", ".join(
        f"{feature} DOUBLE" for feature in peers.FEATURES
    )
    return frame(spark, ddl, [(code, *point) for code, point in enumerate(points)])


def test_peer_clusters_are_converged_compact_and_ordered_by_volatility(large):
    pdf = peers.cluster_peers(comparable_schemes(large.metrics)).toArrow().to_pandas()
    features = pdf[list(peers.FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(pdf.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.cluster_id - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.daily_return_std.is_monotonic_increasing
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= 0.25 * (scaled**2).to_numpy().sum()


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    points = [(0.1, 0.3, 1, 0), (0.1, 0.1, 1, 0), (0.1, 0.3, 1, 0), (0.1, 0.2, None, 0)]
    clusters = peers.cluster_peers(metrics_frame(spark, points))
    assert rows(clusters, "amfi_code", "cluster_id") == [(0, 2), (1, 1), (2, 2)]


def test_no_cluster_is_empty_when_most_points_are_identical(spark):
    points = [(0, 0, 0, 0)] * 200 + [(0, 10.0**-n, 0, 0) for n in range(6)]
    clusters = peers.cluster_peers(metrics_frame(spark, points))
    assert rows(clusters.select("cluster_id").distinct()) == [(n,) for n in range(1, 6)]


@pytest.mark.parametrize(
    "name", ["sip_lapse_model", "risk_grade_model", "fund_peer_clusters"]
)
def test_models_handle_edge_case_and_empty_sources(spark, awkward_dir, empty_dir, name):
    query = all_queries()[name]
    keys = [row[0] for row in query(spark, awkward_dir).collect()]
    assert keys and len(keys) == len(set(keys))
    assert query(spark, empty_dir).collect() == []
