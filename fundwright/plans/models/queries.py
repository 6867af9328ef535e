"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.models import lapse, peers, risk_grades
from fundwright.operators.scorecard import comparable_schemes
from fundwright.runtime import new_folder
from fundwright.sources.parquet_files import write_table
from fundwright.tables import read_tables


def sip_lapse_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each regular SIP investor's lapse probability and write the model's evaluation metrics."""
    predictions = lapse.predict_lapses(read_tables(spark, source_dir).transactions)
    write_table(
        lapse.evaluate_predictions(predictions),
        output_dir or new_folder(spark, "models"),
        "sip_lapse_quality",
    )
    return predictions


def risk_grade_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each scheme's risk grade from its returns and write the holdout accuracy."""
    tables = read_tables(spark, source_dir)
    predictions = risk_grades.predict_grades(tables.returns, tables.performance)
    write_table(
        risk_grades.compute_accuracy(predictions),
        output_dir or new_folder(spark, "models"),
        "risk_grade_accuracy",
    )
    return predictions


def fund_peer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster comparable schemes into five peer groups by return, volatility, beta and drawdown."""
    return peers.cluster_peers(
        comparable_schemes(read_tables(spark, source_dir).metrics)
    )
