"""Queries over the downstream API's delivery result log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.queries.recording import Recording
from leadflow.reports import downstream


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code, response, delivered flag and failure detail for each delivery result."""
    outcomes = Recording(spark, data_dir).delivery_outcomes()
    return outcomes.selectExpr(
        "seq", "outcome_code AS status_code", "response", "delivered", "detail"
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API's outage periods with the number of failed calls in each."""
    return downstream.outage_episodes(Recording(spark, data_dir).delivery_outcomes())


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common delivery failure reasons per day."""
    return downstream.top_failure_reasons(
        Recording(spark, data_dir).delivery_outcomes()
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily API latency percentiles to help tune the delivery timeout."""
    return downstream.latency_percentiles(
        Recording(spark, data_dir).delivery_outcomes()
    )
