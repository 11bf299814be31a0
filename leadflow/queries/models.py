"""Queries that train models on either the earlier part of the recording or the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.models import (
    caller_anomalies,
    failure_families,
    lead_refusal,
    retry_success,
    volume_forecast,
)
from leadflow.operators.authentication import filter_first_time_submissions
from leadflow.queries.recording import LAST_WEEK, NOW, Recording


def retry_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January's retries, predict each later attempt's success probability, and save the model."""
    data = Recording(spark, data_dir)
    return retry_success.train_and_test(
        data.retry_outcomes(), data.payloads(), NOW, data.output("model")
    )


def lead_refusal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier leads, predict refusal probabilities for the final week, and save the model."""
    data = Recording(spark, data_dir)
    submissions = data.lead_submissions.read()
    results = data.delivery_results.read()
    return lead_refusal.train_and_test(
        submissions, results, LAST_WEEK, data.output("model")
    )


def submission_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week's hourly submissions from earlier weeks and include the actual counts."""
    submissions = filter_first_time_submissions(
        Recording(spark, data_dir).lead_submissions.read()
    )
    return volume_forecast.forecast_hours(submissions, LAST_WEEK)


def caller_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per remote address from its rejections, bypasses, claimed clients and timing."""
    verdicts = Recording(spark, data_dir).verdicts("remote_addr")
    return caller_anomalies.score(caller_anomalies.build_caller_profiles(verdicts))


def failure_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delivery and retry failure messages and flag new clusters."""
    data = Recording(spark, data_dir)
    messages = failure_families.extract_failure_messages(
        data.delivery_outcomes(), data.retry_outcomes()
    )
    return failure_families.summarize_families(
        failure_families.cluster_failure_messages(messages)
    )
