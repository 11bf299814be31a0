"""Queries that run each streaming job until all recorded data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leadflow.operators import envelopes
from leadflow.queries.recording import NOW, SAMPLE_AUTH, Recording
from leadflow.streaming.dead_letters import LedgerIngest, PayloadStore, QueueInflow
from leadflow.streaming.deliveries import DeliveryHealth, UnmatchedDeliveries
from leadflow.streaming.leases import LeaseStream
from leadflow.streaming.submissions import (
    RejectionAlerts,
    RepeatedLeads,
    SubmissionStream,
)


def stream_token_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue token leases from the request stream and return the stored leases."""
    data = Recording(spark, data_dir)
    job = LeaseStream(spark, data.output("stream"))
    job.start(data.auth_requests.read_stream()).awaitTermination()
    return job.leases.read()


def stream_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate, deliver and route the submission stream, then count queue records per submission."""
    data = Recording(spark, data_dir)
    job = data.submission_job()
    stream = SubmissionStream(
        spark, data.output("stream"), job, data.stored_leases(), shipping_delay=None
    )
    stream.start(data.lead_submissions.read_stream()).awaitTermination()
    queued_counts = (
        envelopes.unwrap_envelopes(job.queue.read())
        .groupBy("request_id")
        .agg(count("*").alias("records"))
    )
    responses = job.responses.read().withColumn(
        "request_id", envelopes.derive_request_id()
    )
    return responses.join(queued_counts, "request_id", "left").selectExpr(
        "seq",
        "verdict",
        "route",
        "http_status",
        "response_body",
        "int(coalesce(records, 0)) queued_records",
    )


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when one address fails authentication five times within ten minutes."""
    data = Recording(spark, data_dir)
    job = RejectionAlerts(
        spark,
        data.output("stream"),
        SAMPLE_AUTH,
        data.stored_leases(),
        shipping_delay=None,
    )
    job.start(data.lead_submissions.read_stream()).awaitTermination()
    return job.alerts.read()


def stream_repeated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag leads resubmitted within a day, since each duplicate is delivered again."""
    data = Recording(spark, data_dir)
    job = RepeatedLeads(spark, data.output("stream"))
    job.start(data.lead_submissions.read_stream()).awaitTermination()
    return job.repeats.read()


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly success, timeout and latency metrics from the downstream API's result stream."""
    data = Recording(spark, data_dir)
    job = DeliveryHealth(spark, data.output("stream"))
    job.start(data.delivery_results.read_stream()).awaitTermination()
    return job.report()


def stream_unmatched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the submission and result streams and report missing, late and unmatched results."""
    data = Recording(spark, data_dir)
    job = UnmatchedDeliveries(spark, data.output("stream"))
    job.start(
        data.lead_submissions.read_stream(), data.delivery_results.read_stream()
    ).awaitTermination()
    return job.problems.read()


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register requests from the dead-letter stream and return the updated ledger."""
    data = Recording(spark, data_dir)
    job = LedgerIngest(data.output("stream"), data.stored_ledger(), clock=lambda: NOW)
    job.start(data.dead_letters.read_stream()).awaitTermination()
    return job.ledger.read()


def stream_payload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each request's latest payload from the stream into a table that outlives queue retention."""
    data = Recording(spark, data_dir)
    job = PayloadStore(spark, data.output("stream"))
    job.start(data.dead_letters.read_stream()).awaitTermination()
    return job.payloads.read()


def stream_queue_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of incoming queue records and of invalid records that cannot be retried."""
    data = Recording(QueueInflow.own_session(spark), data_dir)
    job = QueueInflow(spark, data.output("stream"))
    job.start(data.dead_letters.read_stream()).awaitTermination()
    return job.hours.read()
