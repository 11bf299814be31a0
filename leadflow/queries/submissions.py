"""Lead submission queries, from request log ingestion to downstream delivery and the dead-letter queue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from leadflow.functions.evaluation import all_once
from leadflow.operators import authentication, envelopes, leads
from leadflow.operators import ledger as ledger_rules
from leadflow.plans import dead_letters, request_logs
from leadflow.plans.intake import run_intake, run_until_recovered
from leadflow.plans.ledger_upkeep import open_ledger
from leadflow.plans.token_issuance import lease_table
from leadflow.queries.recording import NOW, SAMPLE_AUTH, SAMPLE_DELIVERY, Recording
from leadflow.reports import capacity, lead_flow
from leadflow.session import materialize


def request_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both request logs into one table by endpoint and date, dropping duplicates from log shipping."""
    data = Recording(spark, data_dir)
    table = request_logs.request_table(spark, data.output("requests"))
    request_logs.ingest(table, data.auth_requests.read(), data.lead_submissions.read())
    return table.read().select(
        "endpoint",
        "seq",
        "received_at",
        "received_date",
        "remote_addr",
        "query_string",
        array_size("headers").alias("header_count"),
        "body",
    )


def submission_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the retry flag and both authentication headers from each submission."""
    credentials = authentication.with_credentials(
        Recording(spark, data_dir).lead_submissions.read()
    )
    return credentials.select(
        "seq", "is_retry", "auth_token", "auth_id", "headers_present"
    ).distinct()


def decrypt_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the client IP address from each submission's ID header."""
    credentials = authentication.with_credentials(
        Recording(spark, data_dir).lead_submissions.read()
    )
    clients = authentication.with_client_ip(credentials, SAMPLE_AUTH.key)
    return all_once(clients.select("seq", "plaintext", "ip")).distinct()


def auth_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate each submission against the lease that was active when it was received."""
    return (
        Recording(spark, data_dir)
        .verdicts()
        .select("seq", "verdict", "ip", "lease_issued_at")
    )


def normalize_lead_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request body to compact JSON, preserving field order and flagging malformed bodies."""
    return leads.with_lead_json(Recording(spark, data_dir).bodies()).select(
        "seq", "body_valid", "lead_json"
    )


def leads_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each submitted lead, regardless of its schema, to the XML format of the downstream API."""
    return leads.with_lead_xml(Recording(spark, data_dir).bodies()).select(
        "seq", "converted", "lead_xml"
    )


def deliver_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each accepted lead once and store the request with its raw response."""
    data = Recording(spark, data_dir)
    sender = data.submission_job(replace(SAMPLE_DELIVERY, is_public=True)).courier
    sender.send_unsent(data.verdicts(), data.lead_submissions.read())
    request_columns = ["content_type", "auth_header", "timeout_seconds", "request_body"]
    return sender.calls.read().select(
        "seq", *request_columns, "status_code", "response_body", "error_kind"
    )


def dead_letter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each failed lead in an envelope with a new request ID and publish it to an empty queue."""
    data = Recording(spark, data_dir)
    queue = data.empty_queue()
    failed = materialize(
        data.routed().filter("route = 'dead_lettered'").select("seq", "received_at")
    )
    dead_letters.publish(
        leads.with_lead_json(leads.with_body(failed, data.lead_submissions.read())),
        queue,
    )
    request_ids = failed.select(
        "seq", envelopes.derive_request_id().alias("request_id")
    )
    return request_ids.join(
        envelopes.unwrap_envelopes(queue.read()), "request_id"
    ).selectExpr(
        "seq",
        "request_id",
        "lead_json",
        "string(record_value) envelope",
        "length(record_value) value_bytes",
    )


def process_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate submissions, deliver them as XML, dead-letter the failures and return the responses."""
    data = Recording(spark, data_dir)
    job = data.submission_job()
    job.process(data.lead_submissions.read(), data.leases())
    return job.responses.read().select(
        "seq", "verdict", "route", "http_status", "response_body"
    )


def intake_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake from the raw logs into a new ledger and join each ledger row to its submission and lead."""
    data = Recording(spark, data_dir)
    job = data.submission_job()
    leases = lease_table(spark, data.output("leases"))
    ledger = open_ledger(spark, data.output("ledger"))
    run_intake(
        data.auth_requests.read(),
        data.lead_submissions.read(),
        leases,
        job,
        ledger,
        NOW,
    )
    return (
        ledger.read()
        .join(envelopes.valid_envelopes(job.queue.read()), "request_id")
        .join(job.responses.read(), "request_id")
        .select("seq", *leads.lead_fields(), *ledger_rules.COLUMNS)
    )


def intake_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake, then retry failed leads through the same pipeline until each is delivered or abandoned."""
    data = Recording(spark, data_dir)
    job = data.submission_job()
    retry_job = data.recovery_job(job.queue)
    leases = lease_table(spark, data.output("leases"))
    run_until_recovered(
        data.auth_requests.read(),
        data.lead_submissions.read(),
        leases,
        job,
        retry_job,
        NOW,
    )
    attempts = retry_job.attempts.read().selectExpr(
        "request_id", "attempt AS retry_count", "onward_body AS retry_xml"
    )
    return (
        retry_job.ledger.read()
        .join(job.responses.read(), "request_id")
        .join(attempts, ["request_id", "retry_count"])
        .select(
            "seq",
            "request_id",
            "retry_count",
            "last_retry_status",
            "last_response",
            "updated_ts",
            "retry_xml",
        )
    )


def requeue_lost_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue leads from the request log whose delivery and queue write both failed."""
    data = Recording(spark, data_dir)
    queue = data.empty_queue()
    lost_leads = dead_letters.requeue_lost_leads(
        data.routed_leads(), data.lead_submissions.read(), queue
    )
    request_ids = lost_leads.select(
        "seq", *leads.LEAD_KEY, envelopes.derive_request_id().alias("request_id")
    )
    queued = request_ids.join(envelopes.unwrap_envelopes(queue.read()), "request_id")
    return queued.select("seq", *leads.LEAD_KEY, "lead_json", "request_id")


def intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, delivered, queued and lost submissions per day and lead source."""
    return lead_flow.funnel(Recording(spark, data_dir).routed_leads())


def success_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how daily routing would change if 2xx responses counted as delivered in addition to status 100."""
    impact = lead_flow.success_code_impact(Recording(spark, data_dir).routed())
    return impact.withColumnRenamed("route_then", "route_with_2xx")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads accepted downstream more than once because of duplicate submissions or redundant retries."""
    return lead_flow.duplicate_deliveries(Recording(spark, data_dir).routed_leads())


def lead_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each lead's current state from the submissions, queue and ledger."""
    data = Recording(spark, data_dir)
    return lead_flow.journeys(data.routed_leads(), data.payloads(), data.retry_ledger)


def lead_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types found in unvalidated leads, with first-seen and last-seen timestamps."""
    return lead_flow.schema_profile(Recording(spark, data_dir).lead_submissions.read())


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission counts for clients that account for at least 0.1% of all submissions."""
    heavy_hitters = capacity.heavy_clients(decrypt_client_ids(spark, data_dir))
    return heavy_hitters.withColumnRenamed("submissions", "estimated_submissions")
