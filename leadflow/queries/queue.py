"""Queries over the dead-letter queue and its lead payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import envelopes, leads
from leadflow.plans import dead_letters
from leadflow.queries.recording import Recording
from leadflow.reports import queue_health


def queue_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive queue records before they expire and return each record's size and SHA-256 hash."""
    data = Recording(spark, data_dir)
    archive = dead_letters.archive_table(spark, data.output("archive"))
    dead_letters.archive_queue(data.dead_letters, archive)
    return archive.read().selectExpr(
        *envelopes.POSITION_COLUMNS,
        "topic",
        "record_ts",
        "length(record_value) AS value_bytes",
        "sha2(record_value, 256) AS value_sha256",
    )


def valid_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queue records that have a request id and a lead, parsed with the fixed envelope schema."""
    valid_records = Recording(spark, data_dir).envelopes()
    return valid_records.select(
        *envelopes.POSITION_COLUMNS, "request_id", leads.has_id(), *leads.lead_fields()
    )


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid queue records that the retry job skips and return each with its reason."""
    data = Recording(spark, data_dir)
    quarantine = dead_letters.quarantine_table(spark, data.output("quarantine"))
    dead_letters.quarantine_invalid(data.dead_letters, quarantine)
    return quarantine.read().selectExpr(
        *envelopes.POSITION_COLUMNS,
        "record_ts",
        "reason",
        "request_id",
        "length(record_value) AS value_bytes",
    )


def latest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last payload read for each request id, with its record count and first enqueue time."""
    return (
        Recording(spark, data_dir)
        .payloads()
        .select(
            "request_id",
            *envelopes.POSITION_COLUMNS,
            leads.has_id(),
            *leads.lead_fields(),
            "copies",
            "first_queued_at",
        )
    )


def queued_leads_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each queued lead to the XML that a retry would deliver."""
    return leads.with_queued_lead_xml(Recording(spark, data_dir).payloads()).select(
        "request_id", "lead_xml"
    )


def queue_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the queue, which reads silently skip."""
    return queue_health.offset_gaps(Recording(spark, data_dir).dead_letters.read())


def duplicate_queued_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads queued under multiple request ids, which would be retried once per id."""
    return queue_health.duplicate_leads(Recording(spark, data_dir).payloads())


def retry_field_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report queued lead fields that a retry drops because they are not in its fixed schema."""
    return queue_health.field_loss(Recording(spark, data_dir).dead_letters.read())


def dead_letter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose request count in the queue differs from the number acknowledged to callers as queued."""
    data = Recording(spark, data_dir)
    return queue_health.reconcile(data.routed_leads(), data.dead_letters.read())
