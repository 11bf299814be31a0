"""Publish leads to the dead-letter queue, and archive or quarantine its records before they expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadflow.functions.clock import utc_date
from leadflow.operators import envelopes, leads
from leadflow.session import materialize
from leadflow.sources.queues import Queue
from leadflow.sources.schemas import QUEUE_RECORDS_SCHEMA
from leadflow.sources.tables import InsertOnlyTable


def publish(failed_df: DataFrame, queue: Queue, first_try: bool = False) -> None:
    """Publish one envelope per ``(seq, received_at, lead_json)``, skipping those already on the queue.

    A failed write can be partially accepted by the broker, so the queue must be read to find what is
    missing. ``first_try`` skips that read; set it only if no earlier write included any of these leads.
    """
    messages_df = envelopes.wrap_envelopes(failed_df)
    if not first_try:
        queued_ids_df = (
            envelopes.unwrap_envelopes(queue.read()).select("request_id").distinct()
        )
        messages_df = messages_df.join(queued_ids_df, "request_id", "left_anti")
    queue.append(messages_df)


def requeue_lost_leads(
    routed_df: DataFrame, submissions_df: DataFrame, queue: Queue
) -> DataFrame:
    """Requeue the leads whose delivery and queue write both failed, and return those submissions.

    ``routed_df`` holds every submission's route and lead key. Leads delivered or dead-lettered by another
    submission are skipped, and only the latest failed version of each lead is queued. A failed submission
    without a lead key is queued individually, provided that the retry job can parse it.
    """
    # A submission without a lead key forms a group of its own.
    grouped = routed_df.filter(
        "route IN ('queue_failed', 'delivered', 'dead_lettered')"
    ).groupBy(*leads.LEAD_KEY, expr(f"IF({leads.HAS_LEAD_KEY}, NULL, seq)"))
    lead_status_df = grouped.agg(
        expr("bool_and(route = 'queue_failed') AS never_got_through"),
        expr("max(struct(received_at, seq)) AS last"),
    )
    failed_df = materialize(
        lead_status_df.filter("never_got_through").select("last.*", *leads.LEAD_KEY)
    )
    payloads_df = leads.with_lead_json(
        leads.with_body(failed_df, submissions_df)
    ).select(*failed_df.columns, "lead_json")
    requeue_df = materialize(payloads_df).filter("startswith(lead_json, '{')")
    publish(requeue_df, queue)
    return requeue_df


def archive_table(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the archive table of raw queue records, partitioned by record date."""
    schema = f"{QUEUE_RECORDS_SCHEMA}, record_date date"
    return InsertOnlyTable(
        spark, path, schema, (*envelopes.POSITION_COLUMNS, "topic"), ("record_date",)
    )


def archive_queue(queue: Queue, archive: InsertOnlyTable) -> None:
    """Archive every record on the queue, valid or not, before it expires."""
    # Queue positions are unique, so the input needs no deduplication.
    archive.append(
        archive.missing(queue.read().withColumn("record_date", utc_date("record_ts")))
    )


def quarantine_table(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the quarantine table of invalid queue records and their raw bytes, partitioned by reason."""
    schema = f"{QUEUE_RECORDS_SCHEMA}, request_id string, reason string"
    return InsertOnlyTable(
        spark, path, schema, (*envelopes.POSITION_COLUMNS, "topic"), ("reason",)
    )


def quarantine_invalid(queue: Queue, quarantine: InsertOnlyTable) -> None:
    """Quarantine the invalid records that the retry job silently skips."""
    quarantine.insert_missing(
        materialize(envelopes.get_invalid_envelopes(queue.read()))
    )
