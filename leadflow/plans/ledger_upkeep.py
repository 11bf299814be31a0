"""Ledger table setup and the maintenance jobs that update it outside a retry run."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit
from pyspark.sql.types import StructType

from leadflow.operators import envelopes, leads, retries
from leadflow.operators import ledger as rules
from leadflow.session import materialize
from leadflow.settings import MAX_ATTEMPTS
from leadflow.sources.exports import JsonExport
from leadflow.sources.schemas import LEDGER_SCHEMA
from leadflow.sources.tables import InsertOnlyTable, Version, VersionedTable

EXHAUSTED_SCHEMA = (
    "request_id string, retry_count int, last_retry_status string, last_response string, "
    "updated_ts timestamp, has_payload boolean, "
    "lead_sequence string, lead_source string, lead_name string, lead_val string"
)


def open_ledger(
    spark: SparkSession,
    path: str,
    initial_df: DataFrame | None = None,
    view: str | None = None,
) -> VersionedTable:
    """Open the ledger at ``path``. If it does not exist, create it empty or from ``initial_df``.

    If ``view`` is given, register a SQL view of that name that stays current across later writes.
    """
    ledger = VersionedTable(spark, path, LEDGER_SCHEMA, key=("request_id",))
    ledger.create_if_absent(initial_df)
    if view:
        ledger.show_as(view)
    return ledger


def rebuild_ledger(
    queue_df: DataFrame, responses_df: DataFrame, path: str, rebuilt_at: datetime
) -> VersionedTable:
    """Rebuild a lost ledger at ``path`` from the queue and the retry response log.

    Only responses before ``rebuilt_at`` are used. An existing ledger is left unchanged.
    """
    outcomes_df = retries.with_outcome(
        retries.get_latest_responses(
            responses_df.filter(col("responded_at") < rebuilt_at)
        )
    )
    return open_ledger(
        queue_df.sparkSession,
        path,
        rules.rebuild(envelopes.get_queued_ids(queue_df), outcomes_df, rebuilt_at),
    )


def import_ledger(df: DataFrame, path: str) -> VersionedTable:
    """Create a new ledger from a tracking table, matching its six columns by position."""
    spark = df.sparkSession
    df = df.toDF(*rules.COLUMNS).to(StructType.fromDDL(LEDGER_SCHEMA))
    if VersionedTable(spark, path, LEDGER_SCHEMA).latest():
        raise FileExistsError(f"there is a ledger at {path} already")
    checks_df = df.groupBy("request_id").agg(
        expr("count(*) > 1 OR any(create_ts IS NULL) AS is_faulty")
    )
    if not checks_df.filter("is_faulty OR request_id IS NULL").isEmpty():
        raise ValueError(
            "every row of a ledger needs a request id of its own and a creation time"
        )
    return open_ledger(spark, path, df)


def step_label(step: str, timestamp: datetime) -> str:
    """Return the commit label for a step at ``timestamp``, used as its idempotency key."""
    return f"{step}-{timestamp.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


def register(
    ledger: VersionedTable, queue_df: DataFrame, registered_at: datetime
) -> Version | None:
    """Insert any queued requests that are not yet in the ledger."""
    queued_ids_df = materialize(envelopes.get_queued_ids(queue_df))
    new_ids_df = queued_ids_df.join(
        ledger.read_matching(queued_ids_df), "request_id", "left_anti"
    )
    return ledger.merge(rules.build_initial_rows(new_ids_df, registered_at))


def apply_outcomes(
    ledger: VersionedTable, outcomes_df: DataFrame, applied_at: datetime
) -> Version:
    """Backfill outcomes that were received but never written to the ledger. Idempotent per ``applied_at``."""
    updates_df = rules.apply_outcomes(ledger.read(), outcomes_df, applied_at).filter(
        "applied"
    )
    return ledger.merge(updates_df, step_label("apply", applied_at))


def ledger_archive_table(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the archive table of deleted ledger rows. A re-registered request id can be archived again."""
    return InsertOnlyTable(spark, path, LEDGER_SCHEMA, key=("request_id", "create_ts"))


def archive_finished_requests(
    ledger: VersionedTable,
    queue_df: DataFrame,
    archive: InsertOnlyTable,
    max_attempts: int = MAX_ATTEMPTS,
    retired_at: datetime | None = None,
) -> None:
    """Move finished requests to the archive once their message is no longer queued.

    If the message were still queued, the next run would treat the archived request as new and resend it.
    Rows are archived before they are deleted, so an interruption in between loses no data. The ledger
    history closes their last versions at ``retired_at``, which defaults to now.
    """
    finished_df = ledger.read().filter(rules.is_final(max_attempts))
    to_archive_df = materialize(
        finished_df.join(envelopes.get_queued_ids(queue_df), "request_id", "left_anti")
    )
    archive.insert_missing(to_archive_df)
    deleted_at = greatest("updated_ts", lit(retired_at or datetime.now(UTC)))
    ledger.merge(to_archive_df.withColumn("updated_ts", deleted_at), delete_if="true")


def export_table(spark: SparkSession, path: str) -> JsonExport:
    """Return the export of exhausted requests, stored as a directory of JSON Lines files."""
    return JsonExport(spark, path, EXHAUSTED_SCHEMA)


def export_exhausted(
    ledger_df: DataFrame,
    queue_df: DataFrame,
    export: JsonExport,
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Overwrite the export with the requests that exhausted their attempts without success, and their leads."""
    exhausted_df = ledger_df.filter(
        f"retry_count >= {max_attempts:d} AND NOT last_retry_status <=> 'Success'"
    )
    payloads_df = envelopes.latest_payloads(envelopes.valid_envelopes(queue_df))
    joined_df = exhausted_df.join(payloads_df, "request_id", "left")
    export.replace(
        joined_df.select(
            "*", isnotnull("lead").alias("has_payload"), *leads.lead_fields()
        )
    )
