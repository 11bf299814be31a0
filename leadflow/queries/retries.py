"""Queries for retry runs and the retry ledger."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from leadflow.functions.clock import DAY, whole_units_between
from leadflow.operators import leads, retries
from leadflow.plans import ledger_history as history
from leadflow.plans import ledger_upkeep
from leadflow.plans.retry_runs import RetrySender
from leadflow.queries.recording import NOW, Recording
from leadflow.reports import backlog, lead_flow
from leadflow.session import materialize
from leadflow.sources.endpoints import RecordedEndpoint
from leadflow.sources.tables import Version, VersionedTable

# A budgeted run attempts up to 1 / BUDGET_DIVISOR of the initially due requests, rounded up.
BUDGET_DIVISOR = 3

LEDGER_VIEW = "lead_request_tracking"


def ledger_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert queued requests that are missing from the ledger and return the updated ledger."""
    data = Recording(spark, data_dir)
    ledger = data.stored_ledger()
    return _flag_changed_rows(
        ledger,
        ledger_upkeep.register(ledger, data.dead_letters.read(), NOW),
        "inserted",
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests due in the next run with their payloads, numbered oldest first."""
    return retries.with_send_position(
        retries.get_due_requests(Recording(spark, data_dir).stock())
    ).select(
        "request_id",
        "send_position",
        "attempt",
        "last_retry_status",
        "create_ts",
        *leads.lead_fields(),
    )


def orphaned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that stay eligible for retry indefinitely because their message is no longer queued."""
    return retries.orphans(Recording(spark, data_dir).stock())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for what the next run will read, insert, attempt and skip."""
    return retries.summarize(Recording(spark, data_dir).stock())


def resubmit_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each due request with its latest payload and return the stored calls with their raw responses."""
    return _run_next_attempts(Recording(spark, data_dir)).select(
        *retries.CALL_KEY,
        "query_string",
        "content_type",
        "request_body",
        "status_code",
        "response_body",
        "error_kind",
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recorded retry response to its ledger status and response text."""
    outcomes = Recording(spark, data_dir).retry_outcomes()
    return outcomes.selectExpr(
        *retries.CALL_KEY,
        "responded_at",
        "outcome_code AS status_code",
        "api_status",
        "last_retry_status",
        "last_response",
    )


def retry_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retry job once and return the updated ledger."""
    job = Recording(spark, data_dir).retry_job()
    job.run(NOW)
    return job.ledger.read()


def attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one run's attempts with their number, status code, API status and truncated response text."""
    return retries.attempt_log(_run_next_attempts(Recording(spark, data_dir)))


def status_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status after one run."""
    data = Recording(spark, data_dir)
    return backlog.status_after_run(data.stock(), data.retry_answers())


def retry_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily retries until no queued request is due and return the ledger with the attempts made per request."""
    data = Recording(spark, data_dir)
    job = data.retry_job(materialize(data.retry_answers()))
    job.drain(NOW)
    attempt_counts = (
        job.attempts.read()
        .groupBy("request_id")
        .agg(expr("int(count(*)) AS attempts_made"))
    )
    return (
        job.ledger.read()
        .join(attempt_counts, "request_id", "left")
        .fillna({"attempts_made": 0})
    )


def budgeted_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog oldest first, a third of its initial size per run, and return every attempt."""
    data = Recording(spark, data_dir)
    job = data.retry_job(materialize(data.retry_answers()))
    due_count = retries.get_due_requests(data.stock()).count()
    job.drain(NOW, budget=max(math.ceil(due_count / BUDGET_DIVISOR), 1))
    run_no = (
        (whole_units_between(lit(NOW), "run_at", DAY) + 1).cast("int").alias("run_no")
    )
    return job.attempts.read().select(*retries.CALL_KEY, run_no, "last_retry_status")


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every version of each ledger row while daily runs drain the queue."""
    data = Recording(spark, data_dir)
    job = data.retry_job(materialize(data.retry_answers()))
    history_table = history.history_table(spark, data.output("history"))
    job.drain(NOW, after_run=lambda: history.sync_history(history_table, job.ledger))
    history.sync_history(history_table, job.ledger)
    return history_table.read()


def ledger_apply_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge received but unapplied retry responses into the ledger and return the updated ledger."""
    data = Recording(spark, data_dir)
    ledger = data.stored_ledger()
    return _flag_changed_rows(
        ledger,
        ledger_upkeep.apply_outcomes(ledger, data.retry_outcomes(), NOW),
        "applied",
    )


def ledger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive finished requests that cannot be re-ingested from the queue and return all rows with their location."""
    data = Recording(spark, data_dir)
    ledger = data.stored_ledger()
    archive = ledger_upkeep.ledger_archive_table(spark, data.output("retired"))
    ledger_upkeep.archive_finished_requests(ledger, data.dead_letters.read(), archive)
    retained_rows = ledger.read().withColumn("stored_in", lit("ledger"))
    return retained_rows.union(archive.read().withColumn("stored_in", lit("archive")))


def ledger_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ledger as a SQL view and query it before a run, after the run and after retention."""
    data = Recording(spark, data_dir)
    job = data.retry_job()
    archive = ledger_upkeep.ledger_archive_table(spark, data.output("retired"))
    ledger_upkeep.open_ledger(spark, job.ledger.path, view=LEDGER_VIEW)

    def snapshot_view(stage: str) -> DataFrame:
        return materialize(
            spark.sql(f"SELECT '{stage}' AS stage, * FROM {LEDGER_VIEW}")
        )

    before_run = snapshot_view("before_run")
    job.run(NOW)
    after_run = snapshot_view("after_run")
    ledger_upkeep.archive_finished_requests(
        job.ledger, data.dead_letters.read(), archive, retired_at=NOW
    )
    return before_run.union(after_run).union(snapshot_view("after_retention"))


def ledger_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost ledger from the queue and recorded responses so that finished requests are not resent."""
    data = Recording(spark, data_dir)
    records = data.dead_letters.read()
    path = data.output("ledger")
    return ledger_upkeep.rebuild_ledger(records, data.retry_responses, path, NOW).read()


def exhausted_requests_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export requests that exhausted their retries, along with their leads, as JSON Lines."""
    data = Recording(spark, data_dir)
    export = ledger_upkeep.export_table(spark, data.output("exhausted"))
    ledger_upkeep.export_exhausted(data.retry_ledger, data.dead_letters.read(), export)
    return export.read()


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent ledger rows."""
    return backlog.recent_requests(Recording(spark, data_dir).retry_ledger)


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retry backlog by age, including unregistered requests and those missing a payload."""
    return backlog.backlog_aging(Recording(spark, data_dir).stock(), NOW)


def expiring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find due requests at risk of being orphaned by queue retention, as inferred from the oldest record."""
    return backlog.expiring_requests(Recording(spark, data_dir).stock(), NOW)


def needless_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find due requests whose lead the downstream API already accepted, usually with a 2xx response."""
    data = Recording(spark, data_dir)
    return lead_flow.needless_retries(
        retries.get_due_requests(data.stock()), data.routed_leads()
    )


def retry_yield_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recoveries by attempt number to help tune the retry limit."""
    return backlog.yield_by_attempt(Recording(spark, data_dir).retry_outcomes())


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit findings for ledger rows that violate its invariants or contradict the recorded responses."""
    data = Recording(spark, data_dir)
    return backlog.audit(data.retry_ledger, data.retry_outcomes())


def approx_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from enqueue to successful retry for each lead source."""
    data = Recording(spark, data_dir)
    return backlog.recovery_time(data.payloads(), data.retry_outcomes())


def _run_next_attempts(data: Recording) -> DataFrame:
    """Send the due requests and return the stored attempts without updating the ledger."""
    sender = RetrySender(
        data.spark, data.output("attempts"), RecordedEndpoint(data.retry_answers())
    )
    sender.send(retries.build_retry_calls(retries.get_due_requests(data.stock())), NOW)
    return sender.attempts.read()


def _flag_changed_rows(
    ledger: VersionedTable, version: Version | None, name: str
) -> DataFrame:
    """Return the ledger with a boolean column ``name`` that flags the rows written in ``version``."""
    changed_rows = ledger.read_version(*filter(None, [version])).select(
        "request_id", lit(True).alias(name)
    )
    return ledger.read().join(changed_rows, "request_id", "left").fillna({name: False})
