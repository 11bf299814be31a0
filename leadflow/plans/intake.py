"""End-to-end pipeline: process raw request logs, populate the ledger and retry until no request is due."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from leadflow.plans.ledger_upkeep import register
from leadflow.plans.retry_runs import RetryJob
from leadflow.plans.submissions import SubmissionJob
from leadflow.plans.token_issuance import issue_tokens
from leadflow.settings import TOKEN_LIFETIME
from leadflow.sources.tables import VersionedTable


def run_intake(
    auth_requests_df: DataFrame,
    submissions_df: DataFrame,
    leases: VersionedTable,
    submission_job: SubmissionJob,
    ledger: VersionedTable,
    registered_at: datetime,
    lifetime: timedelta = TOKEN_LIFETIME,
) -> None:
    """Issue tokens, process submissions and register the queued requests in the ledger.

    The stages share data only through persisted tables and the queue, and each is idempotent.
    """
    issue_tokens(auth_requests_df, leases, lifetime=lifetime)
    submission_job.process(submissions_df, leases.read())
    register(ledger, submission_job.queue.read(), registered_at)


def run_until_recovered(
    auth_requests_df: DataFrame,
    submissions_df: DataFrame,
    leases: VersionedTable,
    submission_job: SubmissionJob,
    retry_job: RetryJob,
    first_run_at: datetime,
    lifetime: timedelta = TOKEN_LIFETIME,
) -> None:
    """Run the intake, then daily retries until every queued lead is delivered or has exhausted its attempts.

    ``retry_job`` must read the queue that ``submission_job`` writes. If interrupted, rerun with the same arguments.
    """
    run_intake(
        auth_requests_df,
        submissions_df,
        leases,
        submission_job,
        retry_job.ledger,
        first_run_at,
        lifetime,
    )
    retry_job.drain(first_run_at)
