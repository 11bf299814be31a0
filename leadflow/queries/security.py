"""Queries for credential misuse detection and key rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.authentication import authenticate, with_credentials
from leadflow.plans.request_logs import write_rekeyed_copy
from leadflow.queries.recording import SAMPLE_AUTH, SAMPLE_NEXT_KEY, Recording
from leadflow.reports import security
from leadflow.session import materialize
from leadflow.sources.logs import Log
from leadflow.sources.schemas import LEAD_SUBMISSIONS_SCHEMA


def bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callers that bypass authentication with the retry flag, and how often the lead was not queued."""
    data = Recording(spark, data_dir)
    return security.bypass_audit(data.lead_submissions.read(), data.envelopes())


def token_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rejected token as the client's own stale token, another client's token, or never issued."""
    data = Recording(spark, data_dir)
    leases = materialize(data.leases())
    return security.token_misuse(
        authenticate(data.lead_submissions.read(), leases, SAMPLE_AUTH), leases
    )


def token_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by using each other's tokens."""
    return security.token_sharing_groups(token_misuse(spark, data_dir))


def replayed_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encrypted id headers sent from multiple addresses, which suggests copied credentials."""
    data = Recording(spark, data_dir)
    verdicts = data.verdicts("auth_id", "remote_addr")
    return security.replayed_client_ids(
        security.possible_replays(verdicts, data.lead_submissions.read())
    )


def client_id_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the submission log, re-encrypting its id headers with a new key, and flag the headers that changed."""
    data = Recording(spark, data_dir)
    submissions = data.lead_submissions.read()
    rekeyed_log = Log(spark, data.output("rekeyed"), LEAD_SUBMISSIONS_SCHEMA)
    write_rekeyed_copy(submissions, rekeyed_log.path, SAMPLE_AUTH.key, SAMPLE_NEXT_KEY)
    old_ids = with_credentials(submissions).select("seq", "auth_id").distinct()
    new_ids = (
        with_credentials(rekeyed_log.read())
        .selectExpr("seq", "auth_id AS new_auth_id")
        .distinct()
    )
    return old_ids.join(new_ids, "seq").selectExpr(
        "seq", "NOT auth_id <=> new_auth_id rekeyed", "new_auth_id"
    )
