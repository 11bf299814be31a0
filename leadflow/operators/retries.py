"""Transformations for a retry run: select due requests, build calls and classify responses."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from leadflow.functions import json_text
from leadflow.functions.evaluation import evaluate_once
from leadflow.operators import envelopes, ledger
from leadflow.operators.ordering import with_row_number
from leadflow.settings import RetryPolicy
from leadflow.sources.endpoints import RequestConfig

CALL_KEY = ("request_id", "attempt")
SEND_ORDER = ("create_ts", "request_id")
MAX_NOTE_LENGTH = 1000
LOGGED_NOTE_LENGTH = 100

_HAS_RESPONSE = "error_kind IS NULL AND status_code IS NOT NULL"

_OUTCOME_CODE = f"CASE WHEN {_HAS_RESPONSE} THEN status_code WHEN error_kind = 'timeout' THEN 408 ELSE 500 END"

_STATUS = """
    CASE WHEN outcome_code != 200 THEN 'Failure' WHEN api_status = 'empty' THEN 'Empty' ELSE 'Success' END"""

# Calls without a response get the ledger's fixed error messages; otherwise the message comes from the body.
_MESSAGE = f"""
    CASE WHEN error_kind = 'timeout' THEN 'Request timeout'
         WHEN NOT ({_HAS_RESPONSE}) THEN concat('Request failed: ', coalesce(response_body, ''))
         WHEN map_contains_key(_members, 'message') THEN coalesce(_members['message'], 'null')
         ELSE coalesce(_string, response_body, '') END"""


def build_retry_snapshot(
    queue_df: DataFrame, ledger_df: DataFrame, run_at: datetime, policy: RetryPolicy
) -> DataFrame:
    """Build a snapshot of every request in the ledger or the queue for the run at ``run_at``.

    Eligible requests are ``due`` if the queue still has their payload and ``orphaned`` if not.
    A single row with a null request id holds the invalid record count in ``copies``.
    """
    payloads_df = envelopes.get_payloads_with_invalid_count(
        queue_df, policy.lead_schema
    )
    return (
        ledger.merge_with_queue(ledger_df, payloads_df, run_at)
        .withColumn("eligible", ledger.is_eligible(policy.max_attempts))
        .selectExpr(
            *ledger.COLUMNS,
            "inserted",
            "queued",
            "eligible AND queued AS due",
            "eligible AND NOT queued AS orphaned",
            "copies",
            "first_queued_at",
            "last_queued_at",
            "IF(eligible, lead, NULL) AS lead",
        )
    )


def get_due_requests(snapshot_df: DataFrame) -> DataFrame:
    """Return the requests due for a retry, each with its next ``attempt`` number."""
    return snapshot_df.filter("due").select(
        "request_id",
        ledger.next_attempt().alias("attempt"),
        "last_retry_status",
        "create_ts",
        "lead",
    )


def with_send_position(due_df: DataFrame) -> DataFrame:
    """Add ``send_position``, a 1-based row number with the oldest request first."""
    return with_row_number(due_df, SEND_ORDER, "send_position")


def orphans(snapshot_df: DataFrame) -> DataFrame:
    """Return eligible requests whose message is no longer queued. They consume no attempt and stay eligible."""
    return snapshot_df.filter("orphaned").select(
        "request_id", "retry_count", "last_retry_status", "create_ts", "updated_ts"
    )


def summarize(snapshot_df: DataFrame) -> DataFrame:
    """Aggregate the snapshot into a single row of record and request counts for the run."""
    return snapshot_df.selectExpr(
        "coalesce(sum(copies), 0) AS records",
        "coalesce(sum(copies) FILTER (WHERE queued), 0) AS valid_records",
        "count_if(queued) AS seen",
        "count_if(inserted) AS inserted",
        "count_if(due OR orphaned) AS eligible",
        "count_if(due) AS attempted",
        "count_if(orphaned) AS orphaned",
    )


def build_retry_calls(due_df: DataFrame) -> DataFrame:
    """Build the calls for due requests. Each body has exactly the lead schema's fields, null if missing."""
    return due_df.select(
        *CALL_KEY, "create_ts", json_text.write(col("lead")).alias("request_body")
    )


def build_retry_request_config(policy: RetryPolicy) -> RequestConfig:
    """Build the config for posting retries: as JSON, oldest first, with the flag that skips authentication."""
    return RequestConfig(
        key=CALL_KEY,
        order=SEND_ORDER,
        content_type="application/json",
        timeout_seconds=policy.timeout_seconds,
        query_string=urlencode({policy.retry_flag: "true"}),
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate the retry response log by request and attempt, keeping the latest call's response."""
    response = expr(
        "struct(responded_at, status_code, body AS response_body, error_kind)"
    )
    latest_df = responses_df.groupBy(*CALL_KEY).agg(
        max_by(response, "call_id").alias("_last"),
        F.min("responded_at").alias("first_responded_at"),
    )
    return latest_df.select(*CALL_KEY, "first_responded_at", "_last.*")


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add ``outcome_code``, ``api_status``, ``message``, ``last_retry_status`` and ``last_response`` to raw responses.

    Only HTTP 200 counts as success, unless its body has ``"status": "empty"``. The message is the body's
    ``message`` field, or the decoded body if it is a JSON string, or else the raw body.
    """
    body = col("response_body")
    parsed_body = when(
        expr(_HAS_RESPONSE), json_text.parse_json_object(body, "map<string,string>")
    )
    return (
        responses_df.withColumn("_members", evaluate_once(parsed_body))
        .withColumn("_string", json_text.parse_json_string(body))
        .selectExpr(
            "*",
            f"{_OUTCOME_CODE} AS outcome_code",
            "_members['status'] AS api_status",
            f"{_MESSAGE} AS message",
        )
        .withColumns(
            {
                "last_retry_status": expr(_STATUS),
                "last_response": expr(
                    f"left(concat(outcome_code, ': ', message), {MAX_NOTE_LENGTH})"
                ),
            }
        )
        .drop("_members", "_string")
    )


def attempt_log(attempts_df: DataFrame) -> DataFrame:
    """Return a compact, readable log with each attempt's number, status code, API status and truncated response."""
    return attempts_df.selectExpr(
        *CALL_KEY,
        "outcome_code AS status_code",
        "coalesce(api_status, 'N/A') AS api_status",
        f"left(last_response, {LOGGED_NOTE_LENGTH}) AS response_start",
    )
