"""Classify downstream API outcomes, route submissions and build client responses."""

from __future__ import annotations

import base64
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from leadflow.functions import json_text
from leadflow.operators.authentication import IS_ACCEPTED, with_verdict
from leadflow.settings import (
    MIN_DELIVERY_TIMEOUT_SECONDS,
    SUCCESS_CODES,
    DeliverySettings,
)
from leadflow.sources.endpoints import RequestConfig, with_recorded_responses
from leadflow.sources.logs import deduplicate_log

CALL_KEY = ("seq",)
ROUTES = ("rejected", "delivered", "dead_lettered", "retry_failed", "queue_failed")

_IS_TRANSPORT_ERROR = (
    "error_kind = 'transport' OR (error_kind IS NULL AND status_code IS NULL)"
)

_OUTCOME_CODE_SQL = f"""
    CASE WHEN error_kind = 'timeout' THEN 500
         WHEN {_IS_TRANSPORT_ERROR} THEN coalesce(status_code, 500)
         WHEN error_kind IS NULL THEN status_code END"""

# Calls without a usable response get a fixed error message.
_RESPONSE_SQL = f"""
    CASE WHEN error_kind = 'timeout' THEN 'Timeout Exception on calling lead API'
         WHEN {_IS_TRANSPORT_ERROR} THEN 'HttpRequest Exception on calling lead API'
         ELSE coalesce(response_body, '') END"""

_DETAIL_SQL = """
    CASE WHEN delivered THEN ''
         WHEN outcome_code IS NULL THEN response
         ELSE concat('Status code: ', outcome_code, ', Response: ', response) END"""

_HTTP_STATUS_SQL = """
    CASE route WHEN 'rejected' THEN IF(verdict = 'missing_headers', 417, 401)
               WHEN 'retry_failed' THEN 525
               WHEN 'queue_failed' THEN 500
               ELSE 200 END"""

# Clients of the lead endpoint depend on these exact messages.
_MESSAGE_SQL = """
    CASE http_status
        WHEN 200 THEN 'Lead received'
        WHEN 401 THEN 'Access Denied'
        WHEN 417 THEN 'Expected header values are missing'
        WHEN 500 THEN
            'Unknown error from API while writing the failure to eventhub with message ' || queue_error
    END AS message"""


def build_delivery_form(settings: DeliverySettings) -> RequestConfig:
    """Build the request config for posting leads downstream as XML, with Basic authentication, in arrival order."""
    encoded_credentials = base64.b64encode(
        f"{settings.user}:{settings.password}".encode()
    ).decode()
    return RequestConfig(
        key=CALL_KEY,
        order=("received_at", "seq"),
        content_type="application/xml",
        timeout_seconds=max(settings.timeout_seconds, MIN_DELIVERY_TIMEOUT_SECONDS),
        auth_header=f"Basic {encoded_credentials}",
        is_public=settings.is_public,
    )


def get_recorded_responses(results: DataFrame) -> DataFrame:
    """Deduplicate the delivery results log to one response per submission."""
    return deduplicate_log(results).withColumnRenamed("body", "response_body")


def is_success(success_codes: Iterable[int]) -> Column:
    """Return whether ``outcome_code`` is in ``success_codes``. Never null."""
    return col("outcome_code").isin(*success_codes).eqNullSafe(True)


def with_outcome(
    responses: DataFrame, success_codes: Iterable[int] = SUCCESS_CODES
) -> DataFrame:
    """Add ``outcome_code``, ``response``, ``delivered`` and the failure ``detail`` to raw responses.

    Timeouts and transport errors get a status code and a fixed message. Other errors have a null code.
    """
    return (
        responses.withColumns(
            {"outcome_code": expr(_OUTCOME_CODE_SQL), "response": expr(_RESPONSE_SQL)}
        )
        .withColumn("delivered", is_success(success_codes))
        .withColumn("detail", expr(_DETAIL_SQL))
    )


def with_route(outcomes: DataFrame) -> DataFrame:
    """Add ``route`` based on ``verdict``, ``delivered`` and, if present, ``queue_error``.

    Failed retries are never requeued; otherwise a lead that is always refused would loop forever.
    """
    if "queue_error" not in outcomes.columns:
        outcomes = outcomes.withColumn("queue_error", lit(None).cast("string"))
    route_sql = f"""
        CASE WHEN NOT {IS_ACCEPTED} THEN 'rejected'
             WHEN delivered THEN 'delivered'
             WHEN verdict = 'bypass' THEN 'retry_failed'
             WHEN queue_error IS NOT NULL THEN 'queue_failed'
             ELSE 'dead_lettered' END"""
    return outcomes.withColumn("route", expr(route_sql))


def route_by_recorded_results(
    claims: DataFrame,
    leases: DataFrame,
    results: DataFrame,
    success_codes: Iterable[int] = SUCCESS_CODES,
) -> DataFrame:
    """Return one row per submission with ``verdict``, ``outcome_code`` and ``route`` from leases and logged results.

    Results are joined before leases so that the join reuses the deduplication shuffle.
    """
    responses = deduplicate_log(
        results.select("seq", "status_code", "error_kind", "queue_error")
    )
    verdicts = with_verdict(
        with_recorded_responses(deduplicate_log(claims), responses, CALL_KEY), leases
    )
    outcomes = verdicts.withColumn("outcome_code", expr(_OUTCOME_CODE_SQL))
    return with_route(outcomes.withColumn("delivered", is_success(success_codes)))


def with_client_response(routed: DataFrame) -> DataFrame:
    """Set the ``http_status`` and ``response_body`` returned to the client.

    A queued lead gets the same acknowledgement as a delivered one. A failed retry gets the failure
    detail as a bare JSON string, which the retry job writes to the ledger.
    """
    body = when(
        expr("route = 'retry_failed'"), json_text.quote(col("detail"))
    ).otherwise(json_text.write(struct(expr(_MESSAGE_SQL))))
    return routed.withColumn("http_status", expr(_HTTP_STATUS_SQL)).withColumn(
        "response_body", body
    )
