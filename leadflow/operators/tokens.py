"""Request validation and response building for the token endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from leadflow.functions import json_text
from leadflow.functions.crypto import client_key, generate_token
from leadflow.functions.evaluation import all_once
from leadflow.functions.text import equals_ignore_ascii_case, trim_white_space
from leadflow.operators.leases import with_active_lease

# Fast path: nearly all clients send this format, which can be split on quotes without a JSON parser.
_PLAIN_BODY = r'\A\{"ip": ?"[^"\\\x00-\x1f]*+", ?"timestamp": ?"[^"\\\x00-\x1f]*+"\}\z'

_HTTP_STATUS = """
    CASE WHEN (pieces IS NULL AND members IS NULL) OR ip_member.nested OR time_member.nested THEN 400
         WHEN ip != '' AND client_timestamp != '' THEN 200
         ELSE 417 END"""

# Clients of the token endpoint depend on these exact messages.
_MESSAGE = "CASE http_status WHEN 400 THEN 'Invalid JSON' WHEN 417 THEN 'IP and timestamp required' END"

_OUTCOME = "CASE WHEN http_status != 200 THEN 'refused' WHEN seq = opened_by THEN 'issued' ELSE 'reused' END"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per token request with its HTTP status and, if valid, its IP and client timestamp.

    A body must be a strict JSON object (else 400) with a non-empty ``ip`` and ``timestamp`` (else
    417). Field names are ASCII case-insensitive, and the last duplicate is used. The IP is trimmed;
    the timestamp is an opaque string from the client's clock.
    """
    body = col("body")
    ip = expr("coalesce(pieces[3], ip_member.text)")
    timestamp = expr("coalesce(pieces[7], time_member.text)")
    return (
        requests_df.withColumn(
            "pieces", when(body.rlike(_PLAIN_BODY), split(body, '"'))
        )
        .withColumn(
            "members", when(isnull("pieces"), json_text.parse_raw_members(body))
        )
        .withColumns(
            {"ip_member": _last_member("ip"), "time_member": _last_member("timestamp")}
        )
        .withColumns({"ip": trim_white_space(ip), "client_timestamp": timestamp})
        .withColumn("http_status", expr(_HTTP_STATUS))
        .selectExpr(
            "seq",
            "received_at",
            "http_status",
            "IF(http_status = 200, ip, NULL) AS ip",
            "IF(http_status = 200, client_timestamp, NULL) AS client_timestamp",
        )
        .transform(all_once)
        .distinct()
        .withColumn("message", expr(_MESSAGE))
    )


def valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with the columns needed to derive leases."""
    return validated_df.filter("ip IS NOT NULL").select(
        "seq", "received_at", "ip", "client_timestamp"
    )


def with_minted_token(validated_df: DataFrame) -> DataFrame:
    """Add each valid request's ``client_key`` and the token it would be issued if it started a new lease."""
    ip = col("ip")
    return validated_df.withColumns(
        {
            "client_key": client_key(ip),
            "minted_token": generate_token(ip, col("client_timestamp")),
        }
    )


def build_token_responses(validated_df: DataFrame, leases_df: DataFrame) -> DataFrame:
    """Add ``outcome``, ``token`` and ``response_body`` to each validated request."""
    # Exactly one of the two fields is set, and neither can contain a character that needs escaping.
    body = to_json(struct("token", "message"), {"ignoreNullFields": "true"})
    return with_active_lease(validated_df, leases_df).withColumns(
        {"outcome": expr(_OUTCOME), "response_body": body}
    )


def _last_member(name: str) -> Column:
    return try_element_at(
        F.filter(
            "members", lambda member: equals_ignore_ascii_case(member["name"], name)
        ),
        lit(-1),
    )
