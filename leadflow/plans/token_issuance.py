"""Batch job that implements the token endpoint over its request log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import tokens
from leadflow.operators.leases import derive_leases
from leadflow.session import materialize
from leadflow.settings import TOKEN_LIFETIME
from leadflow.sources.schemas import LEASES_SCHEMA
from leadflow.sources.tables import VersionedTable

TOKEN_RESPONSES_SCHEMA = "seq bigint, ip string, outcome string, token string, http_status int, response_body string"


def lease_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the lease table used to authenticate submissions."""
    return VersionedTable(
        spark, path, f"{LEASES_SCHEMA}, requests bigint", key=("ip", "issued_at")
    )


def response_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of responses to token requests."""
    return VersionedTable(spark, path, TOKEN_RESPONSES_SCHEMA, key=("seq",))


def issue_tokens(
    requests: DataFrame,
    leases: VersionedTable,
    responses: VersionedTable | None = None,
    lifetime: timedelta = TOKEN_LIFETIME,
) -> None:
    """Rebuild the lease table, and optionally the response table, from the full request log.

    Both tables are fully overwritten because one late-arriving request can shift all of a client's
    subsequent leases. See ``streaming.leases`` for incremental updates to the lease table.
    """
    validated_requests = tokens.validate_requests(requests)
    if responses:
        validated_requests = materialize(validated_requests)
    leases.replace(derive_leases(tokens.valid_requests(validated_requests), lifetime))
    if responses:
        responses.replace(
            tokens.build_token_responses(validated_requests, leases.read())
        )
