"""Authenticate lead submissions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, make_valid_utf8

from leadflow.functions.crypto import decrypt_client_id, reencrypt_client_id
from leadflow.functions.evaluation import all_once
from leadflow.functions.http_fields import (
    get_first_header,
    has_query_flag,
    replace_first_header,
)
from leadflow.functions.text import trim_white_space
from leadflow.operators.leases import with_active_lease
from leadflow.session import materialize
from leadflow.settings import RETRY_FLAG, AuthSettings

# Request headers containing the client's token and encrypted IP address.
TOKEN_HEADER = "AuthorizationToken"
ID_HEADER = "AuthorizationId"

IS_ACCEPTED = "verdict IN ('ok', 'bypass')"

# Fetches the leases needed to validate a DataFrame of materialized claims.
LeaseLookup = Callable[[DataFrame], DataFrame]

_VERDICT_SQL = """
    CASE WHEN is_retry THEN 'bypass'
         WHEN NOT headers_present THEN 'missing_headers'
         WHEN ip IS NULL THEN 'undecryptable'
         WHEN live_token IS NULL THEN 'no_live_token'
         WHEN live_token != auth_token THEN 'token_mismatch'
         ELSE 'ok' END"""


def with_credentials(submissions: DataFrame, retry_flag: str = RETRY_FLAG) -> DataFrame:
    """Add ``is_retry``, ``auth_token``, ``auth_id`` and ``headers_present``."""
    headers = col("headers")
    return submissions.withColumns(
        {
            "is_retry": has_query_flag(col("query_string"), retry_flag),
            "auth_token": get_first_header(headers, TOKEN_HEADER),
            "auth_id": get_first_header(headers, ID_HEADER),
        }
    ).withColumn(
        "headers_present", expr("(auth_token != '' AND auth_id != '') IS TRUE")
    )


def with_client_ip(credentials: DataFrame, key: bytes) -> DataFrame:
    """Decrypt ``auth_id`` into ``plaintext`` and its trimmed form ``ip``. Both are null if decryption fails."""
    plaintext = make_valid_utf8(decrypt_client_id(col("auth_id"), key).cast("string"))
    ip = trim_white_space(expr("IF(plaintext != '', plaintext, NULL)"))
    return credentials.withColumn("plaintext", plaintext).withColumn("ip", ip)


def authenticate(
    submissions: DataFrame,
    leases: DataFrame | LeaseLookup,
    settings: AuthSettings,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per submission with the ``extract_claims`` columns, ``verdict`` and ``lease_issued_at``.

    If ``leases`` is a lookup function, the claims are materialized first to avoid decrypting headers twice.
    """
    claims = all_once(extract_claims(submissions, settings, carry)).distinct()
    if isinstance(leases, DataFrame):
        return with_verdict(claims, leases)
    materialized_claims = materialize(claims)
    return with_verdict(materialized_claims, leases(materialized_claims))


def extract_claims(
    submissions: DataFrame, settings: AuthSettings, carry: Sequence[str] = ()
) -> DataFrame:
    """Project each log row to the columns needed for authentication, plus the ``carry`` columns.

    Any client can bypass authentication with the retry flag; such submissions have a null ``ip``.
    """
    return with_client_ip(
        with_credentials(submissions, settings.retry_flag), settings.key
    ).selectExpr(
        "seq",
        "received_at",
        "is_retry",
        "headers_present",
        "auth_token",
        "IF(headers_present AND NOT is_retry, ip, NULL) AS ip",
        *carry,
    )


def with_verdict(claims: DataFrame, leases: DataFrame) -> DataFrame:
    """Add a ``verdict`` based on the lease active when each submission arrived. Retries are marked ``bypass``."""
    tokens = leases.selectExpr("ip", "issued_at", "expires_at", "token AS live_token")
    return (
        with_active_lease(claims, tokens)
        .withColumn("verdict", expr(_VERDICT_SQL))
        .withColumnRenamed("issued_at", "lease_issued_at")
        .drop("expires_at", "live_token")
    )


def filter_first_time_submissions(
    submissions: DataFrame, retry_flag: str = RETRY_FLAG
) -> DataFrame:
    """Return the submissions that are not flagged as retries."""
    return submissions.filter(~has_query_flag(col("query_string"), retry_flag))


def rekey_client_ids(
    submissions: DataFrame, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt client id headers with ``new_key``, leaving undecryptable ones unchanged."""
    if old_key == new_key:
        raise ValueError("the new key must differ from the old one")
    headers = col("headers")
    return (
        submissions.withColumn("_old_id", get_first_header(headers, ID_HEADER))
        .withColumn(
            "_new_id",
            coalesce(reencrypt_client_id(col("_old_id"), old_key, new_key), "_old_id"),
        )
        .withColumn("headers", replace_first_header(headers, ID_HEADER, col("_new_id")))
        .drop("_old_id", "_new_id")
    )
