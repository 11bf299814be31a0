"""Queries for token requests and the leases they create."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import leases, tokens
from leadflow.plans import token_issuance
from leadflow.queries.recording import NOW, Recording
from leadflow.reports import capacity

COMPARED_LIFETIMES_MINUTES = (30, 90, 360, 1440, 4320)


def validate_auth_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token request's status, plus the client key and candidate token for valid requests."""
    return tokens.with_minted_token(
        Recording(spark, data_dir).checked_requests()
    ).select(
        "seq",
        "http_status",
        "message",
        "ip",
        "client_timestamp",
        "client_key",
        "minted_token",
    )


def token_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every client's 24-hour leases, each with its originating request and request count."""
    return Recording(spark, data_dir).stored_leases().read()


def issue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each token request with an error, a new token or the active token, and store the leases."""
    data = Recording(spark, data_dir)
    responses = token_issuance.response_table(spark, data.output("responses"))
    stored_leases = token_issuance.lease_table(spark, data.output("leases"))
    token_issuance.issue_tokens(data.auth_requests.read(), stored_leases, responses)
    return responses.read()


def active_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are active at the end of the recording, by client key."""
    return leases.filter_active_leases(Recording(spark, data_dir).leases(), NOW)


def token_lifetime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare token issuance and reuse counts for lifetimes from 30 minutes to three days."""
    return capacity.lifetime_comparison(
        Recording(spark, data_dir).valid_requests(), COMPARED_LIFETIMES_MINUTES
    )


def live_lease_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of active tokens and the time it was first reached."""
    return capacity.live_lease_peaks(Recording(spark, data_dir).leases())


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients requesting tokens per day and per trailing week."""
    return capacity.active_clients(Recording(spark, data_dir).valid_requests())
