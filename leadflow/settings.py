"""Service settings and their default values."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql.types import StructType

from leadflow.sources.schemas import LEAD_SCHEMA

TOKEN_LIFETIME = timedelta(hours=24)
RETRY_FLAG = "retryJob"
MAX_ATTEMPTS = 4

# The downstream API acknowledges a lead with status 100. Any other status, including 200, is a failure.
SUCCESS_CODES = (100,)

DELIVERY_TIMEOUT_SECONDS = 10
MIN_DELIVERY_TIMEOUT_SECONDS = 5
RETRY_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class AuthSettings:
    """Submission authentication settings: the AES-256 key for the ID header and the retry flag name."""

    key: bytes = field(repr=False)
    retry_flag: str = RETRY_FLAG


@dataclass(frozen=True)
class DeliverySettings:
    """Downstream API settings: credentials, timeout and the status codes that count as delivered.

    Credentials are stored in the call log only if ``is_public`` is set, e.g. for dummy credentials in a dry run.
    """

    user: str
    password: str = field(repr=False)
    timeout_seconds: int = DELIVERY_TIMEOUT_SECONDS
    success_codes: tuple[int, ...] = SUCCESS_CODES
    is_public: bool = False


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for queued leads, including the attempt limit and the schema of the retry payload."""

    max_attempts: int = MAX_ATTEMPTS
    timeout_seconds: int = RETRY_TIMEOUT_SECONDS
    retry_flag: str = RETRY_FLAG
    lead_schema: StructType = field(default_factory=lambda: LEAD_SCHEMA)
