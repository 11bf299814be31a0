"""Explicit schemas for the service's data. Schema inference is never used."""

from pyspark.sql.types import StringType, StructField, StructType

AUTH_REQUESTS_SCHEMA = "seq bigint, received_at timestamp, body string"

LEAD_SUBMISSIONS_SCHEMA = (
    "seq bigint, received_at timestamp, remote_addr string, query_string string, "
    "headers array<struct<name: string, value: string>>, body string"
)

DELIVERY_RESULTS_SCHEMA = (
    "seq bigint, finished_at timestamp, status_code int, body string, error_kind string, "
    "queue_error string, elapsed_ms int"
)

RETRY_RESPONSES_SCHEMA = (
    "call_id bigint, request_id string, attempt int, responded_at timestamp, status_code int, "
    "body string, error_kind string, elapsed_ms int"
)

QUEUE_RECORDS_SCHEMA = (
    "record_offset bigint, record_partition int, topic string, record_key binary, record_value binary, "
    "record_ts timestamp, record_ts_type int"
)

LEDGER_SCHEMA = (
    "request_id string, retry_count int, last_retry_status string, last_response string, "
    "create_ts timestamp, updated_ts timestamp"
)

LEASES_SCHEMA = "ip string, issued_at timestamp, expires_at timestamp, token string, opened_by bigint"

# The lead fields that are preserved on retry.
_LEAD_ID_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("Sequence", "Source", "Name")]
)
LEAD_SCHEMA = StructType(
    [StructField("Id", _LEAD_ID_SCHEMA), StructField("Val", StringType())]
)


def envelope_schema(lead_schema: StructType) -> StructType:
    """Return the schema of a queue message envelope that wraps ``lead_schema``."""
    return StructType(
        [StructField("LeadData", lead_schema), StructField("RequestId", StringType())]
    )
