"""Queue messages: ``{"LeadData": <lead>, "RequestId": <id>}`` as UTF-8 JSON."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    is_valid_utf8,
    isnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from leadflow.functions import json_text
from leadflow.functions.crypto import name_based_uuid
from leadflow.functions.evaluation import evaluate_once
from leadflow.sources.schemas import LEAD_SCHEMA, envelope_schema

REQUEST_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:leadflow:submission")

# The order in which the retry job reads the queue, independent of producer timestamps.
POSITION_COLUMNS = ("record_partition", "record_offset")

IS_VALID = "request_id IS NOT NULL AND lead IS NOT NULL"


def derive_request_id() -> Column:
    """Derive a deterministic request id that is unique per submission and stable across replays."""
    return name_based_uuid(
        REQUEST_ID_NAMESPACE, expr("concat(seq, '@', unix_micros(received_at))")
    )


def wrap_envelopes(failed_submissions: DataFrame) -> DataFrame:
    """Convert ``(seq, received_at, lead_json)`` rows to messages ``(seq, request_id, record_value, record_ts)``."""
    return failed_submissions.withColumn("request_id", derive_request_id()).selectExpr(
        "seq",
        "request_id",
        """binary(concat('{"LeadData":', lead_json, ',"RequestId":"', request_id, '"}')) AS record_value""",
        "received_at AS record_ts",
    )


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Add ``request_id`` and the exact ``lead_json`` to records built by ``wrap_envelopes``, without JSON parsing."""
    prefix_len = len('{"LeadData":')
    suffix_len = len(f',"RequestId":"{REQUEST_ID_NAMESPACE}"}}')
    return records.selectExpr(
        "*",
        "string(substring(record_value, -38, 36)) AS request_id",
        f"string(substring(record_value, {prefix_len + 1}, length(record_value) - {prefix_len + suffix_len})) AS lead_json",
    )


def parse(records: DataFrame, lead_schema: StructType = LEAD_SCHEMA) -> DataFrame:
    """Add ``request_id`` and the ``lead`` struct to every record; null where they cannot be parsed."""
    text = col("record_value").cast("string")
    envelope = when(
        is_valid_utf8(text),
        json_text.parse_json_object(text, envelope_schema(lead_schema)),
    )
    return (
        records.withColumn("_envelope", evaluate_once(envelope))
        .selectExpr(
            "*", "_envelope.RequestId AS request_id", "_envelope.LeadData AS lead"
        )
        .drop("_envelope")
    )


def valid_envelopes(
    records: DataFrame, lead_schema: StructType = LEAD_SCHEMA
) -> DataFrame:
    """Return the parsed records that have a request id and a lead object. Both may be empty."""
    return parse(records, lead_schema).filter(IS_VALID)


def get_invalid_envelopes(records: DataFrame) -> DataFrame:
    """Return the records that ``valid_envelopes`` filters out, each with a ``reason``."""
    text = col("record_value").cast("string")
    reason = (
        when(
            expr(r"coalesce(btrim(string(record_value), ' \t\r\n'), '') = ''"), "empty"
        )
        .when(~(is_valid_utf8(text) & json_text.is_json(text)), "malformed")
        .when(~json_text.starts_with_token(text, "{"), "not_object")
        .when(isnull("request_id"), "no_request_id")
        .when(
            isnull(json_text.parse_json_object(text, "LeadData string")["LeadData"]),
            "no_lead",
        )
        .otherwise("lead_not_object")
    )
    return (
        parse(records)
        .filter(f"NOT ({IS_VALID})")
        .drop("lead")
        .withColumn("reason", reason)
    )


def get_queued_ids(records: DataFrame) -> DataFrame:
    """Return the distinct request ids of the valid envelopes."""
    return valid_envelopes(records).select("request_id").distinct()


def latest_payloads(
    envelopes: DataFrame, carry: tuple[str, ...] = ("lead",)
) -> DataFrame:
    """Deduplicate by request id, keeping the position and ``carry`` columns of the last record in read order.

    ``copies`` is the record count per id; ``first_queued_at`` and ``last_queued_at`` give their timestamp range.
    """
    return (
        envelopes.groupBy("request_id")
        .agg(
            max_by(struct(*POSITION_COLUMNS, *carry), struct(*POSITION_COLUMNS)).alias(
                "_last"
            ),
            count("*").alias("copies"),
            F.min("record_ts").alias("first_queued_at"),
            F.max("record_ts").alias("last_queued_at"),
        )
        .select("request_id", "_last.*", "copies", "first_queued_at", "last_queued_at")
    )


def get_payloads_with_invalid_count(
    records: DataFrame, lead_schema: StructType = LEAD_SCHEMA
) -> DataFrame:
    """Return the latest payloads, plus a null-id row counting any invalid records, in a single scan."""
    parsed = parse(records, lead_schema)
    return latest_payloads(
        parsed.withColumn("request_id", expr(f"IF({IS_VALID}, request_id, NULL)"))
    )
