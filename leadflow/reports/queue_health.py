"""Dead-letter queue health reports: missing records, duplicate leads and fields dropped on retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    lit,
    map_keys,
    shiftright,
    when,
)

from leadflow.functions import json_text
from leadflow.operators import envelopes, leads
from leadflow.operators.ordering import with_previous_row
from leadflow.operators.skew import with_group_aggregates
from leadflow.session import materialize
from leadflow.sources.schemas import LEAD_SCHEMA


def offset_gaps(records: DataFrame, block_bits: int = 18) -> DataFrame:
    """Find missing offset ranges between consecutive records in each queue partition.

    Partitions are processed in blocks of ``2 ** block_bits`` offsets, so this scales to any partition size.
    """
    with_previous = with_previous_row(
        records.select("record_partition", "record_offset", "record_ts"),
        keys=["record_partition"],
        order=["record_offset"],
        block=shiftright("record_offset", block_bits),
        carry=["record_ts"],
    )
    return with_previous.filter(
        "record_offset - 1 > previous.record_offset"
    ).selectExpr(
        "record_partition",
        "previous.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - 1 - previous.record_offset AS missing",
        "previous.record_ts AS before_ts",
        "record_ts AS after_ts",
    )


def duplicate_leads(payloads: DataFrame) -> DataFrame:
    """Find leads queued under multiple request IDs and compare each request with the lead's first one."""
    keyed_requests = materialize(
        payloads.select("request_id", "first_queued_at", *leads.lead_fields()).filter(
            leads.HAS_LEAD_KEY
        )
    )
    with_lead_stats = with_group_aggregates(
        keyed_requests,
        leads.LEAD_KEY,
        expr("count(*) AS request_ids"),
        expr("min(struct(first_queued_at, request_id, lead_name, lead_val)) AS first"),
        spread_by="request_id",
    )
    return with_lead_stats.filter("request_ids > 1").selectExpr(
        "request_id",
        *leads.LEAD_KEY,
        "request_ids",
        "first.request_id AS first_request_id",
        "lead_name <=> first.lead_name AND lead_val <=> first.lead_val AS same_payload",
    )


def field_loss(records: DataFrame) -> DataFrame:
    """Count affected requests for each lead field or nested ``Id`` field missing from the retry schema."""
    raw_json = col("record_value").cast("string")
    lead = json_text.parse_json_object(raw_json, "LeadData map<string,string>")[
        "LeadData"
    ]
    lead_id = json_text.parse_json_object(
        raw_json, "LeadData struct<Id: map<string,string>>"
    )["LeadData"]["Id"]
    with_extra_fields = envelopes.valid_envelopes(records).withColumns(
        {
            "in_lead": array_except(map_keys(lead), lit(LEAD_SCHEMA.names)),
            "in_id": array_except(
                map_keys(lead_id), lit(LEAD_SCHEMA["Id"].dataType.names)
            ),
        }
    )
    # Emit an extra null row per request so that the total is computed in the same pass.
    dropped_fields = envelopes.latest_payloads(
        with_extra_fields, carry=("in_lead", "in_id")
    ).selectExpr(
        """inline(concat(
               transform(coalesce(in_lead, array()), name -> struct('lead' AS scope, name AS member_name)),
               transform(coalesce(in_id, array()), name -> struct('Id' AS scope, name AS member_name)),
               array(NULL)))"""
    )
    counts = materialize(
        dropped_fields.groupBy("scope", "member_name").agg(count("*").alias("requests"))
    )
    total = counts.filter("scope IS NULL").select("requests").scalar()
    return counts.filter("scope IS NOT NULL").withColumn(
        "request_share", col("requests") / total
    )


def reconcile(routed: DataFrame, records: DataFrame) -> DataFrame:
    """Find leads whose dead-lettered submission count differs from their request count in the queue.

    ``routed`` has every submission's route and lead key. A shortfall is classified as ``expired`` if the
    lead last failed before the queue's oldest record was written, and as ``missing`` otherwise.
    """
    expected = routed.filter("route = 'dead_lettered'").select(
        *leads.LEAD_KEY, "received_at"
    )
    payloads = envelopes.latest_payloads(envelopes.valid_envelopes(records))
    counts = (
        expected.unionByName(
            payloads.select("request_id", *leads.lead_fields()),
            allowMissingColumns=True,
        )
        .filter(leads.HAS_LEAD_KEY)
        .groupBy(*leads.LEAD_KEY)
        .agg(
            count("received_at").alias("expected"),
            count("request_id").alias("queued"),
            F.max("received_at").alias("last_failed_at"),
        )
    )
    oldest_record_ts = records.agg(F.min("record_ts")).scalar()
    finding = (
        when(expr("queued > expected"), "surplus")
        .when(col("last_failed_at") < oldest_record_ts, "expired")
        .otherwise("missing")
    )
    return counts.filter("expected != queued").withColumn("finding", finding)
