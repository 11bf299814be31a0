"""Reports on lead routing, delivery outcomes and payload schemas.

``routed`` has one row per submission with its verdict, outcome, route and lead key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    isnull,
    lit,
    when,
)

from leadflow.functions import json_tree
from leadflow.functions.clock import utc_date
from leadflow.operators import delivery, leads
from leadflow.operators.authentication import IS_ACCEPTED
from leadflow.operators.ledger import is_eligible
from leadflow.operators.skew import salted_lookup
from leadflow.session import materialize
from leadflow.settings import MAX_ATTEMPTS

# Status codes that mean the downstream API accepted a lead, whether or not they count as success.
ACCEPTED_CODES = (100, *range(200, 300))

# Lead states, highest precedence first. A lead takes the highest state among its submissions and requests.
JOURNEY_STATES = ("delivered", "recovered", "pending", "given_up", "lost", "rejected")


def funnel(routed: DataFrame) -> DataFrame:
    """Count submissions by route and distinct authenticated clients per UTC day and lead source."""
    day = utc_date("received_at").alias("received_date")
    source = "coalesce(lead_source, '') AS lead_source"
    return routed.groupBy(day, expr(source)).agg(
        expr("count(*) AS submissions"),
        expr("count_if(verdict = 'bypass') AS retries"),
        *(expr(f"count_if(route = '{route}') AS {route}") for route in delivery.ROUTES),
        expr("count(DISTINCT IF(verdict = 'ok', ip, NULL)) AS authenticated_ips"),
    )


def success_code_impact(
    routed: DataFrame, candidate_codes: Iterable[int] = ACCEPTED_CODES
) -> DataFrame:
    """Count submissions per UTC day by actual ``route_now`` and by ``route_then`` under ``candidate_codes``."""
    reclassified = routed.withColumnRenamed("route", "route_now").withColumn(
        "delivered", delivery.is_success(candidate_codes)
    )
    return (
        delivery.with_route(reclassified)
        .groupBy(
            utc_date("received_at").alias("received_date"),
            "route_now",
            expr("route AS route_then"),
        )
        .agg(count("*").alias("submissions"))
    )


def accepted_leads(routed: DataFrame) -> DataFrame:
    """Return leads accepted by the downstream API, with acceptance counts and first and last timestamps."""
    accepted = routed.filter(
        f"{IS_ACCEPTED} AND error_kind IS NULL AND {leads.HAS_LEAD_KEY}"
    ).filter(delivery.is_success(ACCEPTED_CODES))
    return accepted.groupBy(*leads.LEAD_KEY).agg(
        count("*").alias("times_taken"),
        expr("count_if(verdict = 'bypass') AS by_retry"),
        F.min("received_at").alias("first_taken_at"),
        F.max("received_at").alias("last_taken_at"),
    )


def duplicate_deliveries(routed: DataFrame) -> DataFrame:
    """Find leads that the downstream API accepted more than once."""
    return accepted_leads(routed).filter("times_taken > 1")


def needless_retries(due: DataFrame, routed: DataFrame) -> DataFrame:
    """Find due requests whose lead was already accepted downstream, where a retry would create a duplicate."""
    requests = materialize(
        due.select("request_id", "attempt", *leads.lead_fields()).drop(
            "lead_name", "lead_val"
        )
    )
    return salted_lookup(
        requests,
        accepted_leads(routed),
        leads.LEAD_KEY,
        spread_by="request_id",
        how="inner",
    ).select("request_id", "attempt", *leads.LEAD_KEY, "times_taken", "first_taken_at")


def journeys(
    routed: DataFrame,
    payloads: DataFrame,
    ledger: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return one row per lead with its submission count, queued request count and current ``state``."""
    submitted = routed.selectExpr(
        *leads.LEAD_KEY,
        "received_at",
        """CASE route WHEN 'delivered' THEN IF(verdict = 'ok', 'delivered', 'recovered')
                      WHEN 'rejected' THEN 'rejected' ELSE 'lost' END AS state""",
    )
    request_state = (
        when(expr("last_retry_status = 'Success'"), "recovered")
        .when(isnull("create_ts") | is_eligible(max_attempts), "pending")
        .otherwise("given_up")
    )
    queued = payloads.join(ledger, "request_id", "left").select(
        "request_id", *leads.lead_fields(), request_state.alias("state")
    )
    states = lit(list(JOURNEY_STATES))
    best_state_rank = F.min(array_position(states, col("state"))).cast("int")
    return (
        submitted.unionByName(queued, allowMissingColumns=True)
        .filter(leads.HAS_LEAD_KEY)
        .groupBy(*leads.LEAD_KEY)
        .agg(
            count("received_at").alias("submissions"),
            F.min("received_at").alias("first_received_at"),
            count("request_id").alias("queued_requests"),
            element_at(states, best_state_rank).alias("state"),
        )
    )


def schema_profile(submissions: DataFrame) -> DataFrame:
    """Profile each JSON path and type in the request bodies, with counts and first-seen and last-seen timestamps."""
    # Forms produce few distinct JSON shapes, so aggregating by shape first leaves few rows to explode.
    shape_counts = (
        submissions.select(
            "seq", "received_at", json_tree.shape(col("body")).alias("shape")
        )
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("bodies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        json_tree.explode_shapes(shape_counts)
        .groupBy("json_path", "json_type")
        .agg(
            expr("sum(occurrences * bodies) AS occurrences"),
            F.sum("bodies").alias("submissions"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
