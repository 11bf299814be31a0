"""Reports on the ledger and the retry backlog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from leadflow.functions.clock import DAY, SECOND, add_duration, whole_units_between
from leadflow.operators import retries
from leadflow.operators.ledger import is_eligible, next_attempt
from leadflow.session import materialize
from leadflow.settings import MAX_ATTEMPTS
from leadflow.sources.endpoints import with_recorded_responses


def recent_requests(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recently registered rows, ranked in the ``recency`` column."""
    newest_first = [desc("create_ts"), asc("request_id")]
    latest_rows = ledger.orderBy(*newest_first).limit(limit)
    return latest_rows.withColumn(
        "recency", row_number().over(Window.orderBy(*newest_first))
    )


def status_after_run(
    backlog: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Simulate retrying the due requests in ``backlog`` with recorded ``responses`` and count requests by status."""
    with_responses = with_recorded_responses(
        backlog.filter("request_id IS NOT NULL").withColumn("attempt", next_attempt()),
        responses,
        retries.CALL_KEY,
    )
    projected = retries.with_outcome(
        with_responses.withColumnRenamed("last_retry_status", "before")
    ).selectExpr(
        "IF(due, last_retry_status, before) AS last_retry_status",
        "IF(due, attempt, retry_count) AS retry_count",
    )
    return projected.groupBy("last_retry_status").agg(
        count("*").alias("requests"),
        expr("sum(coalesce(retry_count, 0)) AS attempts"),
        count_if(is_eligible(max_attempts)).alias("still_eligible"),
    )


def backlog_aging(backlog: DataFrame, now: datetime) -> DataFrame:
    """Count open requests by state, retry count and whole days since they were first queued or registered."""
    open_requests = backlog.filter("due OR orphaned").selectExpr(
        "CASE WHEN inserted THEN 'unregistered' WHEN due THEN 'waiting' ELSE 'orphaned' END AS state",
        "retry_count",
        "IF(inserted, first_queued_at, least(create_ts, first_queued_at)) AS since",
    )
    age_days = whole_units_between("since", lit(now), DAY).cast("int").alias("age_days")
    return open_requests.groupBy("state", "retry_count", age_days).agg(
        count("*").alias("requests"), F.min("since").alias("open_since")
    )


def expiring_requests(
    backlog: DataFrame,
    now: datetime,
    retention: timedelta | None = None,
    interval: timedelta = DAY,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Find due requests that would expire from the queue before runs starting at ``now`` exhaust their attempts.

    A request is orphaned once its latest record reaches the ``retention`` age.
    By default, retention is inferred from the age of the oldest record still in the queue.
    """
    if retention is None:
        backlog = materialize(
            backlog.filter("copies > 0").drop("lead", "last_response")
        )
        oldest_micros = backlog.agg(F.min(unix_micros("first_queued_at"))).scalar()
        expires_at = timestamp_micros(
            unix_micros("last_queued_at") + unix_micros(lit(now)) - oldest_micros
        )
    else:
        expires_at = add_duration("last_queued_at", retention)
    due_requests = backlog.filter("due").select(
        "request_id",
        expires_at.alias("leaves_at"),
        expr(f"{max_attempts:d}L - retry_count AS attempts_left"),
    )
    runs_left = greatest(-whole_units_between("leaves_at", lit(now), interval), lit(0))
    return due_requests.withColumn("runs_left", runs_left).filter(
        "runs_left < attempts_left"
    )


def yield_by_attempt(outcomes: DataFrame) -> DataFrame:
    """Return outcome counts and cumulative recovered requests for each attempt number."""
    # Window partitions are small: a request has few attempts, each already reduced to one row.
    request_window = "OVER (PARTITION BY request_id)"
    flagged_attempts = outcomes.selectExpr(
        "attempt",
        "last_retry_status AS status",
        f"attempt = min(attempt) {request_window} AS is_first",
        f"attempt = min(IF(last_retry_status = 'Success', attempt, NULL)) {request_window} AS recovers",
    )
    by_attempt = flagged_attempts.groupBy("attempt").agg(
        expr("count(*) AS attempts"),
        expr("count_if(status = 'Success') AS successes"),
        expr("count_if(status = 'Empty') AS empties"),
        expr("count_if(status = 'Failure') AS failures"),
        expr("count_if(is_first) AS new_requests"),
        expr("count_if(recovers) AS newly_recovered"),
    )
    # Unpartitioned windows are safe here because there is only one row per attempt number.
    cumulative_recovered = "sum(newly_recovered) OVER (ORDER BY attempt)"
    return by_attempt.selectExpr(
        "* EXCEPT (new_requests, newly_recovered)",
        "successes / attempts AS success_rate",
        f"{cumulative_recovered} AS recovered",
        f"{cumulative_recovered} / sum(new_requests) OVER () AS recovered_share",
    )


def audit(
    ledger: DataFrame, outcomes: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Validate ledger rows on their own and against the recorded ``outcomes``, returning one row per violation."""
    recorded = outcomes.selectExpr(
        *retries.CALL_KEY,
        "first_responded_at",
        "last_retry_status AS status",
        "last_response AS response",
    )
    compared = (
        ledger.join(recorded, "request_id", "left")
        .groupBy("request_id", "retry_count", "last_retry_status", "last_response")
        .agg(
            expr(
                "coalesce(max(IF(first_responded_at <= updated_ts, attempt, NULL)), 0) AS recorded_attempts"
            ),
            expr(
                "any(attempt = retry_count AND (status != last_retry_status OR response != last_response)) differs"
            ),
        )
    )
    checks = {
        "null_field": "retry_count IS NULL OR last_retry_status IS NULL OR last_response IS NULL",
        "unknown_status": "last_retry_status NOT IN ('', 'Success', 'Empty', 'Failure')",
        "count_out_of_range": f"retry_count NOT BETWEEN 0 AND {max_attempts:d}",
        "count_mismatch": "retry_count != recorded_attempts",
        "outcome_mismatch": "differs",
    }
    findings = array_compact(
        array(*(when(expr(rule), name) for name, rule in checks.items()))
    )
    return compared.select(
        "request_id",
        explode(findings).alias("finding"),
        "retry_count",
        "recorded_attempts",
    )


def recovery_time(
    payloads: DataFrame, outcomes: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50 and p90 time from first enqueue to successful retry for each lead source.

    The rank error is at most ``1 / accuracy`` times the source's number of recovered requests.
    """
    successes = outcomes.filter("last_retry_status = 'Success'")
    recoveries = successes.groupBy("request_id").agg(
        F.min("responded_at").alias("recovered_at")
    )
    wait_seconds = greatest(
        whole_units_between("first_queued_at", "recovered_at", SECOND), lit(0)
    )
    return (
        payloads.join(recoveries, "request_id")
        .groupBy(expr("coalesce(lead.Id.Source, '') AS lead_source"))
        .agg(
            count("*").alias("recovered"),
            percentile_approx(wait_seconds, [0.5, 0.9], accuracy).alias("waits"),
        )
        .selectExpr(
            "lead_source",
            "recovered",
            "waits[0] AS p50_seconds",
            "waits[1] AS p90_seconds",
        )
    )
