"""Ledger transformations: one row per request, inserted once and updated after each attempt."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct, when

from leadflow.settings import MAX_ATTEMPTS

COLUMNS = [
    "request_id",
    "retry_count",
    "last_retry_status",
    "last_response",
    "create_ts",
    "updated_ts",
]


def is_eligible(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Return whether a row can be retried. A null count or status, from a manual edit, makes it ineligible."""
    return expr(
        f"(retry_count < {max_attempts:d} AND last_retry_status != 'Success') IS TRUE"
    )


def is_final(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Return whether a row has succeeded or exhausted its attempts."""
    return expr(
        f"(retry_count >= {max_attempts:d} OR last_retry_status = 'Success') IS TRUE"
    )


def next_attempt() -> Column:
    """Return a row's next attempt number."""
    return expr("try_add(retry_count, 1)")


def build_initial_rows(requests_df: DataFrame, registered_at: datetime) -> DataFrame:
    """Build the initial ledger row for each request."""
    return requests_df.select("request_id").withColumns(_initial_values(registered_at))


def merge_with_queue(
    ledger_df: DataFrame, payloads_df: DataFrame, registered_at: datetime
) -> DataFrame:
    """Full outer join the ledger to the queued payloads and initialize rows for new requests.

    ``inserted`` flags the new rows and ``queued`` flags those that have a payload.
    """
    joined_df = ledger_df.join(payloads_df, "request_id", "full").selectExpr(
        "*",
        "request_id IS NOT NULL AND create_ts IS NULL AS inserted",
        "request_id IS NOT NULL AND copies IS NOT NULL AS queued",
    )
    return _update_where(joined_df, col("inserted"), _initial_values(registered_at))


def apply_outcomes(
    ledger_df: DataFrame, outcomes_df: DataFrame, applied_at: datetime
) -> DataFrame:
    """Update each ledger row with the outcome of its next attempt, flagging updated rows as ``applied``.

    ``outcomes_df`` must have at most one row per request and attempt. Outcomes of other attempts are ignored.
    """
    results_df = outcomes_df.selectExpr(
        "request_id",
        "attempt",
        "last_retry_status AS _status",
        "last_response AS _response",
    )
    joined_df = ledger_df.withColumn("attempt", next_attempt()).join(
        results_df, ["request_id", "attempt"], "left"
    )
    has_outcome = isnotnull("_status")
    updates = {
        "retry_count": col("attempt"),
        "last_retry_status": col("_status"),
        "last_response": col("_response"),
        "updated_ts": lit(applied_at),
    }
    return _update_where(joined_df, has_outcome, updates).select(
        *COLUMNS, has_outcome.alias("applied")
    )


def rebuild(
    queued_df: DataFrame, outcomes_df: DataFrame, rebuilt_at: datetime
) -> DataFrame:
    """Rebuild the ledger from past outcomes, adding an initial row for each queued request that has none.

    A request's state comes from its highest-numbered attempt, even if earlier attempts are missing.
    """
    outcome = struct("attempt", "last_retry_status", "last_response", "responded_at")
    latest_df = outcomes_df.groupBy("request_id").agg(
        F.max(outcome).alias("last"), F.min("responded_at").alias("create_ts")
    )
    joined_df = latest_df.join(queued_df, "request_id", "full").selectExpr(
        "request_id",
        "create_ts",
        "last.*",
        "last.attempt AS retry_count",
        "last.responded_at AS updated_ts",
    )
    return _update_where(
        joined_df, isnull("attempt"), _initial_values(rebuilt_at)
    ).select(COLUMNS)


def _initial_values(registered_at: datetime) -> dict[str, Column]:
    return dict(zip(COLUMNS[1:], map(lit, (0, "", "", registered_at, registered_at))))


def _update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
