"""Downstream API reliability and latency reports. ``outcomes`` has one classified result per call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    row_number,
    session_window,
)

from leadflow.functions.clock import HOUR, time_bucket_start, utc_date
from leadflow.functions.text import mask_digits
from leadflow.session import materialize


def outage_episodes(outcomes: DataFrame, min_fault_rate: float = 0.5) -> DataFrame:
    """Find runs of consecutive hourly buckets with a fault rate of at least ``min_fault_rate``.

    A fault is a call with no status code or a code of 500 or above. Rejected leads are client errors, not faults.
    """
    hourly_counts = outcomes.groupBy(
        time_bucket_start("finished_at", HOUR).alias("hour")
    ).agg(
        count("*").alias("calls"),
        expr("count_if(coalesce(outcome_code, 500) >= 500) AS faults"),
    )
    return (
        hourly_counts.filter(col("faults") >= col("calls") * min_fault_rate)
        .groupBy(session_window("hour", "1 hour").alias("run"))
        .agg(
            expr("int(count(*)) AS down_hours"),
            F.sum("calls").alias("calls"),
            F.sum("faults").alias("faults"),
        )
        .selectExpr(
            "run.start AS started_at",
            "run.end AS ended_at",
            "down_hours",
            "calls",
            "faults",
        )
    )


def top_failure_reasons(outcomes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most frequent (status, response) failures per UTC day, masking digits in the response."""
    reasons = materialize(
        outcomes.filter("NOT delivered")
        .groupBy(
            utc_date("finished_at").alias("finished_date"),
            expr("coalesce(outcome_code, 0) AS status_code"),
            mask_digits(col("response")).alias("pattern"),
        )
        .agg(count("*").alias("failures"), F.min("seq").alias("example_seq"))
    )
    # Rank separately from the totals so that each task can keep only its local top N before the shuffle.
    rank = row_number().over(
        Window.partitionBy("finished_date").orderBy(
            desc("failures"), "status_code", "pattern"
        )
    )
    top_reasons = reasons.withColumn("reason_rank", rank).filter(
        col("reason_rank") <= limit
    )
    totals = reasons.groupBy("finished_date").agg(F.sum("failures").alias("total"))
    return top_reasons.join(totals, "finished_date").selectExpr(
        "finished_date",
        "reason_rank",
        "status_code",
        "pattern",
        "failures",
        "failures / total AS failure_share",
        "example_seq",
    )


def latency_percentiles(outcomes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate latency percentiles per UTC day, separately for delivered and failed calls.

    The rank error is at most ``1 / accuracy`` times the number of calls in the group.
    """
    return (
        outcomes.filter("elapsed_ms IS NOT NULL")
        .groupBy(utc_date("finished_at").alias("finished_date"), "delivered")
        .agg(
            count("*").alias("calls"),
            percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        .selectExpr(
            "finished_date",
            "delivered",
            "calls",
            "ms[0] p50_ms",
            "ms[1] p95_ms",
            "ms[2] p99_ms",
            "max_ms",
        )
    )
