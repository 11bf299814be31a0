"""Anomaly scoring for caller addresses, based on how rare their behaviour is among all callers.

The score is the sum, over all features, of the negative log empirical tail probability
(Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions",
2022). This needs neither labels nor thresholds, and detects callers that stay below every fixed limit
but are mildly anomalous on several features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, when

from leadflow.functions.clock import HOUR, time_bucket_index
from leadflow.operators.authentication import IS_ACCEPTED
from leadflow.session import materialize

# Features are rates between 0 and 1, so high volume alone is not anomalous. Each rate is smoothed
# with this pseudo-count of normal calls, so that a single unusual call has little effect.
_SMOOTHING_COUNT = 5
_ANOMALY_FEATURES = {
    "rejections": "rejections",
    "bypasses": "bypasses",
    "claimed_clients": "unproven_clients",
    "bursts": "busiest_hour - 1",
    "quiet_hours": "quiet_hour_calls",
}
_LEVELS = 100
_QUIET_HOURS = 6


def build_caller_profiles(verdicts: DataFrame) -> DataFrame:
    """Aggregate call counts by verdict, claimed client counts and timing statistics for each address.

    A client is unproven if the address never presented a valid token for it. Quiet hours are the
    hours of the day with the fewest active callers.
    """
    activity = materialize(
        verdicts.filter("remote_addr IS NOT NULL")
        .groupBy(
            "remote_addr", "ip", time_bucket_index("received_at", HOUR).alias("hour")
        )
        .agg(
            expr("count(*) AS submissions"),
            expr(f"count_if(NOT {IS_ACCEPTED}) AS rejections"),
            expr("count_if(verdict = 'bypass') AS bypasses"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("submissions", "rejections", "bypasses")
    ]
    hourly_df = (
        activity.groupBy("remote_addr", "hour")
        .agg(*sum_exprs)
        .withColumn("clock", expr("pmod(hour, 24)"))
    )
    busy_hours = (
        hourly_df.groupBy("clock")
        .count()
        .orderBy(desc("count"), "clock")
        .limit(24 - _QUIET_HOURS)
    )
    is_quiet_hour = ~col("clock").isin([row.clock for row in busy_hours.collect()])
    call_stats = hourly_df.groupBy("remote_addr").agg(
        *sum_exprs,
        F.max("submissions").alias("busiest_hour"),
        F.sum(when(is_quiet_hour, col("submissions")).otherwise(0)).alias(
            "quiet_hour_calls"
        ),
    )
    client_stats = (
        activity.groupBy("remote_addr", "ip")
        .agg(expr("sum(rejections) = sum(submissions) AS unproven"))
        .groupBy("remote_addr")
        .agg(
            expr("count(ip) AS claimed_clients"),
            expr("count(IF(unproven, ip, NULL)) AS unproven_clients"),
        )
    )
    return call_stats.join(client_stats, "remote_addr")


def score(profiles: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (0 is least anomalous) and ``main_reason``, the top contributing feature."""
    stack_args = ", ".join(
        f"'{feature}', floor({_LEVELS} * ({count_expr}) / (submissions + {_SMOOTHING_COUNT}))"
        for feature, count_expr in _ANOMALY_FEATURES.items()
    )
    binned_df = materialize(profiles).selectExpr(
        "*", f"stack({len(_ANOMALY_FEATURES)}, {stack_args}) AS (trait, level)"
    )
    # Small enough to broadcast: at most one row per feature and bin.
    bin_scores = (
        binned_df.groupBy("trait", "level")
        .count()
        .selectExpr(
            "trait",
            "level",
            """CAST(ln(sum(count) OVER (PARTITION BY trait)
                       / sum(count) OVER (PARTITION BY trait ORDER BY level DESC)) AS decimal(9, 4)) surprise""",
        )
    )
    return (
        binned_df.join(broadcast(bin_scores), ["trait", "level"])
        .groupBy(*profiles.columns)
        .agg(
            expr("double(sum(surprise)) AS anomaly_score"),
            expr(
                "max_by(trait, struct(surprise, trait)) FILTER (WHERE surprise > 0) AS main_reason"
            ),
        )
    )
