"""Client and token volume reports, used to size the token store and choose a token lifetime."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    sequence,
    unix_micros,
)

from leadflow.functions.clock import (
    DAY,
    MINUTE,
    to_microseconds,
    time_bucket_index,
    utc_date,
)
from leadflow.operators.leases import derive_leases_by_lifetime
from leadflow.session import materialize

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def lifetime_comparison(
    valid_requests: DataFrame, lifetimes_minutes: Sequence[int]
) -> DataFrame:
    """Compute lease counts and reuse statistics for each candidate token lifetime."""
    leases = derive_leases_by_lifetime(
        valid_requests, [timedelta(minutes=minutes) for minutes in lifetimes_minutes]
    )
    usage = leases.selectExpr(
        f"int(lifetime_micros div {to_microseconds(MINUTE)}) AS lifetime_minutes",
        "requests",
    )
    # Add a zero-request placeholder so that every lifetime appears in the result even if the log is empty.
    placeholders = valid_requests.sparkSession.range(1).select(
        explode(lit(list(lifetimes_minutes))), lit(0)
    )
    return (
        usage.union(placeholders)
        .groupBy("lifetime_minutes")
        .agg(
            expr("count_if(requests > 0) AS leases"),
            expr("sum(greatest(requests - 1, 0)) AS reused"),
            expr("count_if(requests = 1) AS single_use"),
            F.max("requests").alias("max_requests"),
        )
    )


def live_lease_peaks(leases: DataFrame) -> DataFrame:
    """Count issued, expired and peak concurrent leases for each UTC day with an issuance or expiry.

    Leases are split at midnight so that each day can be computed independently. Within a day,
    events are pre-aggregated per minute and then offset by the running total at the start of that minute.
    """
    day_micros = to_microseconds(DAY)
    minute_micros = to_microseconds(MINUTE)
    day_indexes = sequence(
        time_bucket_index("issued_at", DAY), time_bucket_index("expires_at", DAY)
    )
    events = (
        leases.select(
            unix_micros("issued_at"), unix_micros("expires_at"), explode(day_indexes)
        )
        .toDF("opens", "closes", "day")
        .selectExpr(
            "day",
            f"""stack(2, greatest(opens, day * {day_micros}), 1, opens >= day * {day_micros}, false,
                         closes, -1, false, true) AS (instant, change, issues, expires)""",
        )
        .filter(f"instant < (day + 1) * {day_micros}")
    )
    deltas = events.groupBy(
        "day",
        expr(f"pmod(instant, {day_micros}) div {minute_micros} AS minute"),
        "instant",
    ).agg(
        F.sum("change").alias("change"),
        count_if("issues").alias("issued"),
        count_if("expires").alias("expired"),
    )
    minute_peaks = _aggregate_peak(
        deltas.withColumn("peak", col("change")), ["day", "minute"], order="instant"
    )
    return (
        _aggregate_peak(minute_peaks, ["day"], order="minute")
        .filter("issued + expired > 0")
        .selectExpr(
            "date_from_unix_date(int(day)) AS lease_date",
            "issued",
            "expired",
            "peak AS peak_live",
            "timestamp_micros(instant) AS peak_at",
        )
    )


def active_clients(valid_requests: DataFrame) -> DataFrame:
    """Count token requests per UTC day and estimate distinct IPs for that day and its trailing week."""
    daily_sketches = valid_requests.groupBy(utc_date("received_at").alias("day")).agg(
        count("*").alias("requests"), hll_sketch_agg("ip", _SKETCH_BITS).alias("ips")
    )
    weekly_windows = daily_sketches.selectExpr(
        "*", "explode(sequence(day, date_add(day, 6))) AS received_date"
    )
    return (
        weekly_windows.groupBy("received_date")
        .agg(
            expr("max(requests) FILTER (WHERE day = received_date) AS requests"),
            expr(
                "max(hll_sketch_estimate(ips)) FILTER (WHERE day = received_date) AS daily_ips"
            ),
            expr("hll_sketch_estimate(hll_union_agg(ips)) AS weekly_ips"),
        )
        .filter("requests IS NOT NULL")
    )


def heavy_clients(client_ips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return IPs with at least ``min_share`` of the rows, with their ``submissions`` and the overall ``total``.

    Counts are exact. Partial aggregation is cheap and, unlike a frequent-items sketch,
    needs no final merge in a single task.
    """
    counts = materialize(
        client_ips.filter("ip != ''").groupBy("ip").agg(count("*").alias("submissions"))
    )
    with_total = counts.withColumn("total", counts.agg(F.sum("submissions")).scalar())
    return with_total.filter(col("submissions") / col("total") >= min_share)


def _aggregate_peak(
    intervals: DataFrame, group_columns: list[str], order: str
) -> DataFrame:
    """Merge each group's consecutive intervals, given their net ``change`` and ``peak`` relative to their start."""
    absolute_peak = f"sum(change) OVER (PARTITION BY {', '.join(group_columns)} ORDER BY {order}) - change + peak"
    return (
        intervals.withColumn("level", expr(absolute_peak))
        .groupBy(*group_columns)
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "issued", "expired")),
            F.max("level").alias("peak"),
            expr("min_by(instant, struct(-level, instant)) AS instant"),
        )
    )
