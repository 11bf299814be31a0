"""Token leases: a client's token stays the same for a fixed lifetime after it is issued.

Whether a request starts a lease depends on when the previous lease started, so leases need a scan in
arrival order and cannot be computed with a window frame or session window. To avoid skew from
high-volume clients, the scan runs in two passes:

1. Each arrival time is split into a cycle of one lifetime (``turn``) and an offset within that cycle.
   Requests are range-partitioned by client and offset, which splits a high-volume client evenly even
   if its traffic is bursty. A lease expires at the same offset at which it started, so the next one
   starts either in the same partition or at the first request of some partition and cycle. Each task
   can therefore follow every lease chain that might pass through its partition, and aggregate all
   other requests into counts.
2. The few remaining candidates per partition and cycle are scanned per client.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, sequence, when

from leadflow.functions.clock import DAY, to_microseconds, time_bucket_index
from leadflow.functions.crypto import client_key, generate_token
from leadflow.settings import TOKEN_LIFETIME

_CLIENT_KEY = ["ip", "lifetime"]
_ARRIVAL_ORDER = ["arrival", "seq"]


def derive_leases(
    valid_requests: DataFrame, lifetime: timedelta = TOKEN_LIFETIME
) -> DataFrame:
    """Return one row per lease: ``ip, issued_at, expires_at, token, opened_by, requests``.

    For each IP, in ``(received_at, seq)`` order, a request starts a lease unless one is already active.
    Reuse does not extend a lease, and ``expires_at`` is exclusive.
    """
    return derive_leases_by_lifetime(valid_requests, [lifetime]).drop("lifetime_micros")


def derive_leases_by_lifetime(
    valid_requests: DataFrame, lifetimes: Sequence[timedelta]
) -> DataFrame:
    """Derive leases for each of the given lifetimes, identified by ``lifetime_micros``."""
    lifetime_micros = sorted({to_microseconds(lifetime) for lifetime in lifetimes})
    if not lifetime_micros or lifetime_micros[0] <= 0:
        raise ValueError("a token's lifetime must be positive")
    requests = valid_requests.selectExpr(
        f"explode(array({', '.join(f'{micros}L' for micros in lifetime_micros)})) AS lifetime",
        "ip",
        "unix_micros(received_at) AS arrival",
        "seq",
        "client_timestamp",
        "1L AS requests",
    )
    partitioned = requests.withColumn(
        "turn", expr("arrival - pmod(arrival, lifetime)")
    ).repartitionByRange(*_CLIENT_KEY, expr("arrival - turn"), *_ARRIVAL_ORDER)
    candidates = _find_candidate_lease_starts(partitioned, restart_on=["turn"]).drop(
        "turn"
    )
    lease_starts = _find_candidate_lease_starts(
        candidates.repartition(*_CLIENT_KEY), restart_on=[]
    )
    return lease_starts.select(
        col("lifetime").alias("lifetime_micros"),
        "ip",
        expr("timestamp_micros(arrival) AS issued_at"),
        expr("timestamp_micros(arrival + lifetime) AS expires_at"),
        generate_token(col("ip"), col("client_timestamp")).alias("token"),
        col("seq").alias("opened_by"),
        "requests",
    )


def with_active_lease(requests: DataFrame, leases: DataFrame) -> DataFrame:
    """Left join each ``(seq, received_at, ip)`` row to the lease active at ``received_at``.

    Including the day in the join key limits each row to that day's leases and spreads high-volume
    clients across partitions. Both sides come directly from a shuffle, which lets adaptive query
    execution split any day that is still skewed.
    """
    days = sequence(
        time_bucket_index("issued_at", DAY), time_bucket_index("expires_at", DAY)
    )
    lease_days = leases.withColumnRenamed("ip", "_holder").withColumn(
        "_lease_day", explode(days)
    )
    # Rows with a null ip never match; salt them with seq to avoid a skewed partition.
    day_key = when(isnull("ip"), col("seq")).otherwise(
        time_bucket_index("received_at", DAY)
    )
    is_active = expr(
        "ip = _holder AND _day = _lease_day AND issued_at <= received_at AND received_at < expires_at"
    )
    return (
        requests.withColumn("_day", day_key)
        .join(lease_days, is_active, "left")
        .drop("_day", "_holder", "_lease_day")
    )


def filter_active_leases(leases: DataFrame, as_of: datetime) -> DataFrame:
    """Return the leases active at ``as_of``, with their client keys."""
    return leases.filter(
        (col("issued_at") <= as_of) & (col("expires_at") > as_of)
    ).select(
        "ip",
        client_key(col("ip")).alias("client_key"),
        "token",
        "issued_at",
        "expires_at",
    )


def _find_candidate_lease_starts(
    partitioned: DataFrame, restart_on: list[str]
) -> DataFrame:
    sorted_requests = partitioned.sortWithinPartitions(*_CLIENT_KEY, *_ARRIVAL_ORDER)
    return sorted_requests.mapInArrow(
        partial(_scan_lease_starts, restart_on), partitioned.schema
    )


def _scan_lease_starts(
    restart_on: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate lease starts: rows that begin a chain or are the first at or after a candidate's expiry.

    A chain begins at each new client and wherever the ``restart_on`` columns change. All other rows
    are added to the preceding candidate's ``requests`` count, so each batch's last candidate is
    carried over to the next batch.
    """
    expiries: deque[int] = deque()
    carryover = None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        is_new_client = _group_start_mask(rows, _CLIENT_KEY)
        boundaries = deque(
            [
                *np.flatnonzero(
                    is_new_client | _group_start_mask(rows, restart_on)
                ).tolist()[1:],
                len(rows),
            ]
        )
        arrivals, lifetimes = (
            rows[name].to_numpy().tolist() for name in ("arrival", "lifetime")
        )
        candidate_indices, row_index = [], 0
        while row_index < len(rows):
            if row_index or carryover is None:
                if is_new_client[row_index]:
                    expiries.clear()
                while expiries and expiries[0] <= arrivals[row_index]:
                    expiries.popleft()
                expiries.append(arrivals[row_index] + lifetimes[row_index])
            candidate_indices.append(row_index)
            # Skip to the next expiry or chain boundary, whichever comes first.
            if (
                row_index := bisect_left(
                    arrivals, expiries[0], row_index + 1, boundaries[0]
                )
            ) == boundaries[0]:
                boundaries.popleft()
        counts = pa.array(
            np.add.reduceat(rows["requests"].to_numpy(), candidate_indices)
        )
        field_index = rows.schema.get_field_index("requests")
        candidates = rows.take(candidate_indices).set_column(
            field_index, rows.schema.field(field_index), counts
        )
        carryover = candidates[-1:]
        yield candidates[:-1]
    if carryover is not None:
        yield carryover


def _group_start_mask(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any of ``columns``."""
    mask = np.zeros(len(batch), bool)
    mask[0] = True
    for column in batch.select(columns).columns:
        mask[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return mask
