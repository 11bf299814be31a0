"""Broadcast join helpers for looking up a few rows in a large table without shuffling it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from leadflow.session import materialize

MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their estimated size is at most ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling the other side of a join. Larger inputs fall back to a sort-merge join.
    Adaptive query execution cannot do this: by the time it knows the size, both sides have been shuffled.
    """
    return _apply_join_hint(materialize(rows.toDF(*rows.columns)))


def build_key_filter(
    lookup_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter for rows that match ``lookup_df`` on ``key``. Small key sets are applied at the scan.

    ``lookup_df`` should be materialized: its key columns are read once to estimate their size and again on each use.
    """
    keys_df = _apply_join_hint(lookup_df.select(*key))
    return lambda rows: rows.join(keys_df, list(key), "left_semi").select(rows.columns)


def _apply_join_hint(rows: DataFrame) -> DataFrame:
    estimated_bytes = rows.selectExpr(
        "coalesce(sum(16 + octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]
    return (
        broadcast(rows)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else rows.hint("merge")
    )
