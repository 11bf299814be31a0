"""Salted joins for skewed keys.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the join key,
and a window processes each group in one task. These joins salt every row and replicate a group's values
only to the salt buckets that its rows occupy: a hot key is spread across all buckets, while a key
with one row is not replicated at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

NUM_SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Rows with a null key are dropped.

    ``spread_by`` is the column hashed for the salt and should vary within a group. ``df`` is read twice.
    """
    salted_df = _with_salt(df, spread_by)
    groups_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"), *aggregates
    )
    return _join_on_salts(salted_df, groups_df, keys, "inner")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on salted keys. ``lookup_df`` must have at most one row per key.

    ``spread_by`` is the column hashed for the salt and should vary within a group. ``df`` is read twice.
    """
    salted_df = _with_salt(df, spread_by)
    key_salts_df = salted_df.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    return _join_on_salts(
        salted_df, lookup_df.join(key_salts_df, list(keys)), keys, how
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))


def _join_on_salts(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated_df = groups_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
