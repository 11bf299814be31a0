"""Distributed ``row_number`` and ``lag`` that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    isnull,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from leadflow.session import materialize


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a global 1-based row number in the given order.

    Each task sorts and numbers one range partition. The partitions are checkpointed because their
    bounds come from sampling and would change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_counter": monotonically_increasing_id()}
        )
    )
    # The global window sees only one row per partition, regardless of data size.
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("size"), F.max("_counter").alias("last"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last AS _shift")
    )
    row_number = expr("_counter + _shift").alias(output_col)
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the preceding row as the struct ``previous``, dropping the first row of each group.

    ``previous`` holds the ``order`` and ``carry`` columns. ``block`` must split a group into contiguous
    ranges of the sort order. Each block is sorted independently; only its first and last rows
    go through the window over the whole group.
    """
    current_row = struct(*order, *carry)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    lagged_df = df.withColumn("_block", block).withColumn(
        "previous", lag(current_row).over(block_window)
    )
    block_starts_df = (
        lagged_df.withColumns(
            {
                "_opens": isnull("previous"),
                "_closes": lead(current_row).over(block_window).isNull(),
            }
        )
        .filter("_opens OR _closes")
        .withColumn("previous", lag(current_row).over(group_window))
        .filter("_opens")
    )
    columns = [*df.columns, "previous"]
    return (
        lagged_df.select(columns)
        .unionByName(block_starts_df.select(columns))
        .filter("previous IS NOT NULL")
    )
