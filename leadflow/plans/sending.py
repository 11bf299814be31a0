"""Split a run's calls into chunks so that a job can persist responses incrementally."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadflow.operators.ordering import with_row_number
from leadflow.session import new_work_folder
from leadflow.sources.endpoints import Endpoint, RequestConfig


def iter_chunks(
    calls_df: DataFrame, endpoint: Endpoint, config: RequestConfig
) -> Iterator[DataFrame]:
    """Yield chunks of at most ``endpoint.chunk_size`` calls in send order. Empty input yields one empty chunk.

    Chunks are staged as partitions in the shared directory in one pass, so reading one scans only its own files.
    """
    if endpoint.chunk_size is None:
        yield calls_df
        return
    spark = calls_df.sparkSession
    staging_dir = new_work_folder(calls_df.sparkSession)
    chunk_col = expr(f"(_chunk - 1) DIV {endpoint.chunk_size:d}")
    with_row_number(calls_df, config.order, "_chunk").withColumn(
        "_chunk", chunk_col
    ).write.partitionBy("_chunk").parquet(staging_dir)
    call_count = spark.read.schema(calls_df.schema).parquet(staging_dir).count()
    if not call_count:
        yield calls_df.limit(0)
    for chunk_index in range(math.ceil(call_count / endpoint.chunk_size)):
        yield spark.read.schema(calls_df.schema).parquet(
            f"{staging_dir}/_chunk={chunk_index}"
        )
