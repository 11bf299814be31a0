"""Shared micro-batch execution and deduplication for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.clock import add_duration, utc_date
from leadflow.session import materialize
from leadflow.sources.tables import InsertOnlyTable


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``."""

    def __init__(self, folder: str) -> None:
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If unset, process the available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle_numbered)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Columns pruned here are not read from the source."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, label: str) -> None:
        """Apply one prepared micro-batch to the tables. ``label`` is unique to the batch and stable across replays."""

    def _handle_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(batch_df, f"batch-{query_id}-{batch_id}")


class ProcessedRowStore:
    """Tracks the log rows a stream has processed, partitioned by the UTC date of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        key: tuple[str, ...] = ("seq",),
    ) -> None:
        self.table = InsertOnlyTable(spark, path, f"{schema}, day date", key, ("day",))
        self.time = time_column

    def narrow(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` partition column and select only the store's columns."""
        return df.withColumn("day", utc_date(self.time)).select(self.table.columns)

    @contextmanager
    def first_sightings(self, projected_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the new rows, deduplicated and materialized, and mark them processed only if the caller succeeds."""
        new_df = materialize(projected_df.distinct())
        if self.table.exists():
            new_df = materialize(self.table.missing(new_df).select(new_df.columns))
        yield new_df
        self.table.append(new_df)

    def near(self, new_df: DataFrame, margin: timedelta) -> DataFrame:
        """Read the processed rows from all date partitions within ``margin`` of any row in ``new_df``."""
        days = sequence(
            utc_date(add_duration(self.time, -margin)),
            utc_date(add_duration(self.time, margin)),
        )
        return self.table.read_partitions_of(new_df.select(explode(days).alias("day")))


def union_with_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union a batch's new rows with stored rows of the same schema, flagging the new ones with ``is_fresh``."""
    return new_df.withColumn("is_fresh", lit(True)).unionByName(
        stored_df.withColumn("is_fresh", lit(False))
    )
