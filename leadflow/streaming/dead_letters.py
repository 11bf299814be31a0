"""Streaming jobs that consume the dead-letter queue incrementally instead of rescanning the topic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, struct, window

from leadflow.operators import envelopes, leads
from leadflow.plans.ledger_upkeep import register
from leadflow.session import materialize
from leadflow.sources.tables import VersionedTable
from leadflow.streaming.batches import StreamJob

PAYLOADS_SCHEMA = (
    "request_id string, record_partition int, record_offset bigint, record_ts timestamp, has_id boolean, "
    "lead_sequence string, lead_source string, lead_name string, lead_val string"
)

INFLOW_SCHEMA = (
    "hour_start timestamp, records bigint, invalid_records bigint, value_bytes bigint"
)
_NUM_STATE_STORES = 2


class LedgerIngest(StreamJob):
    """Registers each queued request in the ledger, with a timestamp from ``clock``."""

    def __init__(
        self,
        folder: str,
        ledger: VersionedTable,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        super().__init__(folder)
        self.ledger = ledger
        self.clock = clock

    def handle(self, batch_df: DataFrame, label: str) -> None:
        """Insert the requests that are not yet in the ledger. Replaying a batch inserts nothing."""
        register(self.ledger, batch_df, self.clock())


class PayloadStore(StreamJob):
    """Maintains the ``payloads`` table, which keeps each request's latest lead beyond the queue's retention period."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.payloads = VersionedTable(
            spark, f"{folder}/payloads", PAYLOADS_SCHEMA, key=("request_id",)
        )

    def handle(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the payloads that are new or have a later queue position than the stored ones."""
        incoming_df = envelopes.latest_payloads(
            envelopes.valid_envelopes(batch_df), carry=("record_ts", "lead")
        )
        if self.payloads.latest():
            incoming_df = materialize(incoming_df)
            position = struct(*envelopes.POSITION_COLUMNS)
            stored_df = self.payloads.read_matching(incoming_df).select(
                "request_id", position.alias("stored")
            )
            is_later = isnull("stored") | (position > col("stored"))
            incoming_df = incoming_df.join(stored_df, "request_id", "left").filter(
                is_later
            )
        self.payloads.merge(
            incoming_df.select("*", leads.has_id(), *leads.lead_fields()), label
        )

    def read(self) -> DataFrame:
        """Read the stored payloads as queue records, so that a ``RetryJob`` can use the store as its queue."""
        lead_id = "IF(has_id, struct(lead_sequence Sequence, lead_source Source, lead_name Name), NULL)"
        envelope = (
            f"struct(struct({lead_id} Id, lead_val Val) LeadData, request_id RequestId)"
        )
        return self.payloads.read().selectExpr(
            *envelopes.POSITION_COLUMNS,
            "record_ts",
            f"binary(to_json({envelope})) AS record_value",
        )


class QueueInflow(StreamJob):
    """Maintains the ``hours`` table: hourly counts of the records, invalid records and bytes written to the queue.

    Queue positions are unique, so no deduplication is needed and the aggregation uses Spark's state
    store. With no watermark, it keeps one state row per hour and never drops late records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.hours = VersionedTable(
            spark, f"{folder}/hours", INFLOW_SCHEMA, key=("hour_start",)
        )

    @staticmethod
    def own_session(spark: SparkSession) -> SparkSession:
        """Create a separate session for the queue stream, leaving the configuration of ``spark`` unchanged.

        A query has one state store per shuffle partition, and each writes on every batch. This job needs only a few.
        """
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", _NUM_STATE_STORES)
        return session

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            envelopes.parse(records_df)
            .groupBy(window("record_ts", "1 hour"))
            .agg(
                count("*").alias("records"),
                expr(f"count_if(NOT ({envelopes.IS_VALID})) AS invalid_records"),
                expr("coalesce(sum(length(record_value)), 0) AS value_bytes"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def handle(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the changed hours. Replays are rewritten because Spark commits state only when the batch is read."""
        self.hours.merge(batch_df)
