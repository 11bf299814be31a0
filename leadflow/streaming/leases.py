"""Streaming jobs that derive token leases and buffer submissions until their leases are available."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.clock import to_microseconds
from leadflow.operators import tokens
from leadflow.operators.authentication import LeaseLookup
from leadflow.operators.leases import derive_leases
from leadflow.operators.lookups import broadcast_if_small
from leadflow.session import materialize
from leadflow.settings import TOKEN_LIFETIME, AuthSettings
from leadflow.sources.schemas import LEAD_SUBMISSIONS_SCHEMA, LEASES_SCHEMA
from leadflow.sources.tables import VersionedTable
from leadflow.streaming.batches import ProcessedRowStore, StreamJob

_VALID_REQUESTS_SCHEMA = (
    "seq bigint, received_at timestamp, ip string, client_timestamp string"
)


class LeaseStream(StreamJob):
    """Incrementally maintains the ``leases`` table from the token request stream.

    A late-arriving request can shift its client's subsequent leases, so each micro-batch recomputes a
    client's leases from its earliest new request onward. Earlier leases and other clients are unaffected.

    No state is held in memory between batches. A batch scans the daily request partitions from its earliest
    day onward and shuffles only its own clients' requests, so expired leases add no processing cost.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lifetime: timedelta = TOKEN_LIFETIME
    ) -> None:
        super().__init__(folder)
        self.lifetime = lifetime
        self.seen = ProcessedRowStore(
            spark, f"{folder}/requests", _VALID_REQUESTS_SCHEMA, "received_at"
        )
        self.leases = VersionedTable(
            spark, f"{folder}/leases", LEASES_SCHEMA, key=("ip", "issued_at")
        )

    def handle(self, batch: DataFrame, label: str) -> None:
        valid_requests = tokens.valid_requests(tokens.validate_requests(batch))
        with self.seen.first_sightings(
            self.seen.narrow(valid_requests)
        ) as new_requests:
            if not self.leases.latest():
                self.leases.merge(derive_leases(new_requests, self.lifetime), label)
            elif not new_requests.isEmpty():
                self.leases.merge(
                    self._corrections(new_requests), label, delete_if="token IS NULL"
                )

    def _corrections(self, new_requests: DataFrame) -> DataFrame:
        """Recompute leases from each client's earliest new request onward. Obsolete leases get a null token."""
        earliest, min_day = new_requests.agg(
            F.min(unix_micros("received_at")), F.min("day")
        ).first()
        clients = materialize(
            new_requests.groupBy("ip").agg(F.min("received_at").alias("since"))
        )
        is_recent = (
            f"issued_at > timestamp_micros({earliest - to_microseconds(self.lifetime)})"
        )
        affected_leases = materialize(
            clients.join(
                self.leases.read_matching(clients).filter(is_recent), "ip", "left"
            )
        )

        # A lease that was already active remains valid, so resume the scan at its expiry.
        resume_at = expr(
            "max(greatest(since, IF(issued_at < since, expires_at, NULL))) AS resume_at"
        )
        resume_points = broadcast_if_small(
            affected_leases.groupBy(col("ip").alias("client")).agg(resume_at)
        )
        requests = new_requests.unionByName(
            self.seen.table.read_partitions_from(min_day)
        ).join(
            resume_points, expr("ip = client AND received_at >= resume_at"), "left_semi"
        )
        replaced_keys = affected_leases.filter("issued_at >= since").select(
            "ip", "issued_at"
        )
        return derive_leases(requests, self.lifetime).join(
            replaced_keys, ["ip", "issued_at"], "full"
        )


class LeaseGatedJob(StreamJob):
    """Base class for jobs that buffer submissions until the lease table is complete up to their arrival time.

    Authenticating a submission before its token request has been ingested would reject a valid token.
    The lease watermark is the latest issue time minus ``shipping_delay``, the maximum time a token
    request may take to reach its log. If the delay is ``None``, the lease table is treated as complete.
    The job also monitors the lease table, so buffered submissions are released even without new submissions.
    """

    # Whether ``judge`` reads its submissions only once.
    judges_in_one_pass = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        auth: AuthSettings,
        leases: VersionedTable,
        shipping_delay: timedelta | None,
    ) -> None:
        super().__init__(folder)
        self.auth = auth
        self.leases = leases
        self.shipping_delay = shipping_delay
        self.parked = VersionedTable(
            spark, f"{folder}/parked", LEAD_SUBMISSIONS_SCHEMA, key=("seq",)
        )

    @abstractmethod
    def judge(self, submissions: DataFrame, leases: LeaseLookup) -> None:
        """Process submissions whose leases are available. Some may be replayed after a restart."""

    def start(self, submissions: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.shipping_delay is None and not self.leases.latest():
            raise ValueError(f"there is no lease table at {self.leases.path}")
        if self.parked.latest():
            # The lease watermark may have advanced even if there is no new submission to trigger a batch.
            self.handle(self.parked.read().limit(0), label="")
        # New lease files trigger a batch but contribute no rows. Filtering on file metadata avoids opening them;
        # in a streaming query, a constant filter would be evaluated row by row.
        lease_writes = self.leases.spark.readStream.schema(submissions.schema).parquet(
            f"{self.leases.path}/[0-9]*"
        )
        return super().start(
            submissions.union(lease_writes.filter("_metadata.file_size < 0")),
            every=every,
        )

    def handle(self, batch: DataFrame, label: str) -> None:
        if (
            self.judges_in_one_pass
            and self.shipping_delay is None
            and not self.parked.latest()
        ):
            # No rows are buffered or need buffering, so the batch is read once and needs no caching.
            self.judge(
                batch, lambda claims: self._leases_of(claims, _earliest_arrival(claims))
            )
            return
        # Cache the batch because it is read several times with different projections.
        batch.persist()
        try:
            self._admit(batch, self.parked.read())
        finally:
            batch.unpersist()

    def _admit(self, batch: DataFrame, buffered: DataFrame) -> None:
        submissions = batch.unionByName(buffered)
        earliest = _earliest_arrival(submissions)
        if earliest is None:
            return
        is_ready = self._readiness(earliest)
        self.judge(
            submissions.filter(is_ready), partial(self._leases_of, earliest=earliest)
        )
        buffer_changes = (
            batch.filter(f"NOT ({is_ready})")
            .distinct()
            .unionByName(buffered.filter(is_ready))
        )
        if not buffer_changes.isEmpty():
            self.parked.merge(buffer_changes, delete_if=is_ready)

    def _leases_of(self, claims: DataFrame, earliest: int | None) -> DataFrame:
        clients = materialize(claims.select("ip").distinct())
        return self.leases.read_matching(clients).filter(
            col("expires_at") > timestamp_micros(lit(earliest))
        )

    def _readiness(self, earliest: int) -> str:
        if self.shipping_delay is None:
            return "true"
        # Leases deleted by a later correction still show how far the request log has been ingested.
        recent_leases = self.leases.read_unresolved().filter(
            f"issued_at > timestamp_micros({earliest})"
        )
        latest_issued_at = recent_leases.agg(F.max(unix_micros("issued_at"))).first()[0]
        if latest_issued_at is None:
            return "false"
        return f"received_at < timestamp_micros({latest_issued_at - to_microseconds(self.shipping_delay)})"


def _earliest_arrival(df: DataFrame) -> int | None:
    return df.agg(F.min(unix_micros("received_at"))).first()[0]
