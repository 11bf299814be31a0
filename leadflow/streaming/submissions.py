"""Streaming jobs that process lead submissions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, window

from leadflow.functions.clock import (
    DAY,
    MINUTE,
    to_microseconds,
    add_duration,
    time_bucket_index,
)
from leadflow.operators import leads
from leadflow.operators.authentication import (
    IS_ACCEPTED,
    LeaseLookup,
    authenticate,
    filter_first_time_submissions,
)
from leadflow.operators.lookups import build_key_filter
from leadflow.operators.ordering import with_previous_row
from leadflow.plans.submissions import SubmissionJob
from leadflow.settings import RETRY_FLAG, AuthSettings
from leadflow.sources.tables import VersionedTable
from leadflow.streaming.batches import ProcessedRowStore, StreamJob, union_with_stored
from leadflow.streaming.leases import LeaseGatedJob

ALERTS_SCHEMA = "remote_addr string, window_start timestamp, window_end timestamp, rejections bigint, claimed_ips bigint"
_REJECTIONS_SCHEMA = "seq bigint, received_at timestamp, remote_addr string, ip string"

_KEYED_LEADS_SCHEMA = (
    "seq bigint, lead_source string, lead_sequence string, received_at timestamp"
)
DUPLICATES_SCHEMA = f"{_KEYED_LEADS_SCHEMA}, previous_seq bigint"


class SubmissionStream(LeaseGatedJob):
    """Runs a ``SubmissionJob`` on submissions as they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: SubmissionJob,
        leases: VersionedTable,
        shipping_delay: timedelta | None,
    ) -> None:
        super().__init__(spark, folder, job.auth, leases, shipping_delay)
        self.job = job

    def judge(self, submissions: DataFrame, leases: LeaseLookup) -> None:
        self.job.process(submissions, leases)


class RejectionAlerts(LeaseGatedJob):
    """Maintains the ``alerts`` table of sliding windows in which an address reached the rejection threshold."""

    judges_in_one_pass = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        auth: AuthSettings,
        leases: VersionedTable,
        shipping_delay: timedelta | None,
        threshold: int = 5,
        width: timedelta = 10 * MINUTE,
        slide: timedelta = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, auth, leases, shipping_delay)
        self.threshold = threshold
        self.width = width
        self.slide = slide
        self.seen = ProcessedRowStore(
            spark, f"{folder}/rejections", _REJECTIONS_SCHEMA, "received_at"
        )
        self.alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            ALERTS_SCHEMA,
            key=("remote_addr", "window_start"),
        )

    def prepare(self, submissions: DataFrame) -> DataFrame:
        return submissions.filter("remote_addr IS NOT NULL").withColumn(
            "body", lit(None).cast("string")
        )

    def judge(self, submissions: DataFrame, leases: LeaseLookup) -> None:
        """Re-aggregate each window that has new rejections. Counts only increase, so alerts are never retracted."""
        rejected = authenticate(submissions, leases, self.auth, ["remote_addr"]).filter(
            f"NOT {IS_ACCEPTED}"
        )
        with self.seen.first_sightings(self.seen.narrow(rejected)) as new_rows:
            windowed = self._in_windows(new_rows)
            nearby = self._in_windows(self.seen.near(new_rows, self.width))
            stored_rows = build_key_filter(windowed, ["remote_addr", "window"])(nearby)
            self.alerts.merge(self._bursts(union_with_stored(windowed, stored_rows)))

    def _in_windows(self, rejections: DataFrame) -> DataFrame:
        width, slide = (
            f"{to_microseconds(duration)} microseconds"
            for duration in (self.width, self.slide)
        )
        return rejections.withColumn("window", window("received_at", width, slide))

    def _bursts(self, rejections: DataFrame) -> DataFrame:
        window_counts = rejections.groupBy("remote_addr", "window").agg(
            count("*").alias("rejections"),
            count_distinct("ip").alias("claimed_ips"),
            bool_or("is_fresh").alias("has_changed"),
        )
        alerts = window_counts.filter(
            f"has_changed AND rejections >= {self.threshold:d}"
        )
        return alerts.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )


class RepeatedLeads(StreamJob):
    """Maintains the ``repeats`` table of submissions received at most ``within`` after one with the same lead key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = DAY,
        retry_flag: str = RETRY_FLAG,
    ) -> None:
        super().__init__(folder)
        self.within = within
        self.retry_flag = retry_flag
        self.seen = ProcessedRowStore(
            spark, f"{folder}/leads", _KEYED_LEADS_SCHEMA, "received_at"
        )
        self.repeats = VersionedTable(
            spark, f"{folder}/repeats", DUPLICATES_SCHEMA, key=("seq",)
        )

    def prepare(self, submissions: DataFrame) -> DataFrame:
        keyed_leads = leads.with_lead_key(
            filter_first_time_submissions(submissions, self.retry_flag)
        )
        return self.seen.narrow(keyed_leads.filter(leads.HAS_LEAD_KEY))

    def handle(self, batch: DataFrame, label: str) -> None:
        """Link new submissions to adjacent ones. Late data can add or relink a duplicate, but never remove one."""
        with self.seen.first_sightings(batch) as new_rows:
            stored_rows = build_key_filter(new_rows, leads.LEAD_KEY)(
                self.seen.near(new_rows, self.within)
            )
            pairs = with_previous_row(
                union_with_stored(new_rows, stored_rows),
                keys=leads.LEAD_KEY,
                order=["received_at", "seq"],
                block=time_bucket_index("received_at", MINUTE),
                carry=["is_fresh"],
            )
            is_within_window = col("received_at") <= add_duration(
                "previous.received_at", self.within
            )
            duplicates = pairs.filter(is_within_window).filter(
                "is_fresh OR previous.is_fresh"
            )
            self.repeats.merge(
                duplicates.withColumn("previous_seq", col("previous.seq")), label
            )
