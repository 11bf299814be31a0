"""Streaming jobs that process downstream delivery results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, when

from leadflow.functions.clock import HOUR, SECOND, add_duration, time_bucket_start
from leadflow.operators import delivery
from leadflow.settings import DELIVERY_TIMEOUT_SECONDS, SUCCESS_CODES
from leadflow.sources.tables import VersionedTable
from leadflow.streaming.batches import ProcessedRowStore, StreamJob, union_with_stored

_CALLS_SCHEMA = "seq bigint, finished_at timestamp, delivered boolean, error_kind string, elapsed_ms int"
_SUM_COLUMNS = ("calls", "delivered", "timeouts", "timed_calls", "total_elapsed_ms")
HOURLY_METRICS_SCHEMA = f"hour_start timestamp, {', '.join(f'{name} bigint' for name in _SUM_COLUMNS)}, max_elapsed_ms int"

_EVENTS_SCHEMA = "seq bigint, is_result boolean, logged_at timestamp"
PROBLEMS_SCHEMA = (
    "seq bigint, problem string, received_at timestamp, finished_at timestamp"
)


class DeliveryHealth(StreamJob):
    """Maintains the ``hours`` table of downstream API call metrics, aggregated by UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        success_codes: Iterable[int] = SUCCESS_CODES,
    ) -> None:
        super().__init__(folder)
        self.success_codes = tuple(success_codes)
        self.seen = ProcessedRowStore(
            spark, f"{folder}/calls", _CALLS_SCHEMA, "finished_at"
        )
        self.hours = VersionedTable(
            spark, f"{folder}/hours", HOURLY_METRICS_SCHEMA, key=("hour_start",)
        )

    def prepare(self, results: DataFrame) -> DataFrame:
        responses = results.withColumnRenamed("body", "response_body")
        return self.seen.narrow(delivery.with_outcome(responses, self.success_codes))

    def handle(self, batch: DataFrame, label: str) -> None:
        """Add the micro-batch's unprocessed calls to the hourly aggregates."""
        with self.seen.first_sightings(batch) as new_calls:
            call_metrics = new_calls.withColumn(
                "hour_start", time_bucket_start("finished_at", HOUR)
            ).selectExpr(
                "hour_start",
                "1L AS calls",
                "bigint(delivered) AS delivered",
                "bigint(error_kind <=> 'timeout') AS timeouts",
                "bigint(elapsed_ms IS NOT NULL) AS timed_calls",
                "bigint(elapsed_ms) AS total_elapsed_ms",
                "elapsed_ms AS max_elapsed_ms",
            )
            hourly_metrics = (
                union_with_stored(
                    call_metrics,
                    self.hours.read_matching(
                        call_metrics.select("hour_start").distinct()
                    ),
                )
                .groupBy("hour_start")
                .agg(
                    *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                    F.max("max_elapsed_ms").alias("max_elapsed_ms"),
                    bool_or("is_fresh").alias("has_changed"),
                )
            )
            self.hours.merge(hourly_metrics.filter("has_changed"), label)

    def report(self) -> DataFrame:
        """Return the hourly metrics with failure rate and mean latency."""
        return self.hours.read().selectExpr(
            "hour_start",
            "calls",
            "delivered",
            "timeouts",
            "(calls - delivered) / calls AS failure_rate",
            "try_divide(total_elapsed_ms, timed_calls) AS mean_elapsed_ms",
            "max_elapsed_ms",
        )


class UnmatchedDeliveries(StreamJob):
    """Maintains the ``problems`` table of unmatched submissions, unmatched results and overdue deliveries.

    The job consumes both log streams, and the table also serves as their join state. An unmatched row
    is stored as ``no_result`` or ``no_submission`` until its match arrives, with no limit on lateness.
    It is then deleted unless the result was ``overdue``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = DELIVERY_TIMEOUT_SECONDS * SECOND,
    ) -> None:
        super().__init__(folder)
        self.timeout = timeout
        self.seen = ProcessedRowStore(
            spark,
            f"{folder}/sides",
            _EVENTS_SCHEMA,
            "logged_at",
            key=("seq", "is_result"),
        )
        self.problems = VersionedTable(
            spark, f"{folder}/problems", PROBLEMS_SCHEMA, key=("seq",)
        )

    def prepare(self, submissions: DataFrame, results: DataFrame) -> DataFrame:
        submission_events = submissions.selectExpr(
            "seq", "false AS is_result", "received_at AS logged_at"
        )
        return self.seen.narrow(
            submission_events.union(results.selectExpr("seq", "true", "finished_at"))
        )

    def handle(self, batch: DataFrame, label: str) -> None:
        """Match the micro-batch's new events against each other and against stored unmatched rows."""
        with self.seen.first_sightings(batch) as new_events:
            new_timestamps = new_events.groupBy("seq").agg(
                expr("max(IF(is_result, NULL, logged_at)) AS new_received_at"),
                expr("max(IF(is_result, logged_at, NULL)) AS new_finished_at"),
            )
            joined = new_timestamps.join(
                self.problems.read_matching(new_events), "seq", "left"
            ).selectExpr(
                "seq",
                "problem IS NOT NULL AS was_waiting",
                "coalesce(received_at, new_received_at) AS received_at",
                "coalesce(finished_at, new_finished_at) AS finished_at",
            )
            problem_type = (
                when(isnull("finished_at"), "no_result")
                .when(isnull("received_at"), "no_submission")
                .when(
                    col("finished_at") > add_duration("received_at", self.timeout),
                    "overdue",
                )
            )
            changes = joined.withColumn("problem", problem_type).filter(
                "problem IS NOT NULL OR was_waiting"
            )
            self.problems.merge(changes, label, delete_if="problem IS NULL")
