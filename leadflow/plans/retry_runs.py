"""The retry job: register queued requests, resubmit those that are due and record the outcomes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadflow.functions.clock import DAY
from leadflow.operators import retries
from leadflow.operators.ledger import is_eligible, build_initial_rows, next_attempt
from leadflow.plans.ledger_upkeep import step_label
from leadflow.plans.sending import iter_chunks
from leadflow.session import materialize
from leadflow.settings import RetryPolicy
from leadflow.sources.endpoints import RESPONSE_SCHEMA, REQUEST_SCHEMA, Endpoint
from leadflow.sources.queues import Queue
from leadflow.sources.tables import VersionedTable

ATTEMPTS_SCHEMA = (
    f"run_at timestamp, request_id string, attempt int, create_ts timestamp, {REQUEST_SCHEMA}, onward_body string, "
    f"{RESPONSE_SCHEMA}, outcome_code int, api_status string, last_retry_status string, last_response string"
)

ORPHANS_SCHEMA = "request_id string, retry_count int, last_retry_status string, create_ts timestamp, updated_ts timestamp"

SUMMARIES_SCHEMA = (
    "run_at timestamp, records bigint, valid_records bigint, seen bigint, inserted bigint, "
    "eligible bigint, attempted bigint, orphaned bigint"
)


class RetrySender:
    """Posts retries and logs each run's calls, raw responses and outcomes in ``attempts``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        endpoint: Endpoint,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.endpoint = endpoint
        self.form = retries.build_retry_request_config(policy)
        self.attempts = VersionedTable(spark, path, ATTEMPTS_SCHEMA)

    def send(self, calls: DataFrame, run_at: datetime) -> str:
        """Post the calls not yet logged for this run, oldest first, and return the run's label."""
        label = step_label("run", run_at)
        if logged_versions := self.attempts.versions(f"{label}-*"):
            calls = materialize(
                calls.join(
                    self.attempts.read_version(*logged_versions),
                    "request_id",
                    "left_anti",
                )
            )
            if calls.isEmpty():
                return label
        for chunk_index, chunk_df in enumerate(
            iter_chunks(calls, self.endpoint, self.form), len(logged_versions)
        ):
            attempts_df = retries.with_outcome(
                self.endpoint.post(chunk_df, col("request_body"), self.form)
            )
            if "onward_body" not in attempts_df.columns:
                attempts_df = attempts_df.withColumn(
                    "onward_body", lit(None).cast("string")
                )
            self.attempts.merge(
                attempts_df.withColumn("run_at", lit(run_at)), f"{label}-{chunk_index}"
            )
        return label

    def read_run(self, label: str) -> DataFrame:
        """Read the logged attempts from all chunks of a run."""
        return self.attempts.read_version(*self.attempts.versions(f"{label}-*"))

    def last_run(self) -> str | None:
        """Return the label of the run that most recently logged attempts, if any."""
        return (
            latest_version := self.attempts.latest()
        ) and latest_version.label.rpartition("-")[0]


class RetryJob:
    """Retries each eligible queued request once per run.

    A run is identified by its timestamp. It reads the queue once and writes only changed rows to the
    ledger. It maintains three audit tables in ``folder``:

    - ``attempts``: every call with its raw response and outcome. Responses are committed chunk by chunk
      before the ledger is updated, so an interrupted run resumes without resending logged calls.
    - ``orphans``: the eligible requests that the latest run could not find on the queue.
    - ``summaries``: the counts for each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        queue: Queue,
        ledger: VersionedTable,
        endpoint: Endpoint,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.queue = queue
        self.ledger = ledger
        self.policy = policy
        self.sender = RetrySender(spark, f"{folder}/attempts", endpoint, policy)
        self.attempts = self.sender.attempts
        self.orphans = VersionedTable(spark, f"{folder}/orphans", ORPHANS_SCHEMA)
        self.summaries = VersionedTable(
            spark, f"{folder}/summaries", SUMMARIES_SCHEMA, key=("run_at",)
        )

    def run(self, run_at: datetime) -> None:
        """Execute or resume the run identified by ``run_at``."""
        self._close_stopped_run(unless_at=run_at)
        if self._is_done(run_at):
            return
        snapshot_df = self._register(run_at)
        self.orphans.replace(retries.orphans(snapshot_df))
        # An earlier execution of this run may have inserted the rows, so identify them by create_ts.
        summary_df = retries.summarize(
            snapshot_df.withColumn("inserted", col("create_ts") == run_at)
        )
        self.summaries.merge(summary_df.withColumn("run_at", lit(run_at)))
        self._record(
            self.sender.send(
                retries.build_retry_calls(retries.get_due_requests(snapshot_df)), run_at
            )
        )

    def drain(
        self,
        first_run_at: datetime,
        interval: timedelta = DAY,
        budget: int | None = None,
        after_run: Callable[[], None] = lambda: None,
    ) -> None:
        """Execute runs timestamped ``interval`` apart until no currently queued request is due.

        ``budget`` limits the requests per run, oldest first; a request keeps its slot while it is
        eligible. The queue and the full ledger are read only once, and each later run is derived
        from the rows written by the previous run. An interrupted drain resumes after its last
        committed run when called with the same arguments. Attempts are logged, but only ``run``
        updates the ``orphans`` and ``summaries`` tables.
        """
        if interval <= timedelta(0) or (budget is not None and budget < 1):
            raise ValueError("the interval and the budget must be positive")
        run_times = (first_run_at + run_index * interval for run_index in count())
        pending_run_times = (
            run_at for run_at in run_times if not self._is_done(run_at)
        )
        run_at = next(pending_run_times)
        self._close_stopped_run(unless_at=run_at)

        backlog = _RetryBacklog(
            retries.build_retry_calls(retries.get_due_requests(self._register(run_at))),
            budget,
        )
        for calls in backlog:
            attempts_df = self._record(self.sender.send(calls, run_at))
            after_run()
            backlog.keep(
                attempts_df.filter(is_eligible(self.policy.max_attempts)).withColumn(
                    "attempt", next_attempt()
                )
            )
            run_at = next(pending_run_times)

    def _is_done(self, run_at: datetime) -> bool:
        return self.ledger.latest(step_label("run", run_at)) is not None

    def _register(self, run_at: datetime) -> DataFrame:
        """Insert newly queued requests into the ledger and return a snapshot of queued and orphaned requests."""
        full_snapshot_df = retries.build_retry_snapshot(
            self.queue.read(), self.ledger.read(), run_at, self.policy
        )
        snapshot_df = materialize(
            full_snapshot_df.filter("orphaned OR copies > 0").drop("last_response")
        )
        self.ledger.merge(build_initial_rows(snapshot_df.filter("inserted"), run_at))
        return snapshot_df

    def _record(self, label: str) -> DataFrame:
        """Idempotently upsert a run's attempts into the ledger and return them with the ledger's columns."""
        attempts_df = self.sender.read_run(label).selectExpr(
            "*", "attempt retry_count", "run_at updated_ts"
        )
        self.ledger.merge(attempts_df, label)
        return attempts_df

    def _close_stopped_run(self, unless_at: datetime) -> None:
        """Commit an interrupted run's logged attempts to the ledger, unless it is the run being resumed."""
        label = self.sender.last_run()
        if (
            label
            and label != step_label("run", unless_at)
            and not self.ledger.latest(label)
        ):
            self._record(label)


class _RetryBacklog:
    """Yields each run's calls: those carried over from the previous run plus the oldest pending calls.

    The backlog is ranked only once, since calls already scheduled always precede the pending ones.
    """

    def __init__(self, calls: DataFrame, budget: int | None) -> None:
        self.budget = budget
        self.kept = calls.limit(0) if budget else calls
        self.waiting = (
            materialize(retries.with_send_position(calls)) if budget else calls.limit(0)
        )

    def keep(self, calls: DataFrame) -> None:
        """Set the calls to carry over to the next run."""
        self.kept = calls.select(self.kept.columns)

    def __iter__(self) -> Iterator[DataFrame]:
        end_position = 0
        backlog_size = self.waiting.count() if self.budget else 0
        while end_position < backlog_size:
            start_position = end_position + 1
            end_position = end_position + self.budget - self.kept.count()
            new_calls_df = self.waiting.filter(
                f"send_position BETWEEN {start_position} AND {end_position}"
            )
            yield self.kept.union(new_calls_df.drop("send_position"))
        while not self.kept.isEmpty():
            yield self.kept
