"""Access to recorded service data, and the settings used for the January 2024 sample recording."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import delivery, envelopes, leads, retries, tokens
from leadflow.operators.authentication import authenticate, extract_claims
from leadflow.operators.leases import derive_leases
from leadflow.plans.ledger_upkeep import open_ledger
from leadflow.plans.rehearsal import RecordedRetryDeliveries
from leadflow.plans.retry_runs import RetryJob
from leadflow.plans.submissions import DirectRetryEndpoint, SubmissionJob
from leadflow.plans.token_issuance import issue_tokens, lease_table
from leadflow.session import new_work_folder
from leadflow.settings import AuthSettings, DeliverySettings, RetryPolicy
from leadflow.sources import schemas
from leadflow.sources.endpoints import RecordedEndpoint
from leadflow.sources.logs import Log
from leadflow.sources.queues import FileQueue
from leadflow.sources.tables import VersionedTable

# The end of the recording, and the start of its last week.
NOW = datetime(2024, 2, 1, tzinfo=UTC)
LAST_WEEK = datetime(2024, 1, 25, tzinfo=UTC)

# Dummy credentials for the sample recording, not real secrets. Production jobs take theirs as arguments.
SAMPLE_AUTH = AuthSettings(key=b"0123456789abcdef0123456789abcdef")
SAMPLE_NEXT_KEY = b"fedcba9876543210fedcba9876543210"
SAMPLE_DELIVERY = DeliverySettings(user="intake", password="test-only")


@dataclass(frozen=True)
class Recording:
    """Provides the service's six tables, stored as ``<data_dir>/<name>.parquet``, and common derived datasets."""

    spark: SparkSession
    data_dir: str

    @property
    def auth_requests(self) -> Log:
        """The token endpoint's request log."""
        return Log(
            self.spark, self._path("auth_requests"), schemas.AUTH_REQUESTS_SCHEMA
        )

    @property
    def lead_submissions(self) -> Log:
        """The lead endpoint's request log."""
        return Log(
            self.spark, self._path("lead_submissions"), schemas.LEAD_SUBMISSIONS_SCHEMA
        )

    @property
    def delivery_results(self) -> Log:
        """The downstream API's response to each submission."""
        return Log(
            self.spark, self._path("delivery_results"), schemas.DELIVERY_RESULTS_SCHEMA
        )

    @property
    def retry_responses(self) -> DataFrame:
        """The lead endpoint's response to each retry."""
        return self.spark.read.schema(schemas.RETRY_RESPONSES_SCHEMA).parquet(
            self._path("retry_responses")
        )

    @property
    def dead_letters(self) -> FileQueue:
        """The dead-letter queue."""
        return FileQueue(self.spark, self._path("dead_letters"))

    @property
    def retry_ledger(self) -> DataFrame:
        """The retry ledger as of the last run."""
        return self.spark.read.schema(schemas.LEDGER_SCHEMA).parquet(
            self._path("retry_ledger")
        )

    def checked_requests(self) -> DataFrame:
        """Return one row per token request with its validation status."""
        return tokens.validate_requests(self.auth_requests.read())

    def valid_requests(self) -> DataFrame:
        """Return the token requests that pass validation."""
        return tokens.valid_requests(self.checked_requests())

    def leases(self) -> DataFrame:
        """Derive leases from the valid token requests."""
        return derive_leases(self.valid_requests())

    def bodies(self) -> DataFrame:
        """Return one row per submission with its request body."""
        return leads.bodies(self.lead_submissions.read())

    def verdicts(self, *passthrough_columns: str) -> DataFrame:
        """Return one row per submission with its authentication verdict and ``passthrough_columns``."""
        return authenticate(
            self.lead_submissions.read(),
            self.leases(),
            SAMPLE_AUTH,
            passthrough_columns,
        )

    def routed(self) -> DataFrame:
        """Return one row per submission with its verdict, outcome and route."""
        claims = extract_claims(self.lead_submissions.read(), SAMPLE_AUTH)
        return delivery.route_by_recorded_results(
            claims, self.leases(), self.delivery_results.read()
        )

    def routed_leads(self) -> DataFrame:
        """Return the rows of ``routed`` with their lead keys, which requires parsing the request bodies."""
        claims = extract_claims(
            leads.with_lead_key(self.lead_submissions.read()),
            SAMPLE_AUTH,
            leads.LEAD_KEY,
        )
        return delivery.route_by_recorded_results(
            claims, self.leases(), self.delivery_results.read()
        )

    def delivery_outcomes(self) -> DataFrame:
        """Return one classified result per downstream call."""
        return delivery.with_outcome(
            delivery.get_recorded_responses(self.delivery_results.read())
        )

    def envelopes(self) -> DataFrame:
        """Return the valid queue records."""
        return envelopes.valid_envelopes(self.dead_letters.read())

    def payloads(self) -> DataFrame:
        """Return the latest payload for each queued request."""
        return envelopes.latest_payloads(self.envelopes())

    def stock(self) -> DataFrame:
        """Build the ledger and queue snapshot for the next retry run."""
        return retries.build_retry_snapshot(
            self.dead_letters.read(), self.retry_ledger, NOW, RetryPolicy()
        )

    def retry_answers(self) -> DataFrame:
        """Return the latest raw response per request and attempt."""
        return retries.get_latest_responses(self.retry_responses)

    def retry_outcomes(self) -> DataFrame:
        """Return one classified response per request and attempt."""
        return retries.with_outcome(self.retry_answers())

    def output(self, name: str) -> str:
        """Return an output path under this instance's own work directory."""
        return f"{self._work_folder}/{name}"

    def stored_leases(self) -> VersionedTable:
        """Create a lease table populated from the token requests."""
        leases = lease_table(self.spark, self.output("leases"))
        issue_tokens(self.auth_requests.read(), leases)
        return leases

    def stored_ledger(self) -> VersionedTable:
        """Return a writable copy of the ledger."""
        return open_ledger(self.spark, self.output("ledger"), self.retry_ledger)

    def empty_queue(self) -> FileQueue:
        """Return a new queue for jobs to publish to."""
        return FileQueue(self.spark, self.output("queue"))

    def submission_job(
        self, settings: DeliverySettings = SAMPLE_DELIVERY
    ) -> SubmissionJob:
        """Build a submission job that replays recorded downstream results and starts with an empty queue."""
        endpoint = RecordedEndpoint(
            delivery.get_recorded_responses(self.delivery_results.read())
        )
        folder = self.output("submissions")
        return SubmissionJob(
            self.spark, folder, endpoint, self.empty_queue(), SAMPLE_AUTH, settings
        )

    def retry_job(self, responses: DataFrame | None = None) -> RetryJob:
        """Build a retry job that replays recorded responses, using the queue and a copy of the ledger."""
        endpoint = RecordedEndpoint(
            self.retry_answers() if responses is None else responses
        )
        return RetryJob(
            self.spark,
            self.output("retries"),
            self.dead_letters,
            self.stored_ledger(),
            endpoint,
        )

    def recovery_job(self, queue: FileQueue) -> RetryJob:
        """Build a direct-delivery retry job over ``queue`` and a new ledger, replaying logged retry results."""
        downstream = RecordedRetryDeliveries(
            self.lead_submissions.read(), self.delivery_results.read()
        )
        ledger = open_ledger(self.spark, self.output("ledger"))
        return RetryJob(
            self.spark,
            self.output("retries"),
            queue,
            ledger,
            DirectRetryEndpoint(downstream, SAMPLE_DELIVERY),
        )

    @cached_property
    def _work_folder(self) -> str:
        return new_work_folder(self.spark)

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"
