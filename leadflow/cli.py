"""Command-line interface: ``python -m leadflow <job> ...``, or the same arguments with ``spark-submit``.

Keys, passwords and queue options are read from files to keep them out of process listings.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadflow import settings
from leadflow.models import classifier, lead_refusal, retry_success
from leadflow.operators import delivery, envelopes, leads, retries, tokens
from leadflow.operators.authentication import extract_claims
from leadflow.operators.leases import derive_leases
from leadflow.plans import (
    dead_letters,
    ledger_history,
    ledger_upkeep,
    request_logs,
    token_issuance,
)
from leadflow.plans.intake import run_intake, run_until_recovered
from leadflow.plans.ledger_upkeep import open_ledger
from leadflow.plans.rehearsal import RecordedRetryDeliveries
from leadflow.plans.retry_runs import RetryJob
from leadflow.plans.submissions import DirectRetryEndpoint, SubmissionJob
from leadflow.plans.token_issuance import lease_table
from leadflow.queries.catalog import all_queries
from leadflow.session import build_session
from leadflow.sources import schemas
from leadflow.sources.endpoints import Endpoint, HttpEndpoint, RecordedEndpoint
from leadflow.sources.logs import Log
from leadflow.sources.queues import Queue, open_queue
from leadflow.sources.tables import VersionedTable
from leadflow.streaming.batches import StreamJob
from leadflow.streaming.dead_letters import LedgerIngest, PayloadStore, QueueInflow
from leadflow.streaming.deliveries import DeliveryHealth, UnmatchedDeliveries
from leadflow.streaming.leases import LeaseStream
from leadflow.streaming.submissions import (
    RejectionAlerts,
    RepeatedLeads,
    SubmissionStream,
)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def hours(text: str) -> timedelta:
    """Parse a duration in hours, which may be fractional."""
    return timedelta(hours=float(text))


def status_codes(text: str) -> tuple[int, ...]:
    """Parse comma-separated status codes and inclusive ranges, such as ``100,200-299``."""
    ranges = (part.split("-") for part in text.split(","))
    return tuple(
        code for bounds in ranges for code in range(int(bounds[0]), int(bounds[-1]) + 1)
    )


def secret(path: str) -> bytes:
    """Read a secret from a file, stripping one trailing newline."""
    try:
        return Path(path).read_bytes().removesuffix(b"\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# An option without a default is required by every job that takes it.
_OPTION_SPECS: dict[str, dict] = {
    "auth-log": {"help": "log of the token endpoint"},
    "submission-log": {"help": "log of the lead endpoint"},
    "result-log": {"help": "log of the downstream API's results"},
    "response-log": {"help": "log of the answers to retries"},
    "log-format": {
        "default": "parquet",
        "choices": ("parquet", "json"),
        "help": "format of the logs",
    },
    "queue": {"help": "folder or Kafka topic of the dead-letter queue"},
    "queue-format": {
        "default": "parquet",
        "help": "kafka, or the format of the queue's files",
    },
    "queue-options-file": {
        "default": b"{}",
        "type": secret,
        "help": "JSON object of Spark options for the queue",
    },
    "endpoint": {
        "help": "http(s) URL to post to, or a log of recorded answers that stands in for it"
    },
    "tasks": {"default": None, "type": int, "help": "tasks that post at the same time"},
    "threads": {
        "default": HttpEndpoint.threads,
        "type": int,
        "help": "calls in flight per task",
    },
    "chunk-size": {
        "default": HttpEndpoint.chunk_size,
        "type": int,
        "help": "calls made before answers are stored",
    },
    "view": {"help": "name under which SQL finds the table"},
    "folder": {"help": "folder for the job's own tables"},
    "output": {"help": "folder of the table to write"},
    "leases": {"help": "folder of the lease table"},
    "ledger": {"help": "folder of the ledger; created if absent"},
    "table": {"help": "folder of a versioned table"},
    "copy-to": {"default": None, "help": "new folder for a plain copy of the table"},
    "source": {"help": "table to import"},
    "source-format": {"default": "parquet", "help": "its Spark format"},
    "history": {
        "default": None,
        "help": "folder of a ledger history to keep up to date",
    },
    "lifetime-hours": {
        "default": settings.TOKEN_LIFETIME,
        "type": hours,
        "help": "lifetime of a token",
    },
    "key-file": {"type": secret, "help": "the 32-byte key of the id header"},
    "new-key-file": {"type": secret, "help": "the key to change to"},
    "retry-flag": {
        "default": settings.RETRY_FLAG,
        "help": "query parameter that marks a retry",
    },
    "user": {"help": "login for the downstream API"},
    "password-file": {"type": secret, "help": "password for the downstream API"},
    "timeout": {
        "default": settings.DELIVERY_TIMEOUT_SECONDS,
        "type": int,
        "help": "seconds per delivery",
    },
    "success-codes": {
        "default": settings.SUCCESS_CODES,
        "type": status_codes,
        "help": "such as 100,200-299",
    },
    "at": {
        "type": instant,
        "help": "time of the run; give the same again to resume it",
    },
    "cutoff": {
        "type": instant,
        "help": "learn from before this time and test on the rest",
    },
    "max-attempts": {
        "default": settings.MAX_ATTEMPTS,
        "type": int,
        "help": "attempts per request",
    },
    "interval-hours": {
        "default": hours("24"),
        "type": hours,
        "help": "time between the dates of two runs",
    },
    "budget": {"default": None, "type": int, "help": "most calls per run"},
    "every": {
        "default": None,
        "help": "keep running with a batch every so often, such as '5 minutes'",
    },
    "batch-gb": {
        "default": None,
        "type": float,
        "help": "most gigabytes of log per batch",
    },
    "shipping-delay-hours": {
        "type": lambda text: None if text == "complete" else hours(text),
        "help": "how late token requests can reach their log, or 'complete' if all have",
    },
}

_QUEUE_OPTIONS = "queue queue-format queue-options-file"
_AUTH_OPTIONS = "submission-log log-format key-file retry-flag"
_DOWNSTREAM_OPTIONS = "user password-file timeout success-codes"
_SUBMISSION_OPTIONS = f"{_AUTH_OPTIONS} folder {_QUEUE_OPTIONS} endpoint tasks threads chunk-size {_DOWNSTREAM_OPTIONS}"
_RETRY_OPTIONS = f"{_QUEUE_OPTIONS} ledger folder endpoint log-format tasks threads chunk-size at max-attempts retry-flag history"


class Arguments(argparse.Namespace):
    """Parsed CLI options, with factory methods for the sources and jobs they configure."""

    spark: SparkSession
    batch_gb: float | None = None

    def auth_requests(self) -> Log:
        return self._log(self.auth_log, schemas.AUTH_REQUESTS_SCHEMA)

    def submissions(self) -> Log:
        return self._log(self.submission_log, schemas.LEAD_SUBMISSIONS_SCHEMA)

    def results(self, path: str) -> Log:
        return self._log(path, schemas.DELIVERY_RESULTS_SCHEMA)

    def retry_responses(self, path: str) -> DataFrame:
        return self._log(path, schemas.RETRY_RESPONSES_SCHEMA).read()

    def retry_answers(self, path: str) -> DataFrame:
        return retries.get_latest_responses(self.retry_responses(path))

    def derived_leases(self) -> DataFrame:
        validated_df = tokens.validate_requests(self.auth_requests().read())
        return derive_leases(tokens.valid_requests(validated_df), self.lifetime_hours)

    def dead_letters(self, may_be_new: bool = False) -> Queue:
        return open_queue(
            self.spark,
            self.queue,
            self.queue_format,
            json.loads(self.queue_options_file),
            may_be_new,
        )

    def auth(self) -> settings.AuthSettings:
        return settings.AuthSettings(self.key_file, self.retry_flag)

    def downstream(self) -> settings.DeliverySettings:
        if self._is_live() and max(self.success_codes) < 200:
            raise ValueError(
                "no live call ends with a status below 200: give --success-codes, such as 200-299"
            )
        return settings.DeliverySettings(
            self.user, self.password_file.decode(), self.timeout, self.success_codes
        )

    def http_endpoint(self) -> Endpoint:
        return HttpEndpoint(self.endpoint, self.tasks, self.threads, self.chunk_size)

    def follow(self, job: StreamJob, *streams: DataFrame) -> None:
        job.start(*streams, every=self.every).awaitTermination()

    def submission_job(self) -> SubmissionJob:
        endpoint = self._live_endpoint() or RecordedEndpoint(
            delivery.get_recorded_responses(self.results(self.endpoint).read())
        )
        queue = self.dead_letters(may_be_new=True)
        return SubmissionJob(
            self.spark, self.folder, endpoint, queue, self.auth(), self.downstream()
        )

    def downstream_of_retries(self) -> Endpoint:
        return self._live_endpoint() or RecordedRetryDeliveries(
            self.submissions().read(),
            self.results(self.endpoint).read(),
            self.retry_policy(),
        )

    def retry_policy(self) -> settings.RetryPolicy:
        return settings.RetryPolicy(self.max_attempts, retry_flag=self.retry_flag)

    def retry_job(
        self, endpoint: Endpoint | None = None, queue: Queue | None = None
    ) -> RetryJob:
        endpoint = (
            endpoint
            or self._live_endpoint()
            or RecordedEndpoint(self.retry_answers(self.endpoint))
        )
        ledger = open_ledger(self.spark, self.ledger)
        return RetryJob(
            self.spark,
            self.folder,
            queue or self.dead_letters(),
            ledger,
            endpoint,
            self.retry_policy(),
        )

    def run_once(self, job: RetryJob) -> None:
        job.run(self.at)
        self.update_history()
        summaries = job.summaries.read()
        summaries.filter(summaries.run_at == self.at).show()

    def update_history(self) -> None:
        if self.history:
            history = ledger_history.history_table(self.spark, self.history)
            ledger_history.sync_history(history, open_ledger(self.spark, self.ledger))

    def _log(self, path: str, schema: str) -> Log:
        options = (
            {"maxBytesPerTrigger": str(int(self.batch_gb * 10**9))}
            if self.batch_gb
            else {}
        )
        return Log(self.spark, path, schema, self.log_format, options)

    def _is_live(self) -> bool:
        return self.endpoint.startswith(("http://", "https://"))

    def _live_endpoint(self) -> Endpoint | None:
        return self.http_endpoint() if self._is_live() else None


Command = Callable[[Arguments], None]
_COMMANDS: dict[Command, list[str]] = {}


def _register_command(options: str) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        _COMMANDS[command] = options.split()
        return command

    return decorator


@_register_command("auth-log log-format leases output lifetime-hours")
def issue_tokens(args: Arguments) -> None:
    """Generate a response for each token request and store the leases."""
    leases = lease_table(args.spark, args.leases)
    responses = token_issuance.response_table(args.spark, args.output)
    token_issuance.issue_tokens(
        args.auth_requests().read(), leases, responses, args.lifetime_hours
    )


@_register_command(f"auth-log lifetime-hours {_SUBMISSION_OPTIONS}")
def process_submissions(args: Arguments) -> None:
    """Authenticate, deliver and respond to submissions, sending failed deliveries to the dead-letter queue."""
    args.submission_job().process(args.submissions().read(), args.derived_leases())


@_register_command(
    f"auth-log lifetime-hours {_AUTH_OPTIONS} result-log success-codes {_QUEUE_OPTIONS}"
)
def requeue_lost(args: Arguments) -> None:
    """Requeue leads whose delivery and dead-letter queue write both failed."""
    submissions = args.submissions().read()
    claims_df = extract_claims(
        leads.with_lead_key(submissions), args.auth(), leads.LEAD_KEY
    )
    results = args.results(args.result_log).read()
    routed_df = delivery.route_by_recorded_results(
        claims_df, args.derived_leases(), results, args.success_codes
    )
    dead_letters.requeue_lost_leads(
        routed_df, submissions, args.dead_letters(may_be_new=True)
    )


@_register_command(f"auth-log lifetime-hours {_SUBMISSION_OPTIONS} leases ledger at")
def intake(args: Arguments) -> None:
    """Issue tokens, process submissions and register queued requests in the ledger."""
    logs = args.auth_requests().read(), args.submissions().read()
    leases = lease_table(args.spark, args.leases)
    ledger = open_ledger(args.spark, args.ledger)
    run_intake(
        *logs, leases, args.submission_job(), ledger, args.at, args.lifetime_hours
    )


@_register_command(
    f"auth-log lifetime-hours {_SUBMISSION_OPTIONS} leases ledger at max-attempts"
)
def recover(args: Arguments) -> None:
    """Run intake, then retry failures directly against the downstream API until delivered or out of attempts."""
    logs = (args.auth_requests().read(), args.submissions().read())
    job = args.submission_job()
    retry_job = args.retry_job(
        DirectRetryEndpoint(args.downstream_of_retries(), args.downstream()), job.queue
    )
    run_until_recovered(
        *logs,
        lease_table(args.spark, args.leases),
        job,
        retry_job,
        args.at,
        args.lifetime_hours,
    )


@_register_command(_RETRY_OPTIONS)
def retry(args: Arguments) -> None:
    """Retry each due request once and print the run summary."""
    args.run_once(args.retry_job())


@_register_command(f"{_RETRY_OPTIONS} {_DOWNSTREAM_OPTIONS}")
def retry_direct(args: Arguments) -> None:
    """Retry each due request once, posting XML directly to the downstream API."""
    args.run_once(
        args.retry_job(DirectRetryEndpoint(args.http_endpoint(), args.downstream()))
    )


@_register_command(f"{_RETRY_OPTIONS} interval-hours budget")
def drain(args: Arguments) -> None:
    """Run retries back to back until no requests are due."""
    args.retry_job().drain(
        args.at, args.interval_hours, args.budget, args.update_history
    )
    args.update_history()


@_register_command("source source-format ledger")
def import_ledger(args: Arguments) -> None:
    """Initialize a ledger from an existing table whose six columns match the ledger schema by position."""
    source_df = args.spark.read.load(args.source, args.source_format)
    ledger_upkeep.import_ledger(source_df, args.ledger)


@_register_command(f"{_QUEUE_OPTIONS} response-log log-format ledger at")
def rebuild_ledger(args: Arguments) -> None:
    """Rebuild a lost ledger from the queue and the response log."""
    responses = args.retry_responses(args.response_log)
    ledger_upkeep.rebuild_ledger(
        args.dead_letters().read(), responses, args.ledger, args.at
    )


@_register_command("ledger view")
def name_ledger(args: Arguments) -> None:
    """Register a catalog view of the ledger's current rows that is refreshed on every write."""
    open_ledger(args.spark, args.ledger, view=args.view)


@_register_command(f"{_QUEUE_OPTIONS} ledger at")
def register(args: Arguments) -> None:
    """Insert queued requests that are not yet in the ledger."""
    ledger_upkeep.register(
        open_ledger(args.spark, args.ledger), args.dead_letters().read(), args.at
    )


@_register_command("response-log log-format ledger at")
def apply_answers(args: Arguments) -> None:
    """Merge retry responses that were received but not yet applied into the ledger."""
    outcomes = retries.with_outcome(args.retry_answers(args.response_log))
    ledger_upkeep.apply_outcomes(
        open_ledger(args.spark, args.ledger), outcomes, args.at
    )


@_register_command(f"{_QUEUE_OPTIONS} ledger output max-attempts")
def retire(args: Arguments) -> None:
    """Move finished requests that are no longer queued from the ledger to an archive table."""
    ledger = open_ledger(args.spark, args.ledger)
    archive = ledger_upkeep.ledger_archive_table(args.spark, args.output)
    ledger_upkeep.archive_finished_requests(
        ledger, args.dead_letters().read(), archive, args.max_attempts
    )


@_register_command(f"{_QUEUE_OPTIONS} ledger output max-attempts")
def export_exhausted(args: Arguments) -> None:
    """Export requests that exhausted their attempts as JSON Lines, overwriting the previous export."""
    ledger = open_ledger(args.spark, args.ledger)
    export = ledger_upkeep.export_table(args.spark, args.output)
    ledger_upkeep.export_exhausted(
        ledger.read(), args.dead_letters().read(), export, args.max_attempts
    )


@_register_command(f"{_QUEUE_OPTIONS} output")
def archive_queue(args: Arguments) -> None:
    """Archive queue records to a table before they expire."""
    dead_letters.archive_queue(
        args.dead_letters(), dead_letters.archive_table(args.spark, args.output)
    )


@_register_command(f"{_QUEUE_OPTIONS} output")
def quarantine(args: Arguments) -> None:
    """Quarantine invalid queue records that cannot be retried."""
    dead_letters.quarantine_invalid(
        args.dead_letters(), dead_letters.quarantine_table(args.spark, args.output)
    )


@_register_command("auth-log submission-log log-format output")
def ingest_logs(args: Arguments) -> None:
    """Load both request logs into one table partitioned by endpoint and day."""
    table = request_logs.request_table(args.spark, args.output)
    request_logs.ingest(table, args.auth_requests().read(), args.submissions().read())


@_register_command("submission-log log-format output key-file new-key-file")
def rekey(args: Arguments) -> None:
    """Copy the submission log, re-encrypting its id headers with a new key."""
    request_logs.write_rekeyed_copy(
        args.submissions().read(), args.output, args.key_file, args.new_key_file
    )


@_register_command(f"response-log log-format {_QUEUE_OPTIONS} cutoff output")
def train_retry_model(args: Arguments) -> None:
    """Train and save a model that predicts retry success, and print its evaluation metrics."""
    outcomes = retries.with_outcome(args.retry_answers(args.response_log))
    payloads = envelopes.latest_payloads(
        envelopes.valid_envelopes(args.dead_letters().read())
    )
    retry_success.train_and_test(outcomes, payloads, args.cutoff, args.output)
    classifier.load_metrics(args.spark, args.output).show()


@_register_command("submission-log result-log log-format cutoff output")
def train_refusal_model(args: Arguments) -> None:
    """Train and save a model that predicts lead refusal, and print its evaluation metrics."""
    submissions = args.submissions().read()
    results = args.results(args.result_log).read()
    lead_refusal.train_and_test(submissions, results, args.cutoff, args.output)
    classifier.load_metrics(args.spark, args.output).show()


@_register_command("auth-log log-format folder lifetime-hours every batch-gb")
def stream_leases(args: Arguments) -> None:
    """Incrementally update the lease table at FOLDER/leases."""
    job = LeaseStream(args.spark, args.folder, args.lifetime_hours)
    args.follow(job, args.auth_requests().read_stream())


@_register_command(f"{_SUBMISSION_OPTIONS} leases shipping-delay-hours every batch-gb")
def stream_submissions(args: Arguments) -> None:
    """Process submissions as they arrive."""
    leases = lease_table(args.spark, args.leases)
    job = SubmissionStream(
        args.spark,
        args.folder,
        args.submission_job(),
        leases,
        args.shipping_delay_hours,
    )
    args.follow(job, args.submissions().read_stream())


@_register_command(f"{_AUTH_OPTIONS} folder leases shipping-delay-hours every batch-gb")
def stream_alerts(args: Arguments) -> None:
    """Record bursts of submissions that fail authentication."""
    leases = lease_table(args.spark, args.leases)
    job = RejectionAlerts(
        args.spark, args.folder, args.auth(), leases, args.shipping_delay_hours
    )
    args.follow(job, args.submissions().read_stream())


@_register_command("submission-log log-format retry-flag folder every batch-gb")
def stream_repeats(args: Arguments) -> None:
    """Record duplicate leads submitted within a day of each other."""
    job = RepeatedLeads(args.spark, args.folder, retry_flag=args.retry_flag)
    args.follow(job, args.submissions().read_stream())


@_register_command("result-log log-format success-codes folder every batch-gb")
def stream_health(args: Arguments) -> None:
    """Maintain hourly aggregates of downstream API results."""
    job = DeliveryHealth(args.spark, args.folder, args.success_codes)
    args.follow(job, args.results(args.result_log).read_stream())


@_register_command("submission-log result-log log-format folder every batch-gb")
def stream_unmatched(args: Arguments) -> None:
    """Record missing, late and orphaned delivery results."""
    logs = args.submissions().read_stream(), args.results(args.result_log).read_stream()
    args.follow(UnmatchedDeliveries(args.spark, args.folder), *logs)


@_register_command(f"{_QUEUE_OPTIONS} ledger folder every")
def stream_ledger(args: Arguments) -> None:
    """Register queued requests in the ledger as they arrive."""
    job = LedgerIngest(args.folder, open_ledger(args.spark, args.ledger))
    args.follow(job, args.dead_letters().read_stream())


@_register_command(f"{_QUEUE_OPTIONS} folder every")
def stream_payloads(args: Arguments) -> None:
    """Store each request's latest payload beyond the queue's retention period."""
    args.follow(
        PayloadStore(args.spark, args.folder), args.dead_letters().read_stream()
    )


@_register_command(f"{_QUEUE_OPTIONS} folder every")
def stream_inflow(args: Arguments) -> None:
    """Maintain hourly counts of incoming queue records."""
    args.spark = QueueInflow.own_session(args.spark)
    args.follow(QueueInflow(args.spark, args.folder), args.dead_letters().read_stream())


@_register_command("table copy-to")
def show_table(args: Arguments) -> None:
    """Show the current rows of a versioned table, such as the ledger, or copy them to plain Parquet."""
    _show_or_write(VersionedTable.open(args.spark, args.table).read(), args.copy_to)


def query(args: Arguments) -> None:
    """Run a job or report on recorded service data, and show or write the result."""
    _show_or_write(all_queries()[args.name](args.spark, args.data_dir), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="leadflow", description="Lead intake, delivery and retry tracking."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, options in _COMMANDS.items():
        subparser = _add_parser(
            command_parsers, command.__name__.replace("_", "-"), command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTION_SPECS[option],
                **_OPTION_SPECS[option],
            )

    query_parsers = _add_parser(command_parsers, "query", query.__doc__).add_subparsers(
        required=True, metavar="NAME", dest="name"
    )
    for name, query_func in all_queries().items():
        subparser = _add_parser(query_parsers, name, query_func.__doc__)
        subparser.set_defaults(run=query)
        subparser.add_argument("data_dir", help="folder of the recording")
        subparser.add_argument(
            "--output", help="new folder to store the result in, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv, Arguments())
    args.spark = SparkSession.getActiveSession() or build_session()
    args.run(args)


def _add_parser(subparsers, name: str, summary: str) -> argparse.ArgumentParser:
    return subparsers.add_parser(name, help=summary, description=summary)


def _show_or_write(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        rows.show(truncate=60)
