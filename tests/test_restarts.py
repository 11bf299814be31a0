"""Idempotency tests: a job that crashes after any write, or runs twice, must match a single clean run."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from leadflow.functions.clock import DAY, HOUR
from leadflow.operators import envelopes, leads, retries
from leadflow.plans import (
    dead_letters,
    ledger_history,
    ledger_upkeep,
    request_logs,
    submissions,
    token_issuance,
)
from leadflow.plans.intake import run_intake
from leadflow.plans.submissions import DirectRetryEndpoint
from leadflow.queries.recording import SAMPLE_DELIVERY, Recording
from leadflow.session import materialize
from leadflow.settings import RetryPolicy
from leadflow.sources.endpoints import HttpEndpoint
from leadflow.sources.queues import FileQueue
from leadflow.sources.schemas import LEDGER_SCHEMA
from tests.support import documents
from tests.support.by_hand import get_reference_results, derive_leases
from tests.support.faults import Stopped, stopping_after, track_calls
from tests.support.made_up import KEY, NEXT_KEY, NOW
from tests.support.rows import assert_same_rows, collect_rows


@pytest.fixture
def data(spark, odd_dir):
    return Recording(spark, odd_dir)


@pytest.fixture
def expected(odd_dir):
    return get_reference_results(odd_dir)


def count_calls_by_key(rows, *key_columns: str) -> Counter:
    return Counter(tuple(row[name] for name in key_columns) for row in rows)


def read_queued_requests(queue):
    return envelopes.unwrap_envelopes(queue.read()).select("request_id", "lead_json")


def create_file_queue(records_df, path) -> FileQueue:
    records_df.write.parquet(str(path))
    return FileQueue(records_df.sparkSession, str(path))


@pytest.mark.parametrize("writes", range(1, 6))
def test_retry_run_is_idempotent_after_crash(data, expected, writes):
    job = data.retry_job()
    call_counts = track_calls(job.sender)
    with stopping_after(writes):
        job.run(NOW)
    job.run(NOW)
    job.run(NOW)

    assert_same_rows(job.ledger.read(), expected.retry_cycle)
    assert_same_rows(retries.attempt_log(job.attempts.read()), expected.attempt_log)
    assert_same_rows(job.orphans.read(), expected.orphaned_requests)
    assert_same_rows(job.summaries.read().drop("run_at"), expected.run_summary)
    assert call_counts == count_calls_by_key(
        expected.retry_worklist, "request_id", "attempt"
    )
    assert job.sender.form.timeout_seconds == 30


def test_next_run_completes_run_that_crashed_after_sending(data, expected):
    job = data.retry_job()
    call_counts = track_calls(job.sender)
    with stopping_after(4):
        job.run(NOW)
    job.run(NOW + DAY)
    job.run(NOW)

    expected_ledger, expected_attempts = expected.runs(2)
    assert_same_rows(job.ledger.read(), expected_ledger)
    assert call_counts == count_calls_by_key(expected_attempts, "request_id", "attempt")


@pytest.mark.parametrize("writes", [4, 5])
def test_budgeted_drain_resumes_from_last_run_after_crash(data, expected, writes):
    job = data.retry_job()
    budget = math.ceil(len(expected.retry_worklist) / 2)
    call_counts = track_calls(job.sender)
    with stopping_after(writes):
        job.drain(NOW, budget=budget)
    job.drain(NOW, budget=budget)

    expected_ledger, expected_attempts = expected.runs(budget=budget)
    assert_same_rows(job.ledger.read(), expected_ledger)
    assert call_counts == count_calls_by_key(expected_attempts, "request_id", "attempt")


def configure_sender_to_fail_once(
    sender, log_path: Path, chunk_size: int, answer: int
) -> None:
    """Give ``sender`` a stubbed HTTP endpoint that logs its calls and crashes after posting the second chunk."""

    def transport(request, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{request.headers['Idempotency-key']}\n")
        return answer, b""

    endpoint = HttpEndpoint("https://api.invalid/", tasks=2, transport=transport)
    posted_chunks = []

    def post(calls, body, form):
        posted_chunks.append(endpoint.post(calls, body, form))
        if len(posted_chunks) == 2:
            raise Stopped
        return posted_chunks[-1]

    sender.endpoint = SimpleNamespace(post=post, chunk_size=chunk_size)


def test_http_delivery_resends_at_most_one_chunk_after_crash(data, expected, tmp_path):
    job = data.submission_job()
    total = len(list(expected.deliver_leads))
    configure_sender_to_fail_once(
        job.courier, tmp_path / "calls", chunk_size := math.ceil(total / 3), answer=503
    )
    with pytest.raises(Stopped):
        job.process(data.lead_submissions.read(), data.leases())
    job.process(data.lead_submissions.read(), data.leases())

    idempotency_keys = (tmp_path / "calls").read_text().split()
    assert (len(set(idempotency_keys)), len(idempotency_keys)) == (
        total,
        total + chunk_size,
    )
    assert_same_rows(
        job.responses.read().select("seq", "verdict"), expected.process_submissions
    )
    assert job.queue.read().count() == sum(
        row["verdict"] == "ok" for row in expected.process_submissions
    )


def test_http_retry_run_resends_at_most_one_chunk_after_crash(data, expected, tmp_path):
    job = data.retry_job()
    total = len(expected.retry_worklist)
    configure_sender_to_fail_once(
        job.sender, tmp_path / "calls", chunk_size := math.ceil(total / 3), answer=200
    )
    with pytest.raises(Stopped):
        job.run(NOW)
    assert_same_rows(
        job.attempts.read().select("request_id"), expected.retry_worklist[:chunk_size]
    )
    job.run(NOW)

    idempotency_keys = (tmp_path / "calls").read_text().split()
    assert (len(set(idempotency_keys)), len(idempotency_keys)) == (
        total,
        total + chunk_size,
    )
    assert_same_rows(
        job.ledger.read().select("request_id", "retry_count"), expected.retry_cycle
    )


def test_rerun_does_not_reauthenticate_submissions(data, monkeypatch):
    job = data.submission_job()
    authenticate = submissions.authenticate
    row_counts = []

    def authenticate_spy(df, *settings):
        row_counts.append(df.count())
        return authenticate(df, *settings)

    monkeypatch.setattr(submissions, "authenticate", authenticate_spy)
    for _ in range(2):
        job.process(data.lead_submissions.read(), data.leases())
    assert row_counts == [data.lead_submissions.read().count(), 0]


def test_replay_adds_no_history_versions(spark, data, expected):
    job, history = data.retry_job(), ledger_history.history_table(
        spark, data.output("history")
    )
    job.ledger, history = replace(job.ledger, compact_after=2), replace(
        history, compact_after=2
    )

    def drain():
        job.drain(
            NOW, after_run=lambda: ledger_history.sync_history(history, job.ledger)
        )

    with stopping_after(5):
        drain()
    drain()
    drain()
    ledger_history.sync_history(history, job.ledger)
    assert_same_rows(history.read(), expected.ledger_history)


def test_max_attempts_and_lead_schema_are_configurable(spark, data):
    job = data.retry_job()
    job.ledger = ledger_upkeep.open_ledger(spark, data.output("new-ledger"))
    assert job.ledger.read().dtypes == spark.createDataFrame([], LEDGER_SCHEMA).dtypes
    job.policy = RetryPolicy(
        max_attempts=2, lead_schema=spark.createDataFrame([], "`when` string").schema
    )
    job.drain(NOW)

    attempts = collect_rows(job.attempts.read())
    assert {row["attempt"] for row in attempts} == {1, 2}
    assert {row["request_body"] for row in attempts} == {
        '{"when":null}',
        '{"when":"2024-01-01T00:00:00.000+02:00"}',
    }


def test_retries_can_be_sent_directly_to_downstream_api(data, expected):
    def reject_leads_without_id(request, timeout):
        return (422, request.data) if b"<Id />" in request.data else (100, b"")

    job = data.retry_job()
    downstream = HttpEndpoint("https://api.invalid/", transport=reject_leads_without_id)
    job.sender.endpoint = DirectRetryEndpoint(downstream, SAMPLE_DELIVERY)
    job.run(NOW)

    errors = {
        row["request_id"]: f"525: Status code: 422, Response: {row['lead_xml']}"[:1000]
        for row in expected.queued_leads_to_xml
        if "<Id />" in row["lead_xml"]
    }
    expected_attempts = [
        {**row, "last_response": errors.get(row["request_id"], "200: Lead received")}
        for row in expected.resubmit_leads
    ]
    assert_same_rows(
        job.attempts.read().select("request_id", "request_body", "last_response"),
        expected_attempts,
    )


@pytest.mark.parametrize("writes", range(1, 6))
def test_intake_produces_same_queue_and_ledger_after_crash(
    spark, data, expected, writes
):
    job = data.submission_job()
    call_counts = track_calls(job.courier)
    leases = token_issuance.lease_table(spark, data.output("leases"))
    ledger = ledger_upkeep.open_ledger(spark, data.output("ledger"))
    intake_args = (
        data.auth_requests.read(),
        data.lead_submissions.read(),
        leases,
        job,
        ledger,
        NOW,
    )
    with stopping_after(writes):
        run_intake(*intake_args)
    run_intake(*intake_args)

    assert_same_rows(
        job.responses.read().drop("request_id"), expected.process_submissions
    )
    assert_same_rows(read_queued_requests(job.queue), expected.dead_letter_publish)
    assert_same_rows(ledger.read(), expected.intake_to_ledger)
    assert call_counts == count_calls_by_key(expected.deliver_leads, "seq")


def test_queue_write_failure_fails_job_and_no_secrets_are_persisted(data, tmp_path):
    job = data.submission_job()
    working_queue, job.queue = job.queue, FileQueue(
        data.spark, str(tmp_path / "file" / "queue")
    )
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        job.process(data.lead_submissions.read(), data.leases())
    assert job.responses.read().isEmpty()

    job.queue = working_queue
    job.process(data.lead_submissions.read(), data.leases())
    stored_text = str(
        [
            collect_rows(table.read())
            for table in (job.courier.calls, job.responses, job.queue)
        ]
    )
    assert not any(
        secret in stored_text
        for secret in (KEY.decode(), SAMPLE_DELIVERY.password, "Basic ")
    )


def test_replayed_delivery_sends_no_duplicates(data, expected):
    sender = data.submission_job().courier
    call_counts = track_calls(sender)
    for _ in range(2):
        sender.send_unsent(data.verdicts(), data.lead_submissions.read())
    assert call_counts == count_calls_by_key(expected.deliver_leads, "seq")
    assert_same_rows(
        sender.calls.read().select("seq", "request_body"), expected.deliver_leads
    )


def test_publish_appends_only_missing_messages_after_partial_write(data, expected):
    queue = data.empty_queue()
    dead_lettered_df = materialize(data.routed().filter("route = 'dead_lettered'"))
    failed_leads_df = leads.with_lead_json(
        leads.with_body(dead_lettered_df, data.lead_submissions.read())
    )
    dead_letters.publish(failed_leads_df.filter("seq % 2 = 0"), queue)
    dead_letters.publish(failed_leads_df, queue)
    assert_same_rows(read_queued_requests(queue), expected.dead_letter_publish)


def test_lost_leads_are_requeued_once_as_valid_envelopes(data, expected):
    queue = data.empty_queue()
    for _ in range(2):
        dead_letters.requeue_lost_leads(
            data.routed_leads(), data.lead_submissions.read(), queue
        )
    assert_same_rows(
        envelopes.valid_envelopes(queue.read()).select("request_id"),
        expected.requeue_lost_leads,
    )


def test_reissuing_tokens_overwrites_leases_and_responses(spark, data, expected):
    leases = token_issuance.lease_table(spark, data.output("leases"))
    responses = token_issuance.response_table(spark, data.output("responses"))
    with stopping_after(1):
        token_issuance.issue_tokens(
            data.auth_requests.read(), leases, responses, 1.5 * HOUR
        )
    assert_same_rows(leases.read(), derive_leases(expected.valid_requests, 1.5 * HOUR))
    for _ in range(2):
        token_issuance.issue_tokens(data.auth_requests.read(), leases, responses)
    assert_same_rows(leases.read(), expected.token_leases)
    assert_same_rows(responses.read(), expected.issue_tokens)


def test_register_is_idempotent_across_run_times(data, expected):
    ledger = data.stored_ledger()
    for run_at in (NOW, NOW + DAY):
        ledger_upkeep.register(ledger, data.dead_letters.read(), run_at)
    assert_same_rows(ledger.read(), expected.ledger_register)


def test_replayed_merge_does_not_apply_next_attempt(data, expected):
    ledger = data.stored_ledger()
    for _ in range(2):
        ledger_upkeep.apply_outcomes(ledger, data.retry_outcomes(), NOW)
    assert_same_rows(ledger.read(), expected.ledger_apply_attempts)


def test_retention_preserves_all_rows_and_does_not_affect_retries(
    spark, data, expected
):
    job = data.retry_job()
    archive = ledger_upkeep.ledger_archive_table(spark, data.output("retired"))
    call_counts = track_calls(job.sender)
    with stopping_after(1):
        ledger_upkeep.archive_finished_requests(
            job.ledger, data.dead_letters.read(), archive
        )
    ledger_upkeep.archive_finished_requests(
        job.ledger, data.dead_letters.read(), archive
    )
    for table_name, table in {"archive": archive, "ledger": job.ledger}.items():
        assert_same_rows(
            table.read(),
            [
                row
                for row in expected.ledger_retention
                if row["stored_in"] == table_name
            ],
        )
    job.run(NOW)
    assert call_counts == count_calls_by_key(
        expected.retry_worklist, "request_id", "attempt"
    )


def test_export_overwrites_previous_export(spark, data, expected):
    export = ledger_upkeep.export_table(spark, data.output("export"))
    ledger_upkeep.export_exhausted(
        data.retry_ledger, data.dead_letters.read(), export, max_attempts=1
    )
    ledger_upkeep.export_exhausted(data.retry_ledger, data.dead_letters.read(), export)
    assert_same_rows(export.read(), expected.exhausted_requests_export)
    assert_same_rows(
        spark.read.json(export.path).select("request_id"),
        expected.exhausted_requests_export,
    )


def test_export_does_not_overwrite_unrelated_directory(spark, data, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    export = ledger_upkeep.export_table(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        ledger_upkeep.export_exhausted(
            data.retry_ledger, data.dead_letters.read(), export
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_history_closes_archived_requests_and_increments_version_on_reinsert(
    spark, data
):
    ledger = data.stored_ledger()
    history = ledger_history.history_table(spark, data.output("history"))
    archive = ledger_upkeep.ledger_archive_table(spark, data.output("retired"))
    ledger_upkeep.archive_finished_requests(
        ledger, data.dead_letters.read(), archive, retired_at=NOW + 30 * DAY
    )
    reinserted_df = archive.read().orderBy("request_id").limit(1)
    ledger.merge(reinserted_df)
    ledger_history.sync_history(history, ledger)

    assert archive.read().count() > 1
    assert_same_rows(
        history.read().filter("valid_to IS NULL").select("request_id"),
        collect_rows(ledger.read()),
    )
    versions_df = (
        history.read()
        .join(reinserted_df, "request_id", "left_semi")
        .select("version_no", "valid_to")
    )
    assert_same_rows(
        versions_df,
        [
            {"version_no": 1, "valid_to": NOW + 30 * DAY},
            {"version_no": 2, "valid_to": None},
        ],
    )


def test_log_ingestion_deduplicates_overlapping_batches(spark, data, expected):
    table = request_logs.request_table(spark, data.output("requests"))
    for batch in ("seq % 3 < 2", "seq % 3 > 0", "true"):
        request_logs.ingest(
            table,
            data.auth_requests.read().filter(batch),
            data.lead_submissions.read().filter(batch),
        )
    assert_same_rows(
        table.read(), [{"headers": None, **row} for row in expected.request_log_ingest]
    )
    assert any(
        "/endpoint=lead/received_date=2024-01-31/" in file
        for file in table.read().inputFiles()
    )


def test_archive_and_quarantine_retain_records_removed_from_queue(
    spark, data, expected, tmp_path
):
    archive = dead_letters.archive_table(spark, data.output("archive"))
    quarantine = dead_letters.quarantine_table(spark, data.output("quarantine"))
    for index, predicate in enumerate(
        ["record_offset % 3 < 2", "record_offset % 3 > 0"]
    ):
        queue = create_file_queue(
            data.dead_letters.read().filter(predicate), tmp_path / str(index)
        )
        dead_letters.archive_queue(queue, archive)
        dead_letters.quarantine_invalid(queue, quarantine)
    assert_same_rows(archive.read().drop("record_date"), expected.queue_archive)
    assert_same_rows(quarantine.read(), expected.envelope_quarantine)


def test_key_rotation_changes_only_decryptable_id_headers(data, odd_dir, tmp_path):
    request_logs.write_rekeyed_copy(
        data.lead_submissions.read(), str(tmp_path / "new"), KEY, NEXT_KEY
    )
    rekeyed_df = data.spark.read.parquet(str(tmp_path / "new"))
    request_logs.write_rekeyed_copy(rekeyed_df, str(tmp_path / "back"), NEXT_KEY, KEY)

    original_rows = pq.read_table(Path(odd_dir, "lead_submissions.parquet")).to_pylist()
    assert_same_rows(data.spark.read.parquet(str(tmp_path / "back")), original_rows)
    id_headers = [
        documents.first_header(row["headers"], "AuthorizationId")
        for row in collect_rows(rekeyed_df)
    ]
    assert b"10.0.0.1" in {
        documents.decrypt_header(header, NEXT_KEY) for header in id_headers
    }
    assert b"10.0.0.1" not in {
        documents.decrypt_header(header, KEY) for header in id_headers
    }
