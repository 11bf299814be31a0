"""Streaming results match batch results even when input is split, reordered, duplicated or interrupted."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from leadflow.functions.clock import HOUR
from leadflow.operators import authentication, envelopes
from leadflow.queries.recording import SAMPLE_AUTH, Recording
from leadflow.sources import schemas
from leadflow.sources.logs import Log
from leadflow.streaming.dead_letters import LedgerIngest, PayloadStore, QueueInflow
from leadflow.streaming.deliveries import DeliveryHealth, UnmatchedDeliveries
from leadflow.streaming.leases import LeaseStream
from leadflow.streaming.submissions import (
    RejectionAlerts,
    RepeatedLeads,
    SubmissionStream,
)
from tests.support import documents
from tests.support.by_hand import get_reference_results
from tests.support.faults import (
    count_input_rows,
    count_shuffled_rows,
    stopping_after,
    track_calls,
)
from tests.support.made_up import KEY, NOW, write_table
from tests.support.rows import assert_same_rows

SCHEMAS = {
    "auth_requests": schemas.AUTH_REQUESTS_SCHEMA,
    "lead_submissions": schemas.LEAD_SUBMISSIONS_SCHEMA,
    "delivery_results": schemas.DELIVERY_RESULTS_SCHEMA,
    "dead_letters": schemas.QUEUE_RECORDS_SCHEMA,
}


class FileStreamFeed:
    """A file stream source that receives one recorded table in three randomly ordered batches."""

    def __init__(self, spark, data_dir, folder, table: str) -> None:
        self.table, self.folder = table, folder / table
        self.folder.mkdir()
        self.log = Log(
            spark, str(self.folder), SCHEMAS[table], options={"maxFilesPerTrigger": "1"}
        )
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        random.Random(table).shuffle(rows)
        self.pieces = [rows[start::3] for start in range(3)]

    def ship(self, rows: list[dict] | None = None):
        """Write ``rows`` (by default, the next batch) to a new file and return the streaming DataFrame."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        write_table(
            self.folder / file_name,
            self.table,
            self.pieces.pop() if rows is None else rows,
        )
        return self.log.read_stream()


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return lambda table: FileStreamFeed(spark, odd_dir, tmp_path, table)


@pytest.fixture
def data(spark, odd_dir):
    return Recording(spark, odd_dir)


@pytest.fixture
def expected(odd_dir):
    return get_reference_results(odd_dir)


def run_with_restart(job, *feeds: FileStreamFeed, writes: int = 1) -> None:
    """Process one batch, interrupt the second, then restart with a third batch pending."""
    job.start(*(source.ship() for source in feeds)).awaitTermination()
    with stopping_after(writes):
        job.start(*(source.ship() for source in feeds)).awaitTermination()
    job.start(*(source.ship() for source in feeds)).awaitTermination()


@pytest.mark.parametrize("writes", [1, 2])
def test_late_requests_update_leases(spark, data, feed, expected, writes):
    job = LeaseStream(spark, data.output("stream"))
    run_with_restart(job, feed("auth_requests"), writes=writes)
    assert_same_rows(job.leases.read(), expected.token_leases)


@pytest.mark.parametrize("writes", [1, 2])
def test_submissions_are_sent_and_queued_once(spark, data, feed, expected, writes):
    job = data.submission_job()
    delivery_calls = track_calls(job.courier)
    stream = SubmissionStream(
        spark, data.output("stream"), job, data.stored_leases(), shipping_delay=None
    )
    run_with_restart(stream, feed("lead_submissions"), writes=writes)

    assert_same_rows(
        job.responses.read().drop("request_id"), expected.process_submissions
    )
    assert_same_rows(
        envelopes.unwrap_envelopes(job.queue.read()).select("request_id"),
        expected.dead_letter_publish,
    )
    assert sorted(delivery_calls.elements()) == sorted(
        (row["seq"],) for row in expected.deliver_leads
    )


def test_streamed_submission_is_decrypted_once(spark, data, monkeypatch):
    decrypt_count = spark.sparkContext.accumulator(0)
    with_client_ip = authentication.with_client_ip
    count_row = udf(
        lambda: decrypt_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def with_client_ip_spy(df, key):
        return with_client_ip(df.filter(count_row()), key)

    monkeypatch.setattr(authentication, "with_client_ip", with_client_ip_spy)
    job = data.submission_job()
    stream = SubmissionStream(
        spark, data.output("stream"), job, data.stored_leases(), shipping_delay=None
    )
    stream.start(data.lead_submissions.read_stream()).awaitTermination()
    assert decrypt_count.value == data.lead_submissions.read().count()


def test_incomplete_and_duplicate_submissions_get_one_response(spark, data, feed):
    job = data.submission_job()
    submissions = feed("lead_submissions")
    stream = SubmissionStream(
        spark, data.output("stream"), job, data.stored_leases(), shipping_delay=None
    )
    no_headers = {"seq": -1, "received_at": NOW}
    null_headers = {
        "seq": -2,
        "received_at": NOW,
        "headers": [None, {"name": "AuthorizationId", "value": None}],
    }
    retry = {"seq": -3, "received_at": NOW, "query_string": "retryJob=true"}
    for batch in (
        [],
        [no_headers, no_headers, null_headers, retry, retry, {"seq": -4}],
        [no_headers, retry],
    ):
        stream.start(submissions.ship(batch)).awaitTermination()

    assert sorted(
        job.responses.read().select("seq", "verdict", "http_status").collect()
    ) == [
        (-4, "missing_headers", 417),
        (-3, "bypass", 525),
        (-2, "missing_headers", 417),
        (-1, "missing_headers", 417),
    ]
    assert job.queue.read().isEmpty()


def test_submission_is_deferred_to_allow_for_late_token_request(spark, data, feed):
    def make_token_request(seq: int, ip: str, time_offset: timedelta) -> dict:
        return {
            "seq": seq,
            "received_at": NOW + time_offset,
            "body": f'{{"ip":"{ip}","timestamp":"t"}}',
        }

    # Synthetic credentials for client "a".
    headers = [
        {"name": "AuthorizationToken", "value": documents.make_token("a", "t")},
        {
            "name": "AuthorizationId",
            "value": documents.encrypt_header(b"a", KEY, bytes(16)),
        },
    ]
    requests = feed("auth_requests")
    submissions = feed("lead_submissions")
    lease_stream = LeaseStream(spark, data.output("tokens"))
    job = data.submission_job()
    stream = SubmissionStream(
        spark, data.output("stream"), job, lease_stream.leases, shipping_delay=2 * HOUR
    )

    lease_stream.start(
        requests.ship([make_token_request(2, "b", 2 * HOUR)])
    ).awaitTermination()
    submissions_df = submissions.ship(
        [{"seq": 1, "received_at": NOW + HOUR, "headers": headers}]
    )
    query = stream.start(submissions_df, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert job.responses.read().isEmpty()

        late_requests_df = requests.ship(
            [make_token_request(1, "a", 0 * HOUR), make_token_request(3, "c", 4 * HOUR)]
        )
        lease_stream.start(late_requests_df).awaitTermination()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.verdict for row in job.responses.read().collect()] == ["ok"]
    assert stream.parked.read().isEmpty()


def test_alerts_count_late_and_deferred_rejections_once(spark, data, feed, expected):
    job = RejectionAlerts(
        spark,
        data.output("stream"),
        SAMPLE_AUTH,
        data.stored_leases(),
        shipping_delay=72 * HOUR,
    )
    submissions = feed("lead_submissions")
    run_with_restart(job, submissions)
    assert not job.parked.read().isEmpty()

    job.shipping_delay = None
    job.start(submissions.log.read_stream()).awaitTermination()
    assert_same_rows(job.alerts.read(), expected.stream_rejection_alerts)


def test_alerts_read_log_and_leases_once_without_caching(spark, data, monkeypatch):
    log = data.lead_submissions
    leases = data.stored_leases()
    job = RejectionAlerts(
        spark, data.output("stream"), SAMPLE_AUTH, leases, shipping_delay=None
    )
    cached_dfs = []
    monkeypatch.setattr(type(log.read()), "persist", lambda df: cached_dfs.append(df))
    rows_read = count_input_rows(
        spark, lambda: job.start(log.read_stream()).awaitTermination()
    )
    assert 0 < rows_read <= log.read().count() + leases.read().count()
    assert not cached_dfs


def test_alerts_skip_empty_batches_duplicates_and_rows_without_address_or_timestamp(
    spark, data, feed
):
    job = RejectionAlerts(
        spark,
        data.output("stream"),
        SAMPLE_AUTH,
        data.stored_leases(),
        shipping_delay=None,
    )
    submissions = feed("lead_submissions")
    burst = [{"seq": seq, "received_at": NOW, "remote_addr": ""} for seq in range(5)]
    no_address = [{"seq": seq, "received_at": NOW} for seq in range(5, 10)]
    no_timestamp = [{"seq": seq, "remote_addr": ""} for seq in range(10, 15)]
    for batch in ([], no_timestamp, burst[:3] * 2 + no_address, burst, no_timestamp):
        job.start(submissions.ship(batch)).awaitTermination()
    assert (
        job.alerts.read().select("remote_addr", "rejections", "claimed_ips").collect()
        == [("", 5, 0)] * 2
    )


def test_late_submissions_relink_duplicate_leads(spark, data, feed, expected):
    job = RepeatedLeads(spark, data.output("stream"))
    run_with_restart(job, feed("lead_submissions"))
    assert_same_rows(job.repeats.read(), expected.stream_repeated_leads)


@pytest.mark.parametrize("writes", [1, 2])
def test_delivery_health_counts_each_call_once(spark, data, feed, expected, writes):
    job = DeliveryHealth(spark, data.output("stream"))
    run_with_restart(job, feed("delivery_results"), writes=writes)
    assert_same_rows(job.report(), expected.stream_delivery_health)


@pytest.mark.parametrize("writes", [1, 2])
def test_submissions_and_delivery_results_match_in_either_arrival_order(
    spark, data, feed, expected, writes
):
    job = UnmatchedDeliveries(spark, data.output("stream"))
    run_with_restart(
        job, feed("lead_submissions"), feed("delivery_results"), writes=writes
    )
    assert_same_rows(job.problems.read(), expected.stream_unmatched_deliveries)


def test_requests_are_registered_once_and_records_read_once(data, feed, expected):
    job = LedgerIngest(data.output("stream"), data.stored_ledger(), lambda: NOW)
    records = feed("dead_letters")
    run_with_restart(job, records)
    assert_same_rows(job.ledger.read(), expected.ledger_register)

    last_write = job.ledger.latest()
    job.start(records.log.read_stream()).awaitTermination()
    assert job.ledger.latest() == last_write


def test_payload_store_can_replace_queue_in_retry_job(spark, data, feed, expected):
    store = PayloadStore(spark, data.output("stream"))
    run_with_restart(store, feed("dead_letters"))
    assert_same_rows(store.payloads.read(), expected.stream_payload_store)

    job = data.retry_job()
    job.queue = store
    job.run(NOW)
    assert_same_rows(
        job.attempts.read().select("request_id", "request_body"),
        expected.resubmit_leads,
    )


def test_inflow_counts_are_correct_after_batch_replay(spark, data, feed, expected):
    job = QueueInflow(spark, data.output("stream"))
    run_with_restart(job, feed("dead_letters"))
    assert_same_rows(job.hours.read(), expected.stream_queue_inflow)


def test_inflow_stream_does_not_modify_caller_session_config(
    spark, data, feed, monkeypatch
):
    assert (
        QueueInflow.own_session(spark).conf.get("spark.sql.shuffle.partitions") == "2"
    )
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"changed {args}")
    )
    QueueInflow(spark, data.output("stream")).start(
        feed("dead_letters").ship([])
    ).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def create_synthetic_log(spark, start_seq: int, num_rows: int):
    """Generate rows with the columns of all three logs, each with a unique client and lead, spread over three days."""
    body_expr = """'{"ip":"' || id || '","timestamp":"t","Id":{"Source":"s","Sequence":"' || id || '"}}'"""
    return spark.range(start_seq, start_seq + num_rows, numPartitions=2).selectExpr(
        "id AS seq",
        "timestamp_seconds(1704067200 + pmod(hash(id), 3 * 86400)) AS received_at",
        "string(id) AS remote_addr",
        "string(NULL) AS query_string",
        "CAST(NULL AS array<struct<name: string, value: string>>) AS headers",
        f"{body_expr} AS body",
        "received_at + INTERVAL 1 HOUR AS finished_at",
        "500 AS status_code",
        "string(NULL) AS error_kind",
        "1 AS elapsed_ms",
    )


@pytest.mark.parametrize(
    "kind",
    [LeaseStream, RepeatedLeads, DeliveryHealth, UnmatchedDeliveries, RejectionAlerts],
)
def test_late_batch_shuffle_does_not_grow_with_history(spark, data, configure, kind):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def process_batch(job, start_seq: int, num_rows: int) -> None:
        log_df = create_synthetic_log(spark, start_seq, num_rows)
        inputs = {
            RejectionAlerts: [log_df.select(log_df.columns[:6])],
            UnmatchedDeliveries: [log_df, log_df],
        }
        job.handle(job.prepare(*inputs.get(type(job), [log_df])), f"rows-{start_seq}")

    def build_auth_args(history_size: int) -> tuple:
        process_batch(
            lease_stream := LeaseStream(spark, data.output(f"tokens-{history_size}")),
            1000,
            history_size,
        )
        return SAMPLE_AUTH, lease_stream.leases, None

    def measure_shuffle(history_size: int) -> int:
        job = kind(
            spark,
            data.output(f"stream-{history_size}"),
            *(build_auth_args(history_size) if kind is RejectionAlerts else ()),
        )
        process_batch(job, 1000, history_size)
        rows_shuffled = count_shuffled_rows(spark, lambda: process_batch(job, 0, 20))
        assert (
            job.seen.table.read().select("seq").distinct().count() == history_size + 20
        )
        return rows_shuffled

    assert 0 < measure_shuffle(10_000) <= measure_shuffle(1000)
