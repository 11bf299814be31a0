"""Tests for tables, queues, logs and endpoints. Credentials and addresses are fake, and no socket is opened."""

import http.client
import json
import os
import shutil
import ssl
import urllib.error
import urllib.request
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, raise_error
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from leadflow.operators.delivery import build_delivery_form
from leadflow.reports.queue_health import offset_gaps
from leadflow.session import shared_folder
from leadflow.settings import DeliverySettings
from leadflow.sources import endpoints, schemas
from leadflow.sources.connections import ConnectionPool
from leadflow.sources.logs import Log
from leadflow.sources.queues import open_queue, sasl_plain_options
from leadflow.sources.tables import InsertOnlyTable, VersionedTable
from tests.support.faults import stopping_after
from tests.support.made_up import NOW
from tests.support.rows import assert_same_rows, collect_rows

ID_VALUE_SCHEMA = "id int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ID_VALUE_SCHEMA)


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("compact_after", [1, 50])
def test_merge_keeps_latest_change_per_key(spark, tmp_path, pairs, compact_after):
    table = VersionedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ("id",), compact_after=compact_after
    )
    assert read_sorted_rows(table) == []
    table.create_if_absent(pairs((1, "a"), (2, "b"), (3, "c")))
    table.create_if_absent(pairs((9, "ignored")))
    pre_merge_df = table.read()
    table.merge(pairs((1, None), (2, "gone"), (4, "d")), delete_if="value = 'gone'")
    table.merge(pairs((2, "back"), (4, "gone"), (5, "e")), delete_if="value = 'gone'")
    assert read_sorted_rows(table) == [(1, None), (2, "back"), (3, "c"), (5, "e")]
    assert read_sorted_rows(VersionedTable.open(spark, table.path)) == read_sorted_rows(
        table
    )
    assert pre_merge_df.count() == 3
    table.replace(pairs((7, "only")))
    assert read_sorted_rows(table) == [(7, "only")]


def test_small_changes_are_compacted_and_view_reflects_all_writers(
    spark, tmp_path, pairs
):
    registered_table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ("id",))
    registered_table.replace(
        spark.range(9000).selectExpr("int(id)", "md5(string(id)) AS value")
    )
    registered_table.show_as("current_pairs")
    table = replace(VersionedTable.open(spark, registered_table.path), compact_after=2)
    for change in [(0, "gone"), (1, "a"), (1, "b"), (2, "gone"), (0, "back")]:
        table.merge(pairs(change).coalesce(1), delete_if="value = 'gone'")
    assert {version.kind for version in table.versions()} == {
        "snapshot",
        "changes",
        "folded",
    }
    for df in (table.read(), spark.newSession().table("current_pairs")):
        assert df.count() == 8999 and sorted(df.filter("id < 3").collect()) == [
            (0, "back"),
            (1, "b"),
        ]


def test_empty_unlabelled_merge_adds_no_version(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ("id",))
    first_version = table.replace(pairs((1, "a")))
    assert table.merge(pairs()) is None and table.versions() == [first_version]


def test_labelled_merge_is_idempotent(spark, tmp_path, pairs):
    table = VersionedTable(
        spark, str(tmp_path), ID_VALUE_SCHEMA, ("id",), compact_after=1
    )
    for label, value in [("first", "a"), ("second", "b"), ("first", "replayed")]:
        table.merge(pairs((1, value)), label)
    assert read_sorted_rows(table) == [(1, "b")]


def test_uncommitted_write_is_not_visible(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path / "table"), ID_VALUE_SCHEMA, ("id",))
    table.replace(pairs((1, "old")))
    uncommitted_version = table.merge(pairs((1, "torn"), (2, "torn")), "run")
    Path(uncommitted_version.path, "_SUCCESS").unlink()
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            pairs((1, "new")).withColumn(
                "value", raise_error("disk full").cast("string")
            )
        )
    assert read_sorted_rows(table) == [(1, "old")]
    table.merge(pairs((1, "new")), "run")
    assert read_sorted_rows(table) == [(1, "new")]


def test_insert_skips_existing_keys_and_prunes_partitions(spark, tmp_path, pairs):
    table = InsertOnlyTable(
        spark, str(tmp_path / "table"), ID_VALUE_SCHEMA, ("id",), ("value",)
    )
    table.insert_missing(pairs((1, "a"), (1, "a"), (2, "b")))
    table.insert_missing(pairs((2, "b"), (3, "b"), (4, "c")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b"), (3, "b"), (4, "c")]
    input_files = table.read_partitions_of(pairs((9, "b"), (9, "absent"))).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"value=b"}


def test_temporary_files_from_killed_insert_are_not_committed(spark, tmp_path, pairs):
    pairs((1, "half-written")).write.parquet(str(tmp_path / "task"))
    shutil.copytree(
        tmp_path / "task",
        tmp_path / "table/_temporary/0/task_202401010000_0001_m_000000",
    )
    table = InsertOnlyTable(spark, str(tmp_path / "table"), ID_VALUE_SCHEMA, ("id",))
    table.insert_missing(pairs((1, "whole")))
    assert read_sorted_rows(table) == [(1, "whole")]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_file_queue_offsets_are_contiguous_across_appends(spark, tmp_path, file_format):
    queue = open_queue(spark, str(tmp_path / "queue"), file_format, may_be_new=True)
    messages = spark.range(200).selectExpr(
        "binary(string(id % 150)) record_value", "timestamp_seconds(id) record_ts"
    )
    queue.append(messages)
    queue.append(messages)
    records = queue.read()
    assert records.select("record_partition", "record_offset").distinct().count() == 400
    assert (
        offset_gaps(records).isEmpty()
        and records.filter("record_key IS NOT NULL").isEmpty()
    )


def test_append_scans_queue_only_after_crash(spark, tmp_path, monkeypatch):
    queue = replace(
        open_queue(spark, str(tmp_path / "queue"), may_be_new=True), partitions=3
    )
    scans = []
    original_read = type(queue).read
    monkeypatch.setattr(
        type(queue), "read", lambda self: scans.append(self) or original_read(self)
    )
    messages = spark.range(20).selectExpr(
        "binary(string(id)) record_value", "timestamp_seconds(id) record_ts"
    )
    queue.append(messages)
    with stopping_after(1):
        queue.append(messages)
    assert not scans
    queue.append(messages)
    queue.append(messages)
    assert len(scans) == 1
    positions = sorted(
        original_read(queue).select("record_partition", "record_offset").collect()
    )
    assert positions == [
        (partition, offset)
        for partition, end in enumerate([28, 28, 24])
        for offset in range(end)
    ]


def test_open_queue_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_queue(spark, str(tmp_path / "absent"))


def test_kafka_queue_reads_from_earliest_offset_and_writes_without_keys(
    spark, tmp_path
):
    timestamp = NOW

    class EchoReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield None, json.dumps(self.options).encode(), self.options[
                "subscribe"
            ], 3, 2**40, timestamp, 0

        def write(self, rows):
            for row in rows:
                (tmp_path / self.options["topic"]).write_text(
                    f"{list(row.asDict())} {row.value.decode()}"
                )
            return WriterCommitMessage()

    class StandInBroker(DataSource):
        """Fake data source that uses the Kafka connector's schema and echoes its options as the record value."""

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return EchoReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return EchoReaderWriter(self.options)

    spark.dataSource.register(StandInBroker)
    sasl_options = sasl_plain_options("broker.invalid:9093", "user", 'made"up')
    queue = replace(
        open_queue(spark, "letters", "kafka", sasl_options), format="StandInBroker"
    )
    assert sorted(queue.read().dtypes) == sorted(
        spark.createDataFrame([], schemas.QUEUE_RECORDS_SCHEMA).dtypes
    )
    assert (
        queue.read_stream().isStreaming
        and queue.read_stream().dtypes == queue.read().dtypes
    )
    options = json.loads(queue.read().first().record_value)
    assert (options["startingoffsets"], options["failondataloss"]) == (
        "earliest",
        "false",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="user" password="made\"up";'
    )
    assert "made" not in repr(queue)

    queue.append(
        spark.createDataFrame(
            [(b"{}", NOW)], "record_value binary, record_ts timestamp"
        )
    )
    assert (tmp_path / "letters").read_text() == "['value'] {}"


def test_json_lines_log_matches_parquet_log(spark, odd_dir, tmp_path):
    parquet_df = Log(
        spark, f"{odd_dir}/lead_submissions.parquet", schemas.LEAD_SUBMISSIONS_SCHEMA
    ).read()
    lines = [
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
        for row in collect_rows(parquet_df)
    ]
    (tmp_path / "log.json").write_text("\n".join(lines))
    log = Log(spark, str(tmp_path), schemas.LEAD_SUBMISSIONS_SCHEMA, "json")
    assert_same_rows(log.read(), collect_rows(parquet_df))

    (tmp_path / "cut.json").write_text(lines[0][:20])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        log.read().collect()


def test_http_endpoint_sends_each_request_once_and_records_failures(spark, tmp_path):
    def transport(request, timeout):
        metadata = {
            "url": request.full_url,
            "method": request.method,
            "timeout": timeout,
            **request.headers,
        }
        with open(tmp_path / "calls", "a") as log_file:
            log_file.write(
                json.dumps({**metadata, "body": request.data.decode()}) + "\n"
            )
        failures = {
            b"slow": urllib.error.URLError(TimeoutError("timed out")),
            b"cut": ConnectionResetError("reset"),
            b"bug": KeyError("bug"),
        }
        if request.data in failures:
            raise failures[request.data]
        return 422, b"bad \xff " + request.data

    bodies = ["<caf\xe9 />", "slow", "cut", "bug"]
    rows = [(seq, NOW, body) for seq, body in enumerate(bodies)]
    requests_df = spark.createDataFrame(
        rows[::-1], "seq long, received_at timestamp, body string"
    )
    form = replace(
        build_delivery_form(DeliverySettings("user", "made-up", timeout_seconds=1)),
        query_string="flag=true",
    )
    endpoint = endpoints.HttpEndpoint(
        "https://leads.invalid/in?code=1", tasks=1, threads=1, transport=transport
    )
    responses_df = endpoint.post(requests_df, requests_df.body, form).orderBy("seq")
    responses_df = responses_df.select("status_code", "error_kind", "response_body")

    codes_and_errors = [row[:2] for row in responses_df.collect()]
    assert codes_and_errors == [
        (422, None),
        (None, "timeout"),
        (None, "transport"),
        (None, "other"),
    ]
    assert (
        responses_df.first().response_body
        == "bad \N{REPLACEMENT CHARACTER} <caf\xe9 />"
    )
    logged_calls = [
        json.loads(line) for line in (tmp_path / "calls").read_text().splitlines()
    ]
    assert [call.pop("body") for call in logged_calls] == bodies
    assert len({call.pop("Idempotency-key") for call in logged_calls}) == 4
    assert logged_calls[0] == {
        "url": "https://leads.invalid/in?code=1&flag=true",
        "method": "POST",
        "timeout": 5,
        "Content-type": "application/xml",
        "Authorization": "Basic dXNlcjptYWRlLXVw",
    }


def test_retried_task_resends_requests_with_same_idempotency_keys(spark, tmp_path):
    def transport(request, timeout):
        with open(tmp_path / "calls", "a") as log_file:
            log_file.write(
                f"{request.data.decode()} {request.headers['Idempotency-key']}\n"
            )
        if request.data == b"7" and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return 100, b""

    df = spark.range(20).selectExpr("id AS seq", "timestamp_seconds(id) AS received_at")
    endpoint = endpoints.HttpEndpoint(
        "https://leads.invalid/", tasks=3, threads=1, transport=transport
    )
    responses_df = endpoint.post(
        df,
        expr("string(seq)"),
        build_delivery_form(DeliverySettings("user", "made-up")),
    )
    assert sorted(
        row.seq for row in responses_df.filter("status_code = 100").collect()
    ) == list(range(20))
    logged_calls = (tmp_path / "calls").read_text().splitlines()
    assert len(set(logged_calls)) == 20 < len(logged_calls) <= 28


@pytest.fixture
def opened(monkeypatch):
    """Replace HTTP connections with fakes that use the request body as the response status, and track them."""
    connections = []

    class FakeConnection:
        sock = tunnel = None

        def __init__(self, address, **options):
            self.address = address
            self.options = options
            self.targets = []
            self.closings = 0
            connections.append(self)

        def request(self, method, target, body, headers):
            self.targets.append(target)
            self.status = int(body)

        def getresponse(self):
            return SimpleNamespace(status=self.status, read=lambda: b"text")

        def set_tunnel(self, address, headers):
            self.tunnel = address, headers

        def close(self):
            self.closings += 1

    monkeypatch.setattr(http.client, "HTTPConnection", FakeConnection)
    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    return connections


@pytest.mark.parametrize("status", [302, 525])
def test_default_transport_returns_status_unchanged(opened, status):
    request = urllib.request.Request("http://leads.invalid/in?code=1", b"%d" % status)
    assert ConnectionPool(request.full_url)(request, 5) == (status, b"text")
    assert [conn.targets for conn in opened] == [["/in?code=1"]]


def test_task_shares_tls_context_and_opens_one_connection_per_thread(
    opened, monkeypatch
):
    contexts = iter(["the only context"])
    monkeypatch.setattr(ssl, "create_default_context", lambda: next(contexts))
    call = {
        "_call_key": "k",
        "query_string": "",
        "content_type": "text/plain",
        "timeout_seconds": 5,
    }
    batch = pa.RecordBatch.from_pylist(
        [{**call, "request_body": body} for body in ["200"] * 40 + ["broken"]]
    )
    results = list(
        endpoints.HttpEndpoint("https://leads.invalid", threads=3).post_batches(
            None, [batch, batch]
        )
    )
    assert [result["status_code"].to_pylist() for result in results] == [
        [200] * 40 + [None]
    ] * 2
    assert len(opened) <= 3 and {conn.options["context"] for conn in opened} == {
        "the only context"
    }
    assert sum(conn.closings for conn in opened) == 2 + len(opened)


def test_default_transport_tunnels_through_proxy(opened, monkeypatch):
    monkeypatch.setattr(
        urllib.request,
        "getproxies",
        lambda: {"https": "http://user:made-up@proxy.invalid:3128"},
    )
    ConnectionPool("https://leads.invalid/")(
        urllib.request.Request("https://leads.invalid/", b"200"), 5
    )
    headers = {"Proxy-Authorization": "Basic dXNlcjptYWRlLXVw"}
    assert [(conn.address, conn.tunnel) for conn in opened] == [
        ("proxy.invalid:3128", ("leads.invalid", headers))
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
