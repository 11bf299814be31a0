"""Tests that the CLI runs each job with the supplied options."""

from functools import partial

import pytest

from leadflow import cli
from leadflow.functions.clock import HOUR
from leadflow.plans.ledger_history import history_table
from leadflow.plans.ledger_upkeep import open_ledger
from leadflow.plans.token_issuance import lease_table
from tests.support.by_hand import (
    ACCEPTED_CODES,
    get_reference_results,
    derive_leases,
    route_submission,
)
from tests.support.made_up import KEY, NEXT_KEY
from tests.support.rows import assert_same_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    # The keys and password are dummy test credentials.
    for name, content in {
        "key": KEY + b"\n",
        "next-key": NEXT_KEY,
        "password": b"made-up",
    }.items():
        (tmp_path / name).write_bytes(content)
    options = {
        "auth": f"--auth-log {odd_dir}/auth_requests.parquet",
        "submissions": f"--submission-log {odd_dir}/lead_submissions.parquet",
        "results": f"--result-log {odd_dir}/delivery_results.parquet",
        "queue": f"--queue {odd_dir}/dead_letters.parquet",
        "api": f"--endpoint {odd_dir}/delivery_results.parquet --user test --password-file {tmp_path}/password",
        "answers": f"{odd_dir}/retry_responses.parquet",
        "key": f"--key-file {tmp_path}/key",
        **{
            name: f"--{name} {tmp_path}/{name}"
            for name in ("leases", "ledger", "folder", "output")
        },
    }
    return lambda command: cli.main(command.format(tmp=tmp_path, **options).split())


def test_issue_tokens_accepts_fractional_lifetime(spark, run, odd_dir, tmp_path):
    run("issue-tokens {auth} {leases} {output} --lifetime-hours 0.75")
    expected = derive_leases(get_reference_results(odd_dir).valid_requests, 0.75 * HOUR)
    assert_same_rows(lease_table(spark, f"{tmp_path}/leases").read(), expected)


def test_intake_with_custom_success_codes_feeds_retry_job(
    spark, run, odd_dir, tmp_path, capsys
):
    common_args = "--queue {tmp}/queue {ledger} {folder} --at 2024-02-01"
    run(
        "intake {auth} {submissions} {leases} {key} {api} --success-codes 100,200-299 "
        + common_args
    )
    reference_rows = get_reference_results(odd_dir).process_submissions
    routes = [
        {
            **row,
            "route": route_submission(row["verdict"], row["result"], ACCEPTED_CODES)[0],
        }
        for row in reference_rows
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/folder/responses").select("seq", "route"),
        routes,
    )

    run("retry --endpoint {answers} " + common_args)
    timeout_row = {"retry_count": 1, "last_response": "408: Request timeout"}
    expected_ledger = [
        timeout_row
        for row in routes
        if row["route"] == "dead_lettered" and row["converted"]
    ]
    assert_same_rows(
        open_ledger(spark, f"{tmp_path}/ledger").read().select(*timeout_row),
        expected_ledger,
    )
    assert "attempted" in capsys.readouterr().out


def test_imported_ledger_is_retried_and_exported(spark, run, odd_dir, tmp_path):
    source_df = spark.read.parquet(f"{odd_dir}/retry_ledger.parquet").withColumnRenamed(
        "last_response", "note"
    )
    source_df.write.parquet(f"{tmp_path}/source")
    source_df.union(source_df).write.parquet(f"{tmp_path}/doubled")
    with pytest.raises(ValueError, match="request id of its own"):
        run("import-ledger --source {tmp}/doubled {ledger}")
    run("import-ledger --source {tmp}/source {ledger}")
    with pytest.raises(FileExistsError):
        run("import-ledger --source {tmp}/source {ledger}")

    run("retry {queue} {ledger} {folder} --endpoint {answers} --at 2024-02-01")
    run("show-table --table {tmp}/ledger --copy-to {tmp}/plain")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/plain"),
        get_reference_results(odd_dir).retry_cycle,
    )


def test_retry_direct_sends_xml_to_downstream_api(
    spark, run, odd_dir, tmp_path, monkeypatch
):
    def accept_xml(request, timeout):
        return (
            202 if request.data.startswith(b"<root>") and timeout == 7 else 400
        ), b""

    monkeypatch.setattr(
        cli, "HttpEndpoint", partial(cli.HttpEndpoint, transport=accept_xml)
    )
    api_args = "--endpoint https://api.invalid/ --user test --password-file {tmp}/password --timeout 7 --success-codes 202"
    run("retry-direct {queue} {ledger} {folder} --at 2024-02-01 " + api_args)
    statuses_df = (
        open_ledger(spark, f"{tmp_path}/ledger").read().select("last_retry_status")
    )
    assert_same_rows(
        statuses_df,
        [{"last_retry_status": "Success"}]
        * len(get_reference_results(odd_dir).latest_payloads),
    )


def test_live_endpoint_requires_reachable_success_code(run):
    api_args = (
        "--endpoint https://api.invalid/ --user test --password-file {tmp}/password"
    )
    with pytest.raises(ValueError, match="--success-codes"):
        run(
            "process-submissions {auth} {submissions} {key} --queue {tmp}/queue {folder} "
            + api_args
        )


def test_drain_respects_max_attempts_and_writes_history(spark, run, tmp_path):
    run(
        "drain {queue} {ledger} {folder} --endpoint {answers} --at 2024-02-01 --max-attempts 2 --history {tmp}/history"
    )
    versions_df = (
        history_table(spark, f"{tmp_path}/history")
        .read()
        .select("version_no", "change_kind")
        .distinct()
    )
    assert sorted(versions_df.collect()) == [
        (1, "registered"),
        (2, "attempt"),
        (3, "attempt"),
    ]


OTHER_COMMANDS = {
    "requeue-lost {auth} {submissions} {results} {key} --queue {tmp}/queue": "queue",
    "train-retry-model --response-log {answers} {queue} --cutoff 2024-02-01 {output}": "output/model",
    "train-refusal-model {submissions} {results} --cutoff 2024-01-28 {output}": "output/model",
    "process-submissions {auth} {submissions} {key} {api} --queue {tmp}/queue {folder}": "folder/responses",
    "register {queue} {ledger} --at 2024-02-01T01:00+01:00": "ledger/0000000002_changes_",
    "apply-answers --response-log {answers} {ledger} --at 2024-02-01": "ledger",
    "rebuild-ledger {queue} --response-log {answers} {ledger} --at 2024-02-01": "ledger/0000000001_snapshot_",
    "name-ledger {ledger} --view named_from_the_command_line": "ledger",
    "recover {auth} {submissions} {leases} {key} {api} --queue {tmp}/queue {ledger} {folder} --at 2024-02-01"
    " --max-attempts 1": "folder/attempts",
    "retire {queue} {ledger} {output}": "output",
    "export-exhausted {queue} {ledger} {output}": "output",
    "archive-queue {queue} {output}": "output",
    "quarantine {queue} {output}": "output/reason=malformed",
    "ingest-logs {auth} {submissions} {output}": "output/endpoint=auth",
    "rekey {submissions} {key} --new-key-file {tmp}/next-key {output}": "output",
    "stream-leases {auth} {folder}": "folder/leases",
    "stream-submissions {submissions} {leases} {key} {api} --queue {tmp}/queue {folder} --shipping-delay-hours 1": (
        "folder/parked"
    ),
    "stream-alerts {submissions} {leases} {key} {folder} --shipping-delay-hours 1": "folder/alerts",
    "stream-repeats {submissions} {folder}": "folder/repeats",
    "stream-health {results} {folder} --batch-gb 0.5": "folder/hours",
    "stream-unmatched {submissions} {results} {folder}": "folder/problems",
    "stream-ledger {queue} {ledger} {folder}": "ledger/0000000002_changes_",
    "stream-payloads {queue} {folder}": "folder/payloads",
    "stream-inflow {queue} {folder}": "folder/hours",
}


@pytest.mark.parametrize("line", OTHER_COMMANDS, ids=lambda line: line.split()[0])
def test_command_writes_output_table(run, tmp_path, line):
    run(line)
    assert list((tmp_path / OTHER_COMMANDS[line]).rglob("part-*"))


def test_complete_shipping_delay_requires_lease_table(run):
    with pytest.raises(ValueError, match="no lease table"):
        run(
            "stream-alerts {submissions} {leases} {key} {folder} --shipping-delay-hours complete"
        )


def test_query_prints_or_writes_result(spark, run, odd_dir, tmp_path, capsys):
    run(f"query run_summary {odd_dir}")
    assert "valid_records" in capsys.readouterr().out
    run(f"query run_summary {odd_dir} {{output}}")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output"),
        get_reference_results(odd_dir).run_summary,
    )


@pytest.mark.parametrize(
    "line", ["retry {queue}", "query unknown .", "rekey --key-file {tmp}/absent"]
)
def test_invalid_arguments_print_usage(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "usage:" in capsys.readouterr().err
