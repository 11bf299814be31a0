"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import pytest

from leadflow.queries import downstream, retries, submissions, tokens
from leadflow.reports import capacity
from tests.support.by_hand import get_reference_results, non_null_values, group_by
from tests.support.rows import collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_quantile(
    estimate, values: list, quantile: float, slack: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + slack) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - slack) * len(values) - 1
    )


def assert_heavy_hitters(rows: list[dict], counts: Counter) -> None:
    total = counts.total()
    reported_ips = {row["ip"] for row in rows}
    assert {ip for ip in counts if counts[ip] >= total / 1000} <= reported_ips
    for row in rows:
        assert row["total"] == total and counts[row["ip"]] >= total / 2000
        assert abs(row["estimated_submissions"] - counts[row["ip"]]) <= total / 2000


def test_active_clients(spark, data_dir):
    by_date = group_by(
        get_reference_results(data_dir).valid_requests,
        lambda row: row["received_at"].date(),
    )
    rows = collect_rows(tokens.approx_active_clients(spark, data_dir))
    assert {row["received_date"]: row["requests"] for row in rows} == {
        day: len(by_date[day]) for day in by_date
    }
    for row in rows:
        for column, window_days in {"daily_ips": 1, "weekly_ips": 7}.items():
            ips = {
                record["ip"]
                for lag in range(window_days)
                for record in by_date[row["received_date"] - timedelta(lag)]
            }
            assert row[column] == pytest.approx(len(ips), rel=0.05, abs=2)


def test_active_clients_when_cardinality_exceeds_sketch_size(spark):
    requests_df = spark.range(800_000).selectExpr(
        "timestamp_seconds(id * 0.864) received_at", "string(id % 250000) ip"
    )
    rows = capacity.active_clients(requests_df).orderBy("received_date").collect()
    assert [row.daily_ips for row in rows] == pytest.approx([100_000] * 8, rel=0.05)
    assert [row.weekly_ips for row in rows] == pytest.approx(
        [100_000, 200_000] + [250_000] * 6, rel=0.05
    )


def test_heavy_clients(spark, data_dir):
    counts = Counter(
        row["ip"] for row in get_reference_results(data_dir).submissions if row["ip"]
    )
    assert_heavy_hitters(
        collect_rows(submissions.approx_heavy_clients(spark, data_dir)), counts
    )


def test_heavy_clients_with_high_cardinality(spark):
    ip_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('mid-', floor(sqrt(id / 2))) ELSE string(id) END AS ip"
    ips_df = spark.range(600_000, numPartitions=12).selectExpr(ip_expr)
    counts = Counter(ips_df.toArrow()["ip"].to_pylist())
    assert set(capacity.heavy_clients(ips_df).collect()) == {
        (ip, n, 600_000) for ip, n in counts.items() if n >= 600
    }


def test_delivery_latency(spark, data_dir):
    timed_outcomes = [
        row
        for row in get_reference_results(data_dir).delivery_outcomes
        if row["elapsed_ms"] is not None
    ]
    groups = group_by(
        timed_outcomes, lambda row: (row["finished_at"].date(), row["delivered"])
    )
    for row in collect_rows(downstream.approx_delivery_latency(spark, data_dir)):
        durations = non_null_values(
            groups.pop((row["finished_date"], row["delivered"])), "elapsed_ms"
        )
        assert (row["calls"], row["max_ms"]) == (len(durations), max(durations))
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"p{percentile}_ms"], durations, percentile / 100, slack=0.005
            )
    assert not groups


def test_recovery_time(spark, data_dir):
    reference = get_reference_results(data_dir)
    successes = group_by(
        (
            row
            for row in reference.retry_outcomes
            if row["last_retry_status"] == "Success"
        ),
        "request_id",
    )
    recovered = [
        row for row in reference.latest_payloads if row["request_id"] in successes
    ]
    by_source = group_by(recovered, lambda row: row["lead_source"] or "")

    def get_recovery_seconds(request: dict) -> int:
        recovered_at = min(
            non_null_values(successes[request["request_id"]], "responded_at")
        )
        return max(
            (recovered_at - request["first_queued_at"]) // timedelta(seconds=1), 0
        )

    for row in collect_rows(retries.approx_recovery_time(spark, data_dir)):
        durations = list(map(get_recovery_seconds, by_source.pop(row["lead_source"])))
        assert row["recovered"] == len(durations)
        for percentile in (50, 90):
            assert_approx_quantile(
                row[f"p{percentile}_seconds"], durations, percentile / 100, slack=0.01
            )
    assert not by_source
