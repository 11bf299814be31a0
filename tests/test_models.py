"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from collections import Counter
from hashlib import md5
from itertools import combinations, count
from statistics import fmean

import pytest
from pyspark.sql.functions import col, desc, timestamp_seconds, when

from leadflow.functions.clock import DAY, HOUR
from leadflow.models import (
    caller_anomalies,
    classifier,
    failure_families,
    lead_refusal,
    retry_success,
)
from leadflow.models.volume_forecast import forecast_hours
from leadflow.queries import models
from leadflow.queries.recording import LAST_WEEK, NOW, Recording
from tests.support.by_hand import (
    get_reference_results,
    non_null_values,
    group_by,
    truncate_to_hour,
)
from tests.support.rows import assert_same, assert_same_rows, collect_rows


def area_under_roc(rows: list[dict], label_col: str, probability_col: str) -> float:
    positives, negatives = (
        [row[probability_col] for row in rows if row[label_col] is label]
        for label in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def squared_error(rows: list[dict], label_col: str, predict) -> float:
    return fmean((row[label_col] - predict(row)) ** 2 for row in rows)


def retry_examples(data_dir: str) -> dict[bool, list[dict]]:
    examples = [
        {**row, "succeeded": row["last_retry_status"] == "Success"}
        for row in get_reference_results(data_dir).retry_outcomes
    ]
    return group_by(examples, lambda row: row["responded_at"] >= NOW)


def refusal_examples(data_dir: str) -> dict[bool, list[dict]]:
    reference = get_reference_results(data_dir)
    status_codes = {
        row["seq"]: row["status_code"]
        for row in reference.delivery_outcomes
        if row["error_kind"] is None
    }
    eligible = [
        row
        for row in reference.submissions
        if not row["is_retry"] and status_codes.get(row["seq"], 500) < 500
    ]
    examples = [
        {**row, "refused": status_codes[row["seq"]] in (400, 422)} for row in eligible
    ]
    return group_by(examples, lambda row: row["received_at"] >= LAST_WEEK)


def test_retry_model_predicts_success_without_leakage(spark, sample_dir, tmp_path):
    rows = collect_rows(models.retry_success_model(spark, sample_dir))
    examples = retry_examples(sample_dir)
    assert_same(rows, examples[True], ["request_id", "attempt", "succeeded"])
    assert area_under_roc(rows, "succeeded", "success_probability") >= 0.68
    base_rate = fmean(non_null_values(examples[False], "succeeded"))
    mse = squared_error(rows, "succeeded", lambda row: row["success_probability"])
    assert mse <= 0.95 * squared_error(rows, "succeeded", lambda row: base_rate)

    dataset = Recording(spark, sample_dir)
    is_last_held_out = (col("responded_at") >= NOW) & (col("attempt") == 4)
    overrides = {
        "last_retry_status": "Success",
        "outcome_code": 200,
        "response_body": "",
    }
    perturbed_df = dataset.retry_outcomes().withColumns(
        {
            name: when(is_last_held_out, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    rescored_df = retry_success.train_and_test(
        perturbed_df.repartition(7), dataset.payloads(), NOW, str(tmp_path)
    )
    assert_same_rows(rescored_df.drop("succeeded"), rows)


def test_saved_model_predicts_refusals_from_body(spark, sample_dir, tmp_path):
    dataset = Recording(spark, sample_dir)
    examples = refusal_examples(sample_dir)
    submissions_df = dataset.lead_submissions.read()
    rows = collect_rows(
        lead_refusal.train_and_test(
            submissions_df, dataset.delivery_results.read(), LAST_WEEK, str(tmp_path)
        )
    )
    assert_same(rows, examples[True], ["seq", "refused"])
    auc = area_under_roc(rows, "refused", "refusal_probability")
    mse = squared_error(rows, "refused", lambda row: row["refusal_probability"])
    base_rate = fmean(non_null_values(examples[False], "refused"))
    assert auc >= 0.8 and mse <= 0.8 * squared_error(
        rows, "refused", lambda row: base_rate
    )

    metrics = classifier.load_metrics(spark, str(tmp_path)).first()
    assert metrics.examples == len(rows)
    assert (metrics.area_under_roc, metrics.squared_error) == pytest.approx((auc, mse))
    scored_df = lead_refusal.predict(
        classifier.load(str(tmp_path)), lead_refusal.features(submissions_df)
    )
    probability_by_seq = dict(scored_df.select("seq", "refusal_probability").collect())
    assert all(
        probability_by_seq[row["seq"]] == row["refusal_probability"] for row in rows
    )


@pytest.mark.parametrize("recording", ["odd_dir", "empty_dir"])
def test_every_held_out_example_has_valid_probability(spark, request, recording):
    data_dir = request.getfixturevalue(recording)
    cases = {
        models.retry_success_model: retry_examples,
        models.lead_refusal_model: refusal_examples,
    }
    for query, get_examples in cases.items():
        result_df = query(spark, data_dir)
        rows, (*example_cols, probability_col) = (
            collect_rows(result_df),
            result_df.columns,
        )
        assert_same(rows, get_examples(data_dir)[True], example_cols)
        assert all(0 <= row[probability_col] <= 1 for row in rows)


@pytest.mark.parametrize("recording", ["sample_dir", "odd_dir", "empty_dir"])
def test_forecast_covers_week_and_beats_seasonal_naive_baseline(
    spark, request, recording
):
    data_dir = request.getfixturevalue(recording)
    counts = Counter(
        truncate_to_hour(row["received_at"])
        for row in get_reference_results(data_dir).submissions
        if not row["is_retry"]
    )
    rows = collect_rows(models.submission_volume_forecast(spark, data_dir))
    hour_starts = [LAST_WEEK + hour * HOUR for hour in range(168)]
    assert_same(
        rows,
        [{"hour_start": hour, "actual": counts[hour]} for hour in hour_starts],
        ["hour_start", "actual"],
    )
    assert all(0 <= row["forecast"] < float("inf") for row in rows)
    if recording == "sample_dir":
        baseline_mse = squared_error(
            rows, "actual", lambda row: counts[row["hour_start"] - 7 * DAY]
        )
        assert (
            squared_error(rows, "actual", lambda row: row["forecast"]) ** 0.5
            <= 0.95 * baseline_mse**0.5
        )


def test_forecast_learns_weekly_peak_without_leakage(spark):
    def get_volume(hour: int) -> int:
        return 2 + hour % 24 // 6 + 30 * (hour % 168 == 50)

    arrival_times = [
        NOW + hour * HOUR for hour in range(-504, 0) for _ in range(get_volume(hour))
    ] + [NOW] * 999
    submissions_df = spark.createDataFrame(
        list(enumerate(arrival_times)), "seq bigint, received_at timestamp"
    )
    forecast = [
        row.forecast
        for row in forecast_hours(submissions_df, NOW).orderBy("hour_start").collect()
    ]
    assert forecast == pytest.approx(list(map(get_volume, range(168))), abs=0.01)


def test_forecast_tracks_growth_trend(spark):
    volume_expr = "int((100 + pmod(id, 24) * 5) * pow(1.05, id / 168))"
    arrivals_df = spark.range(-576, 168).selectExpr(
        f"explode(sequence(id * 1000 + 1, id * 1000 + {volume_expr})) seq", "id"
    )
    submissions_df = arrivals_df.withColumn(
        "received_at", timestamp_seconds(col("id") * 3600 + int(NOW.timestamp()))
    )
    rows = forecast_hours(submissions_df, NOW).collect()
    assert [row.forecast for row in rows] == pytest.approx(
        [row.actual for row in rows], rel=0.02
    )


def test_abusive_callers_score_highest_regardless_of_volume(spark):
    # Synthetic callers: business-hours gateways, a high-volume one, low-rate token guessing and overnight auth bypasses.
    def make_calls(address, num_calls, verdict_fn, ip_fn, hour_fn):
        return [
            (address, verdict_fn(n), ip_fn(n), NOW + n % 20 * DAY + hour_fn(n) * HOUR)
            for n in range(num_calls)
        ]

    def make_normal_calls(address, num_calls, hour_offset=0):
        verdicts = ["no_live_token"] + ["ok"] * 8
        return make_calls(
            address,
            num_calls,
            lambda n: verdicts[n % 9],
            lambda n: address,
            lambda n: 6 + (n + hour_offset) % 18,
        )

    rows = [
        row for i in range(60) for row in make_normal_calls(f"gateway-{i}", 10 + i, i)
    ]
    rows += make_normal_calls("large", 3000) + make_normal_calls(None, 5)
    rows += make_calls(
        "guesser",
        40,
        lambda n: "token_mismatch",
        lambda n: f"victim-{n}",
        lambda n: 6 + n % 18,
    )
    rows += make_calls("bypasser", 40, lambda n: "bypass", lambda n: None, lambda n: 3)
    verdicts_df = spark.createDataFrame(
        rows, "remote_addr string, verdict string, ip string, received_at timestamp"
    )
    scores_df = caller_anomalies.score(
        caller_anomalies.build_caller_profiles(verdicts_df)
    )
    ranked = scores_df.orderBy(desc("anomaly_score")).collect()

    assert len(ranked) == 63
    reasons = {row.remote_addr: row.main_reason for row in ranked[:2]}
    assert reasons["guesser"] in ("rejections", "claimed_clients")
    assert reasons["bypasser"] in ("bypasses", "quiet_hours")


@pytest.mark.parametrize("recording", ["sample_dir", "odd_dir", "empty_dir"])
def test_all_callers_are_scored_and_all_failures_are_clustered(
    spark, request, recording
):
    data_dir = request.getfixturevalue(recording)
    reference = get_reference_results(data_dir)
    scores = collect_rows(models.caller_anomaly_scores(spark, data_dir))
    call_counts = Counter(non_null_values(reference.submissions, "remote_addr"))
    assert {row["remote_addr"]: row["submissions"] for row in scores} == call_counts
    assert all(row["anomaly_score"] >= 0 for row in scores)

    clusters = collect_rows(models.failure_message_clusters(spark, data_dir))
    retry_failures = non_null_values(
        reference.retry_outcomes, "last_retry_status"
    ).count("Failure")
    assert sum(non_null_values(clusters, "in_retries")) == retry_failures
    assert sum(
        non_null_values(clusters, "failures")
    ) == retry_failures + non_null_values(
        reference.delivery_outcomes, "delivered"
    ).count(
        False
    )


def test_clusters_message_variants_and_flags_new_clusters(spark):
    # Synthetic failure messages.
    names = [a + b for a in "bcdfg" for b in ("ora", "ilu", "emi", "ash")]
    old_messages = [
        f"lock wait on shard {n} of table {name} took too long"
        for n, name in enumerate(names)
    ]
    old_messages += [
        f"<fault field={name}>required value missing in request</fault>"
        for name in names
    ] + ["", "404"]
    rows = [
        (message, code, NOW - days * DAY, False)
        for message in old_messages
        for days, code in ((30, 200), (9, 503))
    ]
    rows += [
        (f"certificate of host {name} has expired", None, NOW, True)
        for name in names[:3]
    ]
    messages_df = spark.createDataFrame(
        rows, "message string, status_code int, failed_at timestamp, is_retry boolean"
    )
    clusters = failure_families.summarize_families(
        failure_families.cluster_failure_messages(messages_df)
    ).collect()
    assert sorted(
        (row.typical_pattern[:6], row.patterns, row.status_codes, row.is_new)
        for row in clusters
    ) == [
        ("#", 1, "200,503", False),
        ("<fault", 20, "200,503", False),
        ("[200]", 1, "200", False),
        ("[503]", 1, "503", False),
        ("certif", 3, "", True),
        ("lock w", 20, "200,503", False),
    ]


@pytest.mark.parametrize("portions", [{}, {"tile_patterns": 2}], ids=["usual", "tiny"])
def test_clusters_similar_patterns_despite_collisions_in_every_bucket(spark, portions):
    # Synthetic failure messages. One or two words determine a bucket, so each such subset gets a message with a lower ID.
    words = "lock wait on shard of table took long".split()
    similar = [" ".join([*words, suffix]) for suffix in ("today", "again", "twice")]
    min_digest = min(md5(message.encode()).digest() for message in similar)
    dissimilar = []
    for size in (1, 2):
        for subset in combinations(words, size):
            candidates = (" ".join(subset) + "!" * n for n in count())
            dissimilar.append(
                next(
                    message
                    for message in candidates
                    if md5(message.encode()).digest() < min_digest
                )
            )
    rows = [
        (message, 503, NOW - 30 * DAY, False) for message in [*dissimilar, similar[0]]
    ]
    rows += [(message, 503, NOW, True) for message in similar[1:]]
    messages_df = spark.createDataFrame(
        rows, "message string, status_code int, failed_at timestamp, is_retry boolean"
    )
    clusters = failure_families.summarize_families(
        failure_families.cluster_failure_messages(messages_df, **portions)
    ).collect()
    assert sorted((row.patterns, row.is_new) for row in clusters) == [
        (3, False),
        (36, False),
    ]
