"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from leadflow.operators import leads, lookups
from leadflow.operators.leases import with_active_lease
from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.queries import downstream, queue, retries, security, submissions
from leadflow.queries.catalog import all_queries
from leadflow.queries.recording import Recording
from leadflow.sources.queues import FileQueue
from leadflow.sources.tables import VersionedTable
from tests.support.faults import count_input_rows, count_shuffled_rows


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salting_distributes_hot_key_across_partitions(spark, unmerged_shuffles):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counts = skewed_df.groupBy("key").count()
    assert get_largest_partition_fraction(skewed_df.join(counts, "key")) > 1 / 3
    assert (
        get_largest_partition_fraction(
            salted_lookup(skewed_df, counts, ["key"], spread_by="id", how="inner")
        )
        < 0.1
    )
    assert (
        get_largest_partition_fraction(
            with_group_aggregates(skewed_df, ["key"], count("*"), spread_by="id")
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "query", [submissions.normalize_lead_json, submissions.leads_to_xml]
)
def test_aggregates_output_body_column_once(spark, odd_dir, query, capsys):
    query(spark, odd_dir).explain("extended")
    outputs = re.findall(r"HashAggregate.*output=\[(.*)\]", capsys.readouterr().out)
    assert {output.count("body#") for output in outputs} == {1}


def test_lease_join_splits_single_day_client_burst_across_partitions(
    spark, unmerged_shuffles, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    requests_df = spark.range(60_000, numPartitions=24).selectExpr(
        "xxhash64(id) AS seq",
        "timestamp_seconds(id) AS received_at",
        "string(IF(id % 2 = 0, 0, id % 999)) AS ip",
    )
    leases_df = spark.range(999).selectExpr(
        "string(id) AS ip",
        "timestamp_seconds(id) AS issued_at",
        "timestamp_seconds(id + 86400) AS expires_at",
    )
    assert (
        get_largest_partition_fraction(with_active_lease(requests_df, leases_df)) < 0.1
    )


@pytest.mark.parametrize(
    "name",
    [
        "auth_verdicts",
        "lead_journeys",
        "dead_letter_reconciliation",
        "live_lease_peaks",
        "queue_offset_gaps",
        "ledger_audit",
    ],
)
def test_plan_has_no_keyless_joins_or_unpartitioned_windows(
    spark, sample_dir, capsys, name
):
    plan = get_final_plan(all_queries()[name](spark, sample_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Stage.*\n.*Exchange SinglePartition", plan)


def test_auth_verdicts_prunes_body_column_from_scan(spark, sample_dir, capsys):
    plan = get_final_plan(submissions.auth_verdicts(spark, sample_dir), capsys)
    assert re.findall(
        r"FileScan parquet \[.*headers.*?\]", re.sub(r"#\d+L?", "", plan)
    )[0].startswith("FileScan parquet [seq,received_at,query_string,headers]")


def test_queue_is_scanned_and_parsed_once_per_run(spark, sample_dir, capsys):
    plan = get_final_plan(retries.run_summary(spark, sample_dir), capsys)
    assert len(re.findall(r"FileScan parquet \[record_", plan)) == 1
    assert (
        get_final_plan(queue.valid_envelopes(spark, sample_dir), capsys).count(
            "from_json(StructField"
        )
        == 1
    )


def test_filters_do_not_duplicate_request_parsing_or_decryption(
    spark, sample_dir, capsys
):
    plan = get_final_plan(security.replayed_client_ids(spark, sample_dir), capsys)
    assert (plan.count("ArrowEvalPython"), plan.count("aesDecrypt")) == (1, 1)


def test_conversion_udf_runs_once_per_lead(spark, sample_dir, capsys):
    assert (
        get_final_plan(submissions.leads_to_xml(spark, sample_dir), capsys).count(
            "convert_documents("
        )
        == 1
    )


@pytest.mark.parametrize("limit", [lookups.MAX_BROADCAST_BYTES, 0])
def test_only_matching_bodies_are_shuffled_when_keys_fit_broadcast_limit(
    spark, sample_dir, unmerged_shuffles, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    log_df = Recording(spark, sample_dir).lead_submissions.read()
    keys_df = spark.createDataFrame(log_df.select("seq").distinct().take(10))
    matches = []
    shuffled_count = count_shuffled_rows(
        spark, lambda: matches.extend(leads.with_body(keys_df, log_df).collect())
    )
    assert len(matches) == 10 and (shuffled_count < 50) == (limit > 0)


def test_key_lookup_does_not_shuffle_snapshot_or_changes(
    spark, unmerged_shuffles, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id long, value string", ("id",))
    table.replace(spark.range(20_000).withColumn("value", lit("old")))
    for value in ("newer", "newest"):
        table.merge(spark.range(0, 20_000, 2).withColumn("value", lit(value)))
    matches = []
    assert (
        count_shuffled_rows(
            spark, lambda: matches.extend(table.read_matching(spark.range(3)).collect())
        )
        < 50
    )
    assert sorted(matches) == [(0, "newest"), (1, "old"), (2, "newest")]


def test_queue_append_reads_input_once(spark, sample_dir, tmp_path):
    messages_df = Recording(spark, sample_dir).dead_letters.read()
    topic = FileQueue(spark, str(tmp_path / "queue"))
    assert (
        count_input_rows(spark, lambda: topic.append(messages_df))
        == messages_df.count()
        == topic.read().count()
    )


def test_routing_shuffles_each_log_by_seq_once_and_deduplicates_without_sort(
    spark, sample_dir, capsys
):
    plan = get_final_plan(submissions.intake_funnel(spark, sample_dir), capsys)
    assert len(re.findall(r"Exchange hashpartitioning\(seq#\d+L, \d+\)", plan)) == 2
    assert "SortAggregate" not in plan and "REPARTITION_BY_NUM" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, capsys):
    assert "TakeOrderedAndProject" in get_final_plan(
        retries.recent_requests(spark, sample_dir), capsys
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(downstream.top_failure_reasons(spark, sample_dir), capsys),
    )
