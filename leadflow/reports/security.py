"""Reports on auth bypasses, token sharing and replays. ``verdicts`` holds submissions with their auth results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from leadflow.functions.http_fields import has_query_flag
from leadflow.operators import leads
from leadflow.operators.authentication import with_credentials
from leadflow.operators.components import connected_components
from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.session import materialize, new_work_folder
from leadflow.settings import RETRY_FLAG


def bypass_audit(
    submissions: DataFrame, envelopes: DataFrame, retry_flag: str = RETRY_FLAG
) -> DataFrame:
    """Count retry-flagged submissions per remote address, and how many had no previously queued lead."""
    flagged = submissions.filter(has_query_flag(col("query_string"), retry_flag))
    bypasses = materialize(
        leads.with_lead_key(flagged)
        .select("seq", "received_at", "remote_addr", *leads.LEAD_KEY)
        .distinct()
    )
    queued = envelopes.select("record_ts", *leads.lead_fields())
    first_queued = queued.groupBy(*leads.LEAD_KEY).agg(
        F.min("record_ts").alias("queued_at")
    )
    return (
        salted_lookup(bypasses, first_queued, leads.LEAD_KEY, spread_by="seq")
        .groupBy(expr("coalesce(remote_addr, '') AS remote_addr"))
        .agg(
            count("*").alias("bypasses"),
            expr("count_if((queued_at <= received_at) IS NOT TRUE) AS unbacked"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def token_misuse(verdicts: DataFrame, leases: DataFrame) -> DataFrame:
    """Classify each rejected token by owner as ``own_expired``, ``foreign`` (another client's) or ``unknown``.

    Only leases issued by the time the submission was received are considered.
    """
    rejected = materialize(
        verdicts.filter("verdict IN ('no_live_token', 'token_mismatch')").select(
            "seq", "received_at", "ip", "verdict", "auth_token"
        )
    )
    # The collected list stays small: a token is a hash of its owner's IP and recurs at most once per lifetime.
    leases_by_token = leases.groupBy(col("token").alias("auth_token")).agg(
        expr(
            "collect_list(struct(-unix_micros(issued_at) AS age, ip, issued_at, expires_at)) AS issues"
        )
    )
    owner_expr = """
        coalesce(array_min(filter(issues, lease -> lease.issued_at <= received_at AND lease.ip = ip)),
                 array_min(filter(issues, lease -> lease.issued_at <= received_at)))"""
    return (
        salted_lookup(rejected, leases_by_token, ["auth_token"], spread_by="seq")
        .withColumn("owner", expr(owner_expr))
        .selectExpr(
            "seq",
            "ip",
            "verdict",
            "CASE WHEN owner.ip = ip THEN 'own_expired' WHEN owner IS NULL THEN 'unknown' ELSE 'foreign' END"
            " AS cause",
            "owner.ip AS owner_ip",
            "owner.expires_at AS token_expires_at",
        )
    )


def possible_replays(verdicts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Prefilter verdicts to those whose ``auth_id`` was sent from multiple addresses in ``submissions``.

    IDs are long and mostly unique, so only their hashes are shuffled. Hash collisions can cause
    false positives, but never false negatives.
    """
    id_hash = xxhash64("auth_id")
    by_id_hash = with_credentials(submissions).groupBy(id_hash.alias("id_hash"))
    shared_hashes = by_id_hash.agg(
        expr("min(remote_addr) != max(remote_addr) AS is_shared")
    ).filter("is_shared")
    # Unlike a checkpoint, Parquet gives Spark accurate size statistics for choosing a join strategy.
    spark = submissions.sparkSession
    work_dir = new_work_folder(submissions.sparkSession)
    shared_hashes.select("id_hash").write.parquet(work_dir)
    # Catalyst pushes a subquery filter below the authentication shuffles; a semi join would stay above them.
    return verdicts.filter(
        id_hash.isin(spark.read.schema("id_hash bigint").parquet(work_dir))
    )


def replayed_client_ids(verdicts: DataFrame) -> DataFrame:
    """Find encrypted client IDs sent from multiple addresses. Each ciphertext should be used only once."""
    per_address = (
        verdicts.filter("ip IS NOT NULL")
        .groupBy("auth_id", "ip", "remote_addr")
        .agg(
            count("*").alias("submissions"),
            expr("count_if(verdict = 'ok') AS accepted"),
            expr("min(struct(received_at, seq)) AS first"),
            F.max("received_at").alias("last_at"),
        )
    )
    per_id = per_address.groupBy("auth_id", "ip").agg(
        count("remote_addr").alias("addresses"),
        F.sum("submissions").alias("submissions"),
        F.sum("accepted").alias("accepted"),
        expr(
            "min_by(remote_addr, first) FILTER (WHERE remote_addr IS NOT NULL) AS first_addr"
        ),
        F.min("first.received_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return per_id.filter("addresses > 1")


def token_sharing_groups(misuse: DataFrame) -> DataFrame:
    """Group clients into connected components, where an edge means one client presented the other's token."""
    edges = materialize(
        misuse.filter("cause = 'foreign' AND ip != ''")
        .selectExpr("least(ip, owner_ip) AS low", "greatest(ip, owner_ip) AS high")
        .distinct()
    )
    components = connected_components(edges).toDF("ip", "group_ip")
    with_group_size = with_group_aggregates(
        components, ["group_ip"], count("*").alias("group_size"), spread_by="ip"
    )
    edge_endpoints = edges.selectExpr("explode(array(low, high)) AS ip")
    return with_group_size.join(
        edge_endpoints.groupBy("ip").agg(count("*").alias("neighbours")), "ip"
    )
