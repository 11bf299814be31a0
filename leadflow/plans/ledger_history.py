"""SCD Type 2 history of the ledger: every version of each row with its validity interval."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from leadflow.sources.tables import VersionedTable

HISTORY_SCHEMA = (
    "request_id string, version_no int, change_kind string, retry_count int, last_retry_status string, "
    "last_response string, valid_from timestamp, valid_to timestamp"
)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the history table. A null ``valid_to`` marks a request's current ledger row."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, key=("request_id", "version_no"))


def sync_history(history: VersionedTable, ledger: VersionedTable) -> None:
    """Apply unprocessed ledger versions to the history table in commit order.

    Each history commit is labelled with its source ledger version number, so the sync is
    idempotent and safe to rerun after an interruption.
    """
    last_synced = next(
        (int(version.label) for version in history.versions() if version.label), 0
    )
    for version in sorted(
        takewhile(lambda version: version.number > last_synced, ledger.versions())
    ):
        if version.kind in ("snapshot", "changes"):
            kind_sql = (
                "'existing'"
                if version.kind == "snapshot"
                else "IF(last_retry_status = '', 'registered', 'attempt')"
            )
            upserts_df = ledger.read_version(version).withColumn("removed", lit(False))
            changes_df = upserts_df.union(
                ledger.read_version(version, deleted=True).withColumn(
                    "removed", lit(True)
                )
            )
            history.merge(
                _build_scd2_updates(
                    history.read_matching(changes_df), changes_df, kind_sql
                ),
                str(version.number),
            )


def _build_scd2_updates(
    history_df: DataFrame, changes_df: DataFrame, kind_sql: str
) -> DataFrame:
    """Close each changed row's current version and add a new one unless the row was ``removed``.

    Version numbering continues if a deleted request is registered again.
    """
    latest_df = history_df.groupBy("request_id").agg(
        max_by(struct("*"), "version_no").alias("old")
    )
    new_version_sql = f"""
        struct(request_id, coalesce(old.version_no, 0) + 1 AS version_no,
               {kind_sql} AS change_kind, retry_count, last_retry_status, last_response,
               updated_ts AS valid_from, timestamp(NULL) AS valid_to)"""
    closed_version = when(
        isnull("old.valid_to"), col("old").withField("valid_to", col("updated_ts"))
    )
    versions = array_compact(
        array(closed_version, when(~col("removed"), expr(new_version_sql)))
    )
    return changes_df.join(latest_df, "request_id", "left").select(inline(versions))
