"""Raw request log maintenance: ingestion of both endpoints' logs into one table, and key rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadflow.functions.clock import utc_date
from leadflow.operators.authentication import rekey_client_ids
from leadflow.sources.logs import deduplicate_log
from leadflow.sources.schemas import LEAD_SUBMISSIONS_SCHEMA
from leadflow.sources.tables import InsertOnlyTable


def request_table(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the deduplicated table of ``auth`` and ``lead`` requests, partitioned by endpoint and UTC date."""
    schema = f"{LEAD_SUBMISSIONS_SCHEMA}, endpoint string, received_date date"
    return InsertOnlyTable(
        spark, path, schema, ("seq", "endpoint"), ("endpoint", "received_date")
    )


def ingest(
    table: InsertOnlyTable, auth_requests_df: DataFrame, submissions_df: DataFrame
) -> None:
    """Load a batch of both logs, skipping duplicates. Late rows go to the partition for their ``received_at`` date."""
    leads_df = submissions_df.withColumn("endpoint", lit("lead"))
    requests_df = leads_df.unionByName(
        auth_requests_df.withColumn("endpoint", lit("auth")), allowMissingColumns=True
    )
    table.append(
        deduplicate_log(
            table.missing(
                requests_df.withColumn("received_date", utc_date("received_at"))
            )
        )
    )


def write_rekeyed_copy(
    submissions_df: DataFrame, path: str, old_key: bytes, new_key: bytes
) -> None:
    """Copy the submission log to the new directory ``path``, re-encrypting its client ids with ``new_key``."""
    rekey_client_ids(submissions_df, old_key, new_key).write.parquet(path)
