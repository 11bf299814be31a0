"""A stub of the downstream API that simulates direct retries by replaying the service's own logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from leadflow.functions.http_fields import has_query_flag
from leadflow.operators import delivery, leads
from leadflow.operators.skew import salted_lookup
from leadflow.session import materialize
from leadflow.settings import RetryPolicy
from leadflow.sources.endpoints import RequestConfig, with_request


class RecordedRetryDeliveries:
    """Endpoint that responds to a lead's nth attempt with the result of its nth logged retry.

    A call times out if it has no lead key, no matching logged retry or no recorded result.
    """

    chunk_size = None

    def __init__(
        self,
        submissions: DataFrame,
        results: DataFrame,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        retries_df = leads.with_lead_key(
            submissions.filter(has_query_flag(col("query_string"), policy.retry_flag))
        )
        lead_window = Window.partitionBy(*leads.LEAD_KEY).orderBy("received_at", "seq")
        # Spark applies the per-lead row limit before the shuffle, so heavily retried leads stay cheap.
        ranked_df = (
            retries_df.filter(leads.HAS_LEAD_KEY)
            .select("seq", "received_at", *leads.LEAD_KEY)
            .distinct()
            .withColumn("attempt", row_number().over(lead_window))
            .filter(col("attempt") <= policy.max_attempts)
        )
        responses_df = ranked_df.join(delivery.get_recorded_responses(results), "seq")
        response = struct("status_code", "response_body", "error_kind").alias("answer")
        self.answers = materialize(
            responses_df.select(*leads.LEAD_KEY, "attempt", response)
        )

    def post(
        self, calls_df: DataFrame, body: Column, config: RequestConfig
    ) -> DataFrame:
        keyed_df = materialize(leads.with_lead_key(calls_df))
        responses_df = salted_lookup(
            keyed_df, self.answers, [*leads.LEAD_KEY, "attempt"], spread_by="request_id"
        ).selectExpr(
            *calls_df.columns,
            "answer.status_code",
            "answer.response_body",
            "IF(answer IS NULL, 'timeout', answer.error_kind) AS error_kind",
        )
        return with_request(responses_df, body, config)
