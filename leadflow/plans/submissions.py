"""Batch job that implements the lead endpoint over its request log."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from leadflow.functions.clock import utc_date
from leadflow.operators import delivery, envelopes, leads
from leadflow.operators.authentication import IS_ACCEPTED, LeaseLookup, authenticate
from leadflow.plans import dead_letters
from leadflow.plans.sending import iter_chunks
from leadflow.session import materialize
from leadflow.settings import AuthSettings, DeliverySettings
from leadflow.sources.endpoints import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    Endpoint,
    RequestConfig,
    with_request,
)
from leadflow.sources.queues import Queue
from leadflow.sources.tables import InsertOnlyTable, VersionedTable

_ROUTED_SCHEMA = "seq bigint, received_at timestamp, verdict string, route string"

DELIVERIES_SCHEMA = f"{_ROUTED_SCHEMA}, {REQUEST_SCHEMA}, {RESPONSE_SCHEMA}, queue_error string, detail string, lead_json string"

RESPONSES_SCHEMA = f"{_ROUTED_SCHEMA}, http_status int, response_body string, request_id string, received_date date"

_IS_QUEUED = "route = 'dead_lettered'"


def deliver(
    accepted: DataFrame,
    endpoint: Endpoint,
    request_config: RequestConfig,
    success_codes: tuple[int, ...],
) -> DataFrame:
    """Post each accepted submission's ``body`` as XML and add the outcome and route columns."""
    responses = endpoint.post(accepted, leads.lead_xml(col("body")), request_config)
    return delivery.with_route(delivery.with_outcome(responses, success_codes))


class LeadSender:
    """Posts leads downstream as XML and stores each request and its raw response in the ``calls`` table.

    Credentials are sent with every request but are only stored if the settings mark them as public.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        endpoint: Endpoint,
        settings: DeliverySettings,
    ) -> None:
        self.endpoint = endpoint
        self.form = delivery.build_delivery_form(settings)
        self.success_codes = settings.success_codes
        self.calls = VersionedTable(spark, path, DELIVERIES_SCHEMA)

    def send_unsent(self, verdicts: DataFrame, submissions: DataFrame) -> None:
        """Post the accepted submissions that are not yet in the ``calls`` table."""
        unsent = verdicts.filter(IS_ACCEPTED).join(
            self.calls.read(), "seq", "left_anti"
        )
        for _ in self.send(
            materialize(unsent.select("seq", "received_at", "verdict")), submissions
        ):
            pass

    def send(self, verdicts: DataFrame, submissions: DataFrame) -> Iterator[DataFrame]:
        """Post accepted submissions in chunks, yielding each chunk's calls after they are stored.

        ``verdicts`` must already be materialized. Request bodies are not read from the log until this step.
        """
        accepted = verdicts.filter(IS_ACCEPTED).select("seq", "received_at", "verdict")
        lead_json = when(expr(_IS_QUEUED), leads.canonical_json(col("body")))
        for chunk in iter_chunks(
            leads.with_body(accepted, submissions), self.endpoint, self.form
        ):
            routed = deliver(chunk, self.endpoint, self.form, self.success_codes)
            yield self.calls.read_version(
                self.calls.merge(routed.withColumn("lead_json", lead_json))
            )


@dataclass(frozen=True)
class DirectRetryEndpoint:
    """Endpoint that lets the retry job deliver leads directly, without a running lead endpoint.

    Posts each retried lead downstream as XML and returns that XML in ``onward_body``. Responds with 200
    on success, or 525 with the error detail on failure.
    """

    downstream: Endpoint
    settings: DeliverySettings

    @property
    def chunk_size(self) -> int | None:
        return self.downstream.chunk_size

    def post(
        self, calls: DataFrame, body: Column, request_config: RequestConfig
    ) -> DataFrame:
        downstream_config = replace(
            delivery.build_delivery_form(self.settings),
            key=request_config.key,
            order=request_config.order,
        )
        bypass_calls = calls.withColumns({"body": body, "verdict": lit("bypass")})
        routed = deliver(
            bypass_calls,
            self.downstream,
            downstream_config,
            self.settings.success_codes,
        )
        responses = delivery.with_client_response(routed).selectExpr(
            *calls.drop("request_body").columns,
            "body",
            "request_body AS onward_body",
            "http_status AS status_code",
            "response_body",
            "string(NULL) AS error_kind",
        )
        return with_request(responses, col("body"), request_config).drop("body")


class SubmissionJob:
    """Authenticates submissions, delivers them as XML, dead-letters failures and writes client responses.

    State is stored in two tables under ``folder``. For each chunk, the job writes ``deliveries``, publishes
    failures to the queue, and writes ``responses`` last. A submission with a response is complete. One with
    only a delivery was left by an interrupted run and is completed without being resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        endpoint: Endpoint,
        queue: Queue,
        auth: AuthSettings,
        downstream: DeliverySettings,
    ) -> None:
        self.queue = queue
        self.auth = auth
        self.courier = LeadSender(spark, f"{folder}/deliveries", endpoint, downstream)
        self.responses = InsertOnlyTable(
            spark, f"{folder}/responses", RESPONSES_SCHEMA, ("seq",), ("received_date",)
        )

    def process(self, submissions: DataFrame, leases: DataFrame | LeaseLookup) -> None:
        """Process every submission that has no response yet."""
        self._complete_stopped_run()
        pending = self.responses.missing(_with_received_date(submissions))
        verdicts = materialize(
            authenticate(pending, leases, self.auth).select(
                "seq", "received_at", "verdict"
            )
        )
        if verdicts.isEmpty():
            return

        rejected = verdicts.filter(f"NOT {IS_ACCEPTED}").withColumn(
            "route", lit("rejected")
        )
        for chunk_index, deliveries in enumerate(
            self.courier.send(verdicts, submissions)
        ):
            dead_letters.publish(
                deliveries.filter(_IS_QUEUED), self.queue, first_try=True
            )
            self._respond(
                deliveries
                if chunk_index
                else deliveries.unionByName(rejected, allowMissingColumns=True)
            )

    def _complete_stopped_run(self) -> None:
        if not (latest_version := self.courier.calls.latest()):
            return
        pending = self.responses.missing(
            _with_received_date(self.courier.calls.read_version(latest_version))
        )
        if not pending.isEmpty():
            dead_letters.publish(pending.filter(_IS_QUEUED), self.queue)
            self._respond(pending)

    def _respond(self, routed: DataFrame) -> None:
        request_id = when(expr(_IS_QUEUED), envelopes.derive_request_id())
        self.responses.append(
            _with_received_date(delivery.with_client_response(routed)).withColumn(
                "request_id", request_id
            )
        )


def _with_received_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("received_date", utc_date("received_at"))
