"""Endpoints that leads are posted to: a live HTTP endpoint, or a table of recorded responses."""

from __future__ import annotations

import http.client
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, sha2, struct, to_json
from pyspark.sql.types import StructType

from leadflow.session import materialize
from leadflow.sources.connections import ConnectionPool

REQUEST_SCHEMA = "query_string string, content_type string, auth_header string, timeout_seconds int, request_body string"
RESPONSE_SCHEMA = "status_code int, response_body string, error_kind string"
_SENT_COLUMNS = [
    "_call_key",
    "query_string",
    "content_type",
    "timeout_seconds",
    "request_body",
]
_ARROW_RESPONSE_TYPES = {
    "status_code": pa.int32(),
    "response_body": pa.string(),
    "error_kind": pa.string(),
}

# Sends one request with a timeout in seconds and returns the response status and body.
Transport = Callable[[urllib.request.Request, float], tuple[int, bytes]]


@dataclass(frozen=True)
class RequestConfig:
    """Settings shared by all requests in a job.

    ``key`` lists the columns that identify a request, and ``order`` the columns that set the send order.
    ``auth_header`` is sent with every request, but appears in the output only if ``is_public`` is set.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    content_type: str
    timeout_seconds: int
    query_string: str | None = None
    auth_header: str | None = field(default=None, repr=False)
    is_public: bool = False


class Endpoint(Protocol):
    """Interface for an endpoint that accepts POST requests.

    Jobs send at most ``chunk_size`` requests before persisting the responses, or all at once if it is None.
    """

    chunk_size: int | None

    def post(self, df: DataFrame, body: Column, config: RequestConfig) -> DataFrame:
        """Send ``body`` once per row and add the ``REQUEST_SCHEMA`` and ``RESPONSE_SCHEMA`` columns.

        The body is a column expression so that it can be built after the shuffle.
        Failed requests are not retried and do not raise: ``error_kind`` is set to ``timeout``,
        ``transport`` or ``other``, and ``response_body`` holds the error message.
        """


def with_request(df: DataFrame, body: Column, config: RequestConfig) -> DataFrame:
    """Add the ``REQUEST_SCHEMA`` columns, which describe the request sent for each row."""
    return df.withColumns(
        {
            "query_string": lit(config.query_string).cast("string"),
            "content_type": lit(config.content_type),
            "auth_header": lit(config.auth_header if config.is_public else None).cast(
                "string"
            ),
            "timeout_seconds": lit(config.timeout_seconds),
            "request_body": body,
        }
    )


def with_recorded_responses(
    df: DataFrame, responses_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Left join each request to its single row in ``responses_df``. Unmatched requests count as timeouts."""
    return (
        df.join(
            responses_df.withColumn("_answered", lit(True)), list(join_keys), "left"
        )
        .withColumn("error_kind", expr("IF(_answered, error_kind, 'timeout')"))
        .drop("_answered")
    )


@dataclass(frozen=True)
class RecordedEndpoint:
    """Serves responses from a table with one row per request, for replays and dry runs. Opens no connections."""

    answers: DataFrame
    chunk_size: int | None = None

    def post(self, df: DataFrame, body: Column, config: RequestConfig) -> DataFrame:
        return with_request(
            with_recorded_responses(df, self.answers, config.key), body, config
        )


@dataclass(frozen=True)
class HttpEndpoint:
    """A live endpoint, called from the executors with at most ``tasks * threads`` concurrent requests.

    Jobs persist the responses after every ``chunk_size`` requests, so a restart resends at most one chunk
    and task size stays bounded. Within a chunk, each task checkpoints the responses it receives, so
    losing an executor does not resend the requests of completed tasks. Every request carries an
    ``Idempotency-Key`` header so that the receiver can detect duplicates.
    """

    url: str
    tasks: int | None = None
    threads: int = 8
    chunk_size: int = 50_000
    transport: Transport | None = None

    def __post_init__(self) -> None:
        if not self.url.startswith(("http://", "https://")):
            raise ValueError("the endpoint must be an http or https URL")
        if self.chunk_size < 1:
            raise ValueError("the chunk size must be positive")

    def post(self, df: DataFrame, body: Column, config: RequestConfig) -> DataFrame:
        num_tasks = self.tasks or df.sparkSession.sparkContext.defaultParallelism
        requests_df = with_request(
            df.repartition(num_tasks, *config.key).sortWithinPartitions(*config.order),
            body,
            config,
        )
        schema = StructType([*requests_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
        keyed_df = requests_df.withColumn(
            "_call_key", sha2(to_json(struct(*config.key)), 256)
        )
        return materialize(
            keyed_df.mapInArrow(partial(self.post_batches, config.auth_header), schema)
        )

    def post_batches(
        self, auth_header: str | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send the request for each row of a partition, reusing connections for the lifetime of the task."""
        transport_context = (
            nullcontext(self.transport)
            if self.transport
            else closing(ConnectionPool(self.url))
        )
        with transport_context as transport, ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                requests = batch.select(_SENT_COLUMNS)
                responses = list(
                    pool.map(
                        partial(self._post_one, transport, auth_header),
                        requests.to_pylist(),
                    )
                )
                batch = batch.drop_columns("_call_key")
                for index, (name, arrow_type) in enumerate(
                    _ARROW_RESPONSE_TYPES.items()
                ):
                    batch = batch.append_column(
                        name,
                        pa.array(
                            [response[index] for response in responses], arrow_type
                        ),
                    )
                yield batch

    def _post_one(
        self, send: Transport, auth_header: str | None, row: dict
    ) -> tuple[int | None, str, str | None]:
        url = self.url
        if row["query_string"]:
            url += ("&" if "?" in url else "?") + row["query_string"]
        headers = {
            "Content-Type": row["content_type"],
            "Idempotency-Key": row["_call_key"],
        }
        if auth_header:
            headers["Authorization"] = auth_header
        try:
            request = urllib.request.Request(
                url, row["request_body"].encode(), headers, method="POST"
            )
            status, response_body = send(request, row["timeout_seconds"])
        except Exception as error:
            return None, str(error), _error_kind(error)
        return status, response_body.decode(errors="replace"), None


def _error_kind(error: Exception) -> str:
    if isinstance(error, TimeoutError) or isinstance(
        getattr(error, "reason", None), TimeoutError
    ):
        return "timeout"
    return (
        "transport"
        if isinstance(error, OSError | http.client.HTTPException)
        else "other"
    )
