"""The dead-letter queue: a Kafka topic, or a directory of files with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from leadflow.operators.ordering import with_row_number
from leadflow.session import materialize
from leadflow.sources import files
from leadflow.sources.schemas import QUEUE_RECORDS_SCHEMA

_KAFKA_COLUMNS = (
    "offset AS record_offset",
    "partition AS record_partition",
    "topic",
    "key AS record_key",
    "value AS record_value",
    "timestamp AS record_ts",
    "timestampType AS record_ts_type",
)


class Queue(Protocol):
    """Interface for a topic whose records follow ``QUEUE_RECORDS_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all records from the earliest to the latest offset. Expired or lost offsets do not raise."""

    def read_stream(self) -> DataFrame:
        """Read the records as a stream, starting from the earliest offset."""

    def append(self, messages_df: DataFrame) -> None:
        """Append one unkeyed record per ``(record_value, record_ts)`` row. Raises if the write fails."""


def open_queue(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    may_be_new: bool = False,
) -> Queue:
    """Open the queue at ``location``, which is a topic for the ``kafka`` format and a directory otherwise.

    Only producers should set ``may_be_new`` to allow a missing directory: to a consumer, a mistyped path
    would look like a fully drained queue.
    """
    if format == "kafka":
        return KafkaQueue(spark, location, format, options or {})
    if not (may_be_new or files.exists(spark, location)):
        raise FileNotFoundError(f"there is no queue at {location}")
    return FileQueue(spark, location, format, options or {})


def sasl_plain_options(servers: str, user: str, password: str) -> dict[str, str]:
    """Build the Kafka options for SASL/PLAIN authentication over TLS."""
    user, password = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (user, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f'{login_module} required username="{user}" password="{password}";',
    }


@dataclass(frozen=True)
class KafkaQueue:
    """A queue backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    topic: str
    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format=self.format, **self._read_options()
        ).selectExpr(*_KAFKA_COLUMNS)

    def read_stream(self) -> DataFrame:
        records_df = self.spark.readStream.load(
            format=self.format, **self._read_options()
        )
        return records_df.selectExpr(*_KAFKA_COLUMNS)

    def append(self, messages_df: DataFrame) -> None:
        values_df = messages_df.selectExpr("record_value AS value")
        values_df.write.save(
            format=self.format, mode="append", topic=self.topic, **self.options
        )

    def _read_options(self) -> dict[str, str]:
        default_options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        return {**default_options, **self.options}


@dataclass(frozen=True)
class FileQueue:
    """A file-backed topic. New records are assigned to its ``partitions`` round-robin, oldest first.

    A sidecar file tracks each partition's end offset, so appends do not read existing records. The file is
    empty during an append; offsets are scanned only after an interrupted append or if the file is missing.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    topic: str = "dead-letters"
    partitions: int = 8

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, QUEUE_RECORDS_SCHEMA)
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def append(self, messages_df: DataFrame) -> None:
        end_offsets = self._end_offsets()
        offsets_path = f"{self.path}/_end_offsets"
        # Row numbering reads its input twice: once to find the range boundaries and once to sort.
        materialized_df = materialize(messages_df.select("record_value", "record_ts"))
        keyed_df = materialized_df.withColumn("tie_breaker", xxhash64("record_value"))
        numbered_df = with_row_number(keyed_df, ["record_ts", "tie_breaker"], "number")
        partition = expr(f"int((number - 1) % {self.partitions:d})")
        records_df = numbered_df.select(
            (
                lit(end_offsets)[partition]
                + expr(f"(number - 1) DIV {self.partitions:d}")
            ).alias("record_offset"),
            partition.alias("record_partition"),
            lit(self.topic).alias("topic"),
            lit(None).cast("binary").alias("record_key"),
            "record_value",
            "record_ts",
            lit(0).alias("record_ts_type"),
        )
        num_records = materialized_df.count()
        files.write_text_file(self.spark, offsets_path, "")
        files.create_append_writer(records_df).save(
            self.path, self.format, **self.options
        )
        new_end_offsets = [
            offset + len(range(i, num_records, self.partitions))
            for i, offset in enumerate(end_offsets)
        ]
        files.write_text_file(self.spark, offsets_path, json.dumps(new_end_offsets))

    def _end_offsets(self) -> list[int]:
        """Return the next offset to write for each partition."""
        if not files.exists(self.spark, self.path):
            return [0] * self.partitions
        offsets_json = files.read_text_file(self.spark, f"{self.path}/_end_offsets")
        if (
            offsets_json.endswith("]")
            and len(saved_offsets := json.loads(offsets_json)) == self.partitions
        ):
            return saved_offsets
        records_df = self.read().filter(
            f"record_partition BETWEEN 0 AND {self.partitions - 1:d}"
        )
        max_offsets = dict(
            records_df.groupBy("record_partition").agg(F.max("record_offset")).collect()
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]

    def _load(self, reader: files.Reader) -> DataFrame:
        reader = (
            reader.format(self.format)
            .schema(QUEUE_RECORDS_SCHEMA)
            .options(**self.options)
        )
        return files.scan(reader, self.spark, self.path)
