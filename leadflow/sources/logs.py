"""Readers for the service's logs, stored as Parquet or JSON Lines.

Log delivery is at-least-once and unordered: rows can be duplicated and can arrive days late.
Readers return the raw rows so that jobs can select and filter before deduplicating.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from leadflow.sources import files


@dataclass(frozen=True)
class Log:
    """A file or directory of log records."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all records stored so far."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the records as a file stream."""
        return self._load(self.spark.readStream)

    def _load(self, reader: files.Reader) -> DataFrame:
        # A malformed line indicates a log shipper fault, so fail instead of parsing it as a row of nulls.
        reader = (
            reader.format(self.format)
            .schema(self.schema)
            .option("mode", "FAILFAST")
            .options(**self.options)
        )
        return files.scan(reader, self.spark, self.path)


def deduplicate_log(df: DataFrame) -> DataFrame:
    """Deduplicate log rows and partition them by ``seq`` for downstream joins. Select the needed columns first.

    Rows with the same ``seq`` are identical. A full-row distinct uses hash aggregation, whereas picking
    one row per ``seq`` would require two sorts.
    """
    return df.repartition("seq").distinct()
