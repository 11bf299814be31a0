"""Export directories that downstream consumers can read without this library."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadflow.sources import files

# By default, Spark's JSON writer omits null fields and truncates timestamps to milliseconds.
_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_MARKER = "_EXPORT"


@dataclass(frozen=True)
class JsonExport:
    """A JSON Lines directory that holds only the latest export.

    A new export is staged in ``<path>.exports`` and then swapped with the current one. Nothing is
    deleted, and replacing a non-empty directory that is not an export raises an error.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the exported rows."""
        return self.spark.read.load(self.path, "json", self.schema, **_OPTIONS)

    def replace(self, df: DataFrame) -> None:
        """Replace the current export with ``df``."""
        spark, path = self.spark, self.path.rstrip("/")
        if (
            files.exists(spark, path)
            and files.get_size_bytes(spark, path)
            and not files.exists(spark, f"{path}/{_MARKER}")
        ):
            raise FileExistsError(f"{path} holds something other than an export")
        staging_path = f"{path}.exports/{uuid.uuid4().hex}"
        df.select(files.create_empty_df(spark, self.schema).columns).write.save(
            staging_path, "json", **_OPTIONS
        )
        files.write_text_file(spark, f"{staging_path}/{_MARKER}", "")
        if files.exists(spark, path):
            files.rename(spark, path, f"{staging_path}-superseded")
        files.rename(spark, staging_path, path)
