"""File and directory helpers for any Hadoop-compatible file system that the cluster can access."""

from __future__ import annotations

import re
import secrets
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_paths_descending(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    """Return the paths matching the glob ``pattern``, relative to ``directory`` and in descending order.

    The paths come from a single listing and are fetched from the JVM as one string, so they must not contain commas.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    if not (matches := file_system.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    prefix = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(joined_paths.replace(f"{prefix}/", "").split(","), reverse=True)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame, e.g. for a table not yet written. Catalyst optimizes away joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """A writer that adds ``rows`` to a folder, and nothing that a killed job left half-written there.

    Jobs normally share one staging folder, and whichever finishes next publishes all it finds in it.
    """
    staging_attempt_id = str(1 + secrets.randbelow(2**31 - 1))
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", staging_attempt_id
    )


def change_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Rename the part files in a newly written directory so that their extension matches their actual format."""
    for name in list_paths_descending(spark, directory, f"part-*{old_ext}"):
        rename(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix(old_ext)}{new_ext}",
        )


def scan(reader: Reader, spark: SparkSession, path: str) -> DataFrame:
    """Load a directory, a glob pattern or a single file."""
    if isinstance(reader, DataStreamReader):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if file_system.isFile(hadoop_path):
            # The streaming file source rejects a single file path but accepts a glob that matches it.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.load(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
