"""Read and write web archive files with Spark, on any file system accessible to the cluster."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadflow.llm.batches import SLICE_BYTES, slice_by_bytes
from leadflow.sources import files

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Read plain or gzipped files with ``parse``, returning ``file``, the ``columns_ddl`` columns and ``problem``.

    Each task holds one raw file in memory and decompresses it record by record. If the gzip stream is
    corrupt, the records read so far are returned, followed by a row with only ``file`` and ``problem`` set.
    """
    schema = StructType.fromDDL(f"file string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(_GZIP_MAGIC)
            else io.BytesIO(content)
        )
        records, buffered_bytes = [], 0
        try:
            for record in parse(stream):
                records.append(record | {"file": file_path})
                buffered_bytes += 200 + len(record.get("payload", b""))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        except (EOFError, gzip.BadGzipFile, zlib.error):
            records.append({"file": file_path, "problem": "damaged compression"})
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                yield from parse_file(file_path.as_py(), content.as_py())

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, schema)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes without preallocating, since a declared length may be arbitrarily large."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into header (with its trailing blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_ends = [
        index + len(separator)
        for separator in (b"\n\r\n", b"\n\n")
        if (index := block.find(separator)) >= 0
    ]
    header_end = min(header_ends, default=len(block))
    return block[:header_end], block[header_end:]


def write_records(
    df: DataFrame,
    path: str,
    extension: str,
    level: int = 6,
    max_records_per_file: int = 50_000,
) -> None:
    """Write a single binary column to a new directory, with each value as a separate gzip member.

    This layout lets archive tools seek to a record. Spark's text writer is used so that failed or retried
    tasks leave no partial output. It requires a separator after each row, so the trailing zero byte of each
    gzip member is stripped and written back as the line separator.
    """

    def compress(record: bytes) -> bytes:
        member = zlib.compress(record, level, _GZIP_WBITS)
        # At 16 MiB and above, the last byte (the high byte of the length) is nonzero, so append an empty member.
        return (
            member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[0]):
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            map(compress, batch[0][row_slice].to_pylist()), pa.binary()
                        )
                    }
                )

    members_df = df.mapInArrow(compress_batches, "member binary").select(
        col("member").cast("string")
    )
    members_df.write.option("maxRecordsPerFile", max_records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    files.change_extension(df.sparkSession, path, ".txt", extension)
