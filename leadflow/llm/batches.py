"""Helpers for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def ranges_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges totaling about ``target_size`` each, exceeding it by at most one item."""
    bucket_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return pairwise([*find_run_starts(bucket_ids).tolist(), len(sizes)])


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return (
        slice(start, end)
        for start, end in ranges_by_size(
            pc.binary_length(texts).to_numpy(), target_bytes
        )
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the segments delimited by ``offsets`` along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], axis=-1
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the segments of ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets. Nulls are not supported."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the segments of ``values`` into a binary column, which Spark transfers much faster than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column created by ``pack_segments``."""
    data, offsets = get_bytes_and_offsets(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
