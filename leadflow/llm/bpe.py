"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks, which are pre-tokenized by separate tasks. A chunk may start
in the middle of a pre-token, so its first boundaries can be wrong. However, the split pattern has no
lookbehind: once two adjacent chunks share a boundary, all later boundaries match too. The text is
regrouped at these shared boundaries into pieces, which are encoded independently. Adjacent chunks with
no shared boundary, such as within a pre-token longer than the overlap, are merged into one piece.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
)

from leadflow.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    pack_segments,
    ranges_by_size,
    extend_schema,
    slice_by_bytes,
)
from leadflow.llm.documents import DOCUMENT_KEY, select_keyed_texts
from leadflow.llm.vocabulary import Encoder, Vocabulary

# Boundaries within this many characters of the end of a chunk may be artifacts of chunking.
_UNSTABLE_TAIL_LENGTH = 4

_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    forms: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Return ``doc_id`` and the token IDs for each row, identical to encoding the text without chunking.

    ``forms`` selects the output columns: ``token_ids`` is an array, ``packed_ids`` stores the IDs as
    little-endian unsigned 32-bit integers, and ``decoded`` holds the decoded bytes, so the round trip
    can be verified without a second pass.

    Null or empty text produces no IDs, and duplicate rows are preserved. Text that fits in a single
    chunk is encoded as one piece, without a shuffle.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and at most one chunk")
    texts_df = select_keyed_texts(docs_df)
    needs_chunking = octet_length("text") > chunk_chars
    chunks_df = _split_into_chunks(
        texts_df.filter(needs_chunking), chunk_chars, overlap
    )
    pieces_df = _merge_chunks(_pretokenize(chunks_df, vocabulary, chunk_chars, overlap))
    long_docs_df = (
        _encode_pieces(pieces_df.repartition(*DOCUMENT_KEY, "piece"), vocabulary, forms)
        .groupBy(*DOCUMENT_KEY, "copies")
        .agg(*map(_concat_pieces, forms))
        .select("doc_id", *forms, explode(sequence(lit(1), "copies")))
    )
    short_docs_df = _encode_pieces(
        texts_df.filter(~needs_chunking).select("doc_id", "text"), vocabulary, forms
    )
    return short_docs_df.unionByName(long_docs_df.select(short_docs_df.columns))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to their concatenated raw bytes, which may end in the middle of a character.

    Returns null if the array or any ID in it is null. An out-of-vocabulary ID fails the job.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @arrow_udf("binary")
    def concatenate_tokens(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, tokens)

    return concatenate_tokens(token_ids)


def _decode_token_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
    decoded_slices = [
        pc.binary_join(
            to_list_array(
                tokens.take(ids[start:end].flatten()),
                sizes_to_offsets(sizes[start:end]),
            ),
            b"",
        )
        for start, end in ranges_by_size(sizes, SLICE_BYTES)
    ]
    decoded = pa.concat_arrays(decoded_slices)
    return pc.if_else(ids.is_valid(), decoded, None) if ids.null_count else decoded


def _split_into_chunks(texts_df: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into numbered chunks and shuffle them across the cluster, counting duplicate rows in ``copies``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, scalar in enumerate(batch["text"]):
                text = scalar.as_py()
                chunks = [
                    text[start : start + size + overlap]
                    for start in range(0, len(text), size)
                ]
                keys = batch.select(DOCUMENT_KEY).take([row_index] * len(chunks))
                yield keys.append_column(
                    "chunk", pa.array(range(len(chunks)))
                ).append_column("text", pa.array(chunks))

    chunks_df = texts_df.mapInArrow(
        split_batches,
        extend_schema(texts_df.select(*DOCUMENT_KEY), "chunk bigint, text string"),
    )
    return chunks_df.groupBy(chunks_df.columns).agg(count("*").alias("copies"))


def _pretokenize(
    chunks_df: DataFrame, vocabulary: Vocabulary, size: int, overlap: int
) -> DataFrame:
    """Add the pre-token boundaries in each chunk's overlap with the previous (``head``) and next (``tail``) chunk.

    Offsets are relative to the start of each overlap, and ``own`` is the chunk length excluding the overlap.
    """
    find_boundaries = partial(
        _find_overlap_boundaries, regex.compile(vocabulary.pattern), size, overlap
    )

    @arrow_udf("head array<int>, tail array<int>")
    def find_boundaries_udf(texts: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.int32())
        return pa.array(
            [find_boundaries(text.as_py()) for text in texts],
            pa.struct({"head": list_type, "tail": list_type}),
        )

    return chunks_df.withColumn("found", find_boundaries_udf("text")).select(
        *chunks_df.columns, "found.*", lit(size).alias("own")
    )


def _find_overlap_boundaries(
    pattern: regex.Pattern, size: int, overlap: int, text: str
) -> tuple[list[int], list[int]]:
    ends = np.cumsum(np.fromiter(map(len, pattern.findall(text)), np.int64))
    overlap_ends = ends[
        ((ends < overlap) | (ends > size)) & (ends <= len(text) - _UNSTABLE_TAIL_LENGTH)
    ]
    safe_ends = [end for end in overlap_ends.tolist() if _is_safe_boundary(text, end)]
    return [end for end in safe_ends if end < overlap], [
        end - size for end in safe_ends if end > size
    ]


def _is_safe_boundary(text: str, end: int) -> bool:
    """Check whether a boundary remains valid if the text is truncated there.

    Whitespace splitting depends on lookahead, and regex engines disagree on recently assigned Unicode characters.
    """
    context = text[max(0, end - _UNSTABLE_TAIL_LENGTH) : end + 1]
    return not text[end - 1].isspace() and "Cn" not in map(
        unicodedata.category, context
    )


def _merge_chunks(chunks_df: DataFrame) -> DataFrame:
    """Split each overlap at the first boundary shared by both chunks, and merge adjacent chunks that share none."""
    chunk_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("chunk")
    boundaries_df = chunks_df.withColumns(
        {
            "opens_at": array_min(
                array_intersect(lag("tail").over(chunk_window), "head")
            ),
            "closes_at": array_min(
                array_intersect("tail", lead("head").over(chunk_window))
            ),
        }
    )
    start = coalesce("opens_at", lit(0))
    end = col("own") + coalesce("closes_at", lit(0))
    trimmed_df = boundaries_df.withColumns(
        {
            "text": substring("text", start + 1, end - start),
            "piece": count("opens_at").over(chunk_window),
        }
    )
    return trimmed_df.groupBy(*DOCUMENT_KEY, "copies", "piece").agg(
        array_join(_collect_ordered("text", by="chunk"), "").alias("text")
    )


def _encode_pieces(
    pieces_df: DataFrame, vocabulary: Vocabulary, forms: Sequence[str]
) -> DataFrame:
    """Encode ``text`` and replace it with one column per output format in ``forms``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens = None
        for batch in batches:
            if encoder is None:
                encoder, tokens = Encoder(vocabulary), pa.array(
                    vocabulary.tokens, pa.binary()
                )
            for row_slice in slice_by_bytes(batch["text"]):
                encoded = [
                    encoder.encode(text)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                ids = np.concatenate(encoded)
                offsets = sizes_to_offsets([len(token_ids) for token_ids in encoded])
                columns = {
                    "token_ids": to_list_array(ids, offsets),
                    "packed_ids": pack_segments(ids.astype("<u4"), offsets),
                }
                if "decoded" in forms:
                    columns["decoded"] = _decode_token_ids(columns["token_ids"], tokens)
                passthrough = batch[row_slice].drop_columns("text")
                yield pa.record_batch(
                    [*passthrough.columns, *map(columns.get, forms)],
                    [*passthrough.column_names, *forms],
                )

    columns_ddl = ", ".join(f"{form} {_OUTPUT_TYPES[form]}" for form in forms)
    return pieces_df.mapInArrow(
        encode_batches, extend_schema(pieces_df.drop("text"), columns_ddl)
    )


def _concat_pieces(form: str) -> Column:
    pieces = _collect_ordered(form, by="piece")
    # array_join copies string bytes without decoding them and, unlike a fold, copies them only once.
    joined = (
        flatten(pieces)
        if form == "token_ids"
        else array_join(pieces.cast("array<string>"), "").cast("binary")
    )
    return joined.alias(form)


def _collect_ordered(column: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, column)))[column]
