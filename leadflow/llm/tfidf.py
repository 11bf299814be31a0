"""TF-IDF vectors over word shingles, with document frequencies counted over the whole corpus.

Distinct texts are hash-partitioned into shards of bounded size. Each shard pre-aggregates its shingle
counts, which are packed and shuffled by hash range. Each range sums the counts and returns only shingles
that occur in more than one text. As a result, even a hot shingle costs only one entry per shard, nothing
is broadcast, and a shingle is shuffled as four bytes instead of as a row.

Shingles are identified by a hash that widens with the corpus: 32 bits within a range of about a million shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, sha2, unhex, xxhash64

from leadflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    find_run_starts,
    slice_by_bytes,
    unpack_segments,
)
from leadflow.llm.words import hash_strings, mix64, split_words

_MIN_SHARDS = 32
_COUNTS_SCHEMA = "shard long, range long, shingles binary, counts binary"
_VECTORS_SCHEMA = "node long, digest binary, total double, shared double, shingles binary, weights binary"


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest used as the join key between a text and its vector."""
    return unhex(sha2(text, 256))


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row, hash)`` for each word n-gram. A shorter text with at least one word yields one shingle."""
    words = split_words(texts)
    word_hashes = np.append(
        hash_strings(words.vocabulary)[words.index], np.zeros(shingle_words, np.uint64)
    )
    rows = offsets_to_segment_ids(words.offsets)
    remaining = words.offsets[1:][rows] - np.arange(len(rows))
    hashes = np.zeros(len(rows), np.uint64)
    for step in range(shingle_words):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[
            step : step + len(rows)
        ] * (remaining > step)
    is_start = (remaining >= shingle_words) | (
        remaining == np.diff(words.offsets)[rows]
    )
    return rows[is_start], mix64(hashes[is_start])


@dataclass(frozen=True)
class Vectorizer:
    """Computes TF-IDF shingle weights for a corpus of ``n_texts`` distinct texts totalling ``n_bytes``.

    The weight is ``(1 + ln tf) * (1 + ln((1 + n_texts) / (1 + df))) ** idf_power``.
    """

    n_texts: int
    n_bytes: int
    shingle_words: int
    idf_power: float
    shard_bytes: int

    def vectors(
        self,
        texts: DataFrame,
        min_shared_ratio: float,
        sketch_fn: Callable[[pa.Table], pa.Array],
    ) -> DataFrame:
        """Return a vector for each distinct text with at least ``min_shared_ratio`` of its weight in shared shingles.

        ``node`` is a unique id, ``total`` the text's total weight, and ``shared`` the weight of shingles that
        also occur in other texts. Shared shingles are packed in ``shingles`` (int64) and ``weights`` (float32).
        Unique shingles can never match, so similarity only needs their summed weight. The ``sketch`` column
        holds the integer arrays that ``sketch_fn`` computes from these rows in the same worker.
        """
        shard = pmod(xxhash64("text"), lit(self._shards)).alias("shard")
        shards = (
            texts.groupBy(shard)
            .agg(collect_set("text").alias("texts"))
            .groupBy("shard")
        )
        local_counts = shards.applyInArrow(
            lambda table: self._count_shard(table), _COUNTS_SCHEMA
        )
        global_counts = local_counts.groupBy("range").applyInArrow(
            _sum_document_frequencies, _COUNTS_SCHEMA
        )

        def vectorize_and_sketch(
            table: pa.Table, doc_frequencies: pa.Table
        ) -> pa.Table:
            vectors = self._weigh_shard(table, doc_frequencies, min_shared_ratio)
            return vectors.append_column("sketch", sketch_fn(vectors))

        cogrouped = shards.cogroup(global_counts.groupBy("shard"))
        return cogrouped.applyInArrow(
            vectorize_and_sketch, f"{_VECTORS_SCHEMA}, sketch array<long>"
        )

    @property
    def _shards(self) -> int:
        return max(_MIN_SHARDS, math.ceil(self.n_bytes / self.shard_bytes))

    def _terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(shingle, row, tf)`` sorted by shingle. The upper 32 bits of a shingle id are its hash range."""
        range_bits = min(31, max(_MIN_SHARDS, self.n_bytes >> 23).bit_length())
        hashed_batches = [
            (batch.start, *hash_shingles(texts[batch], self.shingle_words))
            for batch in slice_by_bytes(texts)
        ]
        rows = np.concatenate([start + rows for start, rows, _ in hashed_batches])
        shingles = (
            np.concatenate([hashes for _, _, hashes in hashed_batches])
            >> np.uint64(32 - range_bits)
        ).view(np.int64)
        distinct_shingles, codes = np.unique(shingles, return_inverse=True)
        pairs, counts = np.unique(codes << 32 | rows, return_counts=True)
        return distinct_shingles[pairs >> 32], pairs & 0xFFFFFFFF, counts

    def _count_shard(self, shard: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            self._terms(shard["texts"][0].values)[0], return_counts=True
        )
        range_starts = find_run_starts(shingles >> 32)
        offsets = np.append(range_starts, len(shingles))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(range_starts)),
                "range": shingles[range_starts] >> 32,
                "shingles": pack_segments(shingles.astype(np.uint32), offsets),
                "counts": pack_segments(counts.astype(np.float32), offsets),
            }
        )

    def _weigh_shard(
        self, shard: pa.Table, doc_frequencies: pa.Table, min_shared_ratio: float
    ) -> pa.Table:
        texts = shard["texts"][0].values.sort()
        shingles, rows, counts = self._terms(texts)
        low_bits, offsets = unpack_segments(doc_frequencies["shingles"], np.uint32)
        shared_shingles = (
            doc_frequencies["range"].to_numpy()[offsets_to_segment_ids(offsets)] << 32
            | low_bits
        )
        lookup_indices = (
            pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
        )
        frequencies = np.append(
            unpack_segments(doc_frequencies["counts"], np.float32)[0], 1
        )[lookup_indices]
        idf = 1 + np.log((1 + self.n_texts) / (1 + frequencies))
        weights = ((1 + np.log(counts)) * idf**self.idf_power).astype(np.float32)

        total_weight = np.bincount(rows, weights, len(texts)).astype(float)
        shared_weight = np.bincount(
            rows, weights * (lookup_indices >= 0), len(texts)
        ).astype(float)
        is_candidate = (shared_weight > 0) & (
            shared_weight >= min_shared_ratio * total_weight
        )
        term_indices = np.flatnonzero(is_candidate[rows] & (lookup_indices >= 0))
        term_indices = term_indices[np.argsort(rows[term_indices], kind="stable")]
        offsets = sizes_to_offsets(
            np.bincount(rows[term_indices], minlength=len(texts))[is_candidate]
        )
        contents = texts.filter(is_candidate).cast(pa.large_binary()).to_pylist()
        return pa.table(
            {
                "node": np.flatnonzero(is_candidate) * self._shards
                + shard["shard"][0].as_py(),
                "digest": pa.array(
                    [hashlib.sha256(content).digest() for content in contents],
                    pa.binary(),
                ),
                "total": total_weight[is_candidate],
                "shared": shared_weight[is_candidate],
                "shingles": pack_segments(shingles[term_indices], offsets),
                "weights": pack_segments(weights[term_indices], offsets),
            }
        )


def _sum_document_frequencies(asked: pa.Table) -> pa.Table:
    """Return the global document frequencies of each shard's shingles that occur in more than one text."""
    shingles, offsets = unpack_segments(asked["shingles"], np.uint32)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack_segments(asked["counts"], np.float32)[0])[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    doc_frequencies = {
        "shard": asked["shard"],
        "range": asked["range"],
        "shingles": pack_segments(shingles[shared_indices], offsets),
        "counts": pack_segments(totals[shared_indices].astype(np.float32), offsets),
    }
    return pa.table(doc_frequencies).filter(np.diff(offsets) > 0)
