"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Two texts share an edge if they collide in an LSH band and their weighted Jaccard similarity meets
the threshold. Clusters are the connected components of that graph. Bucket sizes are not capped, but
candidate pairs are never materialized, because each cluster only needs enough edges to connect it:

1. Exact duplicates are collapsed, and texts with too much weight in unique shingles are pruned.
2. Every text is verified against one pivot, the text with the highest shared-weight ratio in its
   buckets. This resolves nearly all members of a cluster, however large, with one comparison each.
3. In buckets that still span several clusters, texts outside the pivot's cluster are verified against
   all others within their weight bounds. This work is split into tiles of bounded size, but its cost
   grows with the product of the two counts, e.g. in a huge cluster with many members at the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    octet_length,
    struct,
)

from leadflow.llm import tfidf
from leadflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    segment_sums,
    unpack_segments,
)
from leadflow.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_texts,
    with_canonical_ids,
    exclude_documents,
)
from leadflow.llm.weighted_minhash import WeightedMinHashSampler, hash_bands
from leadflow.operators.components import connected_components
from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.session import materialize

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and task-sizing settings for near-duplicate detection.

    With the defaults, LSH misses about 1 in 20,000 pairs exactly at the threshold. In a large cluster,
    the shared shingles have a high document frequency and so weigh less than the edits; an ``idf_power``
    below 1 prevents that from splitting the cluster. ``shard_bytes`` (text per shard) and ``tile_shingles``
    (shingles per side of a tile) control how much data a task holds in memory. They do not affect which
    texts match; raise them on executors with more memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    idf_power: float = 0.5
    seed: int = 0
    shard_bytes: int = 4 << 20
    tile_shingles: int = 1 << 19


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, version, keep_id, group_size, kept)`` per document.

    ``keep_id`` is the smallest id in the cluster. Rows with the same id and text count as one document.
    Exactly one document per cluster is kept, even if ids tie. Case and punctuation are ignored. A text
    shorter than a shingle is treated as one shingle, and a text without words (including null) is
    grouped only with its exact duplicates.
    """
    content_cols = [
        tfidf.digest(col("text")).alias("digest"),
        octet_length("text").alias("size"),
    ]
    doc_digests = materialize(
        select_keyed_texts(docs).select(*DOCUMENT_KEY, *content_cols).distinct()
    )
    n_texts, n_bytes = (
        doc_digests.select("digest", "size")
        .distinct()
        .agg(count("*"), F.sum("size"))
        .first()
    )
    vectorizer = tfidf.Vectorizer(
        n_texts,
        n_bytes or 0,
        settings.shingle_words,
        settings.idf_power,
        settings.shard_bytes,
    )
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    sketched = vectorizer.vectors(
        select_texts(docs), threshold, _BandHasher(settings)
    ).withColumnRenamed("sketch", "bands")
    # "reach" is an upper bound on the total weight of any text similar to this one.
    vectors = materialize(
        sketched.withColumn("reach", col("shared") * (1 + 1 / threshold) - col("total"))
    )

    clusters = materialize(
        _find_clusters(vectors, settings)
        .join(vectors, "node")
        .select("digest", "component")
    )
    clustered_docs = salted_lookup(
        doc_digests, clusters, ["digest"], spread_by="doc_id"
    )
    group_key = coalesce(col("component").cast("string").cast("binary"), "digest")
    return with_canonical_ids(
        clustered_docs.select(*DOCUMENT_KEY, group_key.alias("group")), ["group"]
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep only each cluster's canonical document, preserving all its columns and any repeats of its row."""
    return exclude_documents(
        docs, find_near_duplicates(docs, settings).filter("NOT kept")
    )


@dataclass
class _BandHasher:
    """Computes the LSH band hashes of vectors. Each task builds the sampler lazily to avoid serializing it."""

    settings: NearDedupConfig
    sampler: WeightedMinHashSampler | None = None

    def __call__(self, vectors: pa.Table) -> pa.Array:
        n_bands = self.settings.bands
        self.sampler = self.sampler or WeightedMinHashSampler(
            n_bands * self.settings.samples_per_band, self.settings.seed
        )
        shingles, offsets = unpack_segments(vectors["shingles"], np.int64)
        weights, _ = unpack_segments(vectors["weights"], np.float32)
        # Shingles unique to a text are sampled as a single element with their combined weight.
        unique_elements = unpack_segments(vectors["digest"], np.int64)[0][::4]
        unique_weights = np.maximum(
            vectors["total"].to_numpy() - vectors["shared"].to_numpy(), 1e-30
        )

        hashes = np.zeros((len(vectors), n_bands), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets)):
            elements = np.append(shingles[start:end], unique_elements[row])
            samples = self.sampler.sample(
                elements, np.append(weights[start:end], unique_weights[row])
            )
            hashes[row] = hash_bands(samples, n_bands)
        return to_list_array(hashes.ravel(), np.arange(len(offsets)) * n_bands)


def _find_clusters(vectors: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return ``(node, component)`` for each text with at least one near duplicate."""
    nodes = vectors.selectExpr(
        "node",
        "bands",
        "total",
        "reach",
        "length(shingles) DIV 8 AS size",
        "struct(-shared / total, node) AS rank",
    )
    # Use smaller tiles for pivot groups, where the only extra cost is replicating the pivot.
    pivot_edges = _find_verified_edges(
        _build_pivot_candidate_groups(nodes),
        vectors,
        settings.threshold,
        1 + settings.tile_shingles // 32,
    )
    pivot_components = connected_components(pivot_edges)
    clustered_nodes = nodes.join(pivot_components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    remaining_edges = _find_verified_edges(
        _build_unresolved_candidate_groups(clustered_nodes),
        vectors,
        settings.threshold,
        settings.tile_shingles,
    )
    return connected_components(pivot_components.union(remaining_edges))


def _build_pivot_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group each text with the top-ranked pivot across its buckets. The pivot is the group's only probe."""
    node_info = struct("rank", "total", "reach", "size")
    bucket_entries = nodes.select(
        "node", node_info.alias("own"), explode("bands").alias("bucket")
    )
    with_pivots = with_group_aggregates(
        bucket_entries, ["bucket"], F.min("own").alias("pivot"), spread_by="node"
    )
    best_pivots = (
        with_pivots.filter("pivot.rank.node != node")
        .groupBy("own")
        .agg(F.min("pivot").alias("pivot"))
    )
    members = best_pivots.selectExpr(
        "pivot.rank.node AS contest",
        "stack(2, own, false, pivot, true) AS (side, challenges)",
    )
    return members.selectExpr(
        "contest",
        "challenges",
        "side.rank.node",
        "side.rank.node AS component",
        "side.*",
    )


def _build_unresolved_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group buckets that span several clusters by their pivot's cluster. Texts from other clusters are probes."""
    bucket_entries = nodes.withColumn("bucket", explode("bands")).drop("bands")
    with_bucket_stats = with_group_aggregates(
        bucket_entries,
        ["bucket"],
        min_by("component", "rank").alias("contest"),
        (F.min("component") != F.max("component")).alias("is_open"),
        F.min("total").alias("lightest"),
        spread_by="node",
    )
    return with_bucket_stats.filter("is_open AND reach >= lightest").withColumn(
        "challenges", expr("component != contest")
    )


def _find_verified_edges(
    candidate_groups: DataFrame, vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return edges that connect each probe to all similar texts in its candidate group.

    The ``contest`` column is the group key, and ``challenges`` flags the probes. Probes and non-probes are
    hash-partitioned into separate blocks, and each probe block is compared with every block, one pair per tile.
    """
    candidates = candidate_groups.select(
        "contest", "challenges", "node", "component", "total", "reach", "size"
    )
    with_group_stats = with_group_aggregates(
        materialize(candidates.distinct()),
        ["contest"],
        expr(f"ceil(sum(IF(challenges, size, 0)) / {block_size:d}) AS left_blocks"),
        expr(f"ceil(sum(IF(challenges, 0, size)) / {block_size:d}) AS right_blocks"),
        expr("count_if(challenges) AS challengers"),
        expr("max(reach) FILTER (WHERE challenges) AS farthest"),
        spread_by="node",
    )
    block = "IF(challenges, pmod(hash(node), left_blocks), left_blocks + pmod(hash(node), right_blocks))"
    first_paired_block = "IF(challenges AND challengers = 1, 1, 0)"
    last_paired_block = "left_blocks + IF(challenges, right_blocks, 0) - 1"
    block_assignments = with_group_stats.filter(
        f"(challenges OR total <= farthest) AND {first_paired_block} <= {last_paired_block}"
    ).selectExpr(
        "contest",
        "node",
        "component",
        f"{block} AS block",
        f"sequence({first_paired_block}, {last_paired_block}) AS meets",
    )
    tiles = block_assignments.join(vectors.drop("digest"), "node").withColumn(
        "meets", explode("meets")
    )
    return (
        tiles.withColumns(
            {"left": least("block", "meets"), "right": greatest("block", "meets")}
        )
        .groupBy("contest", "left", "right")
        .applyInArrow(
            lambda tile: _verify_tile(tile, threshold - _ROUNDING_TOLERANCE),
            "a long, b long",
        )
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the edges between the left and right blocks, with fewer rows than the tile."""
    node, total, max_match_weight, block = (
        tile[name].to_numpy() for name in ("node", "total", "reach", "block")
    )
    component = tile["component"].to_numpy().copy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    (shingles, offsets), (weights, _) = unpack_segments(
        tile["shingles"], np.int64
    ), unpack_segments(tile["weights"], np.float32)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)

    edges = []
    is_pending = block == tile["right"][0].as_py()
    dense_weights = np.zeros(len(codes))
    for probe in np.flatnonzero(block == tile["left"][0].as_py()):
        is_pending[probe] = False
        is_within_bounds = (total <= max_match_weight[probe]) & (
            max_match_weight >= total[probe]
        )
        candidates = np.flatnonzero(
            is_pending & is_within_bounds & (component != component[probe])
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_offsets = sizes_to_offsets(sizes[candidates])
        shingle_indices = np.arange(candidate_offsets[-1]) + np.repeat(
            offsets[candidates] - candidate_offsets[:-1], sizes[candidates]
        )
        dense_weights[codes[probe_slice]] = weights[probe_slice]
        overlap = segment_sums(
            np.minimum(dense_weights[codes[shingle_indices]], weights[shingle_indices]),
            candidate_offsets,
        )
        dense_weights[codes[probe_slice]] = 0
        matches = candidates[
            overlap >= threshold * (total[probe] + total[candidates] - overlap)
        ]
        for match_component, match_node in dict(
            zip(component[matches].tolist(), node[matches].tolist())
        ).items():
            component[component == match_component] = component[probe]
            edges.append((node[probe], match_node))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
