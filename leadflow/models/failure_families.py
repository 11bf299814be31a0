"""Cluster free-text failure messages into families to surface new failure types.

Messages are normalized to patterns by masking digits, then counted. Patterns with similar word sets
are linked, and each connected component is a family. The number of families is not fixed in advance,
so a previously unseen message is never forced into an existing family.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    when,
)

from leadflow.functions.clock import DAY, add_duration
from leadflow.functions.text import mask_digits
from leadflow.operators.components import connected_components
from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.session import materialize

# With 12 bands of 2 hashes, two patterns with Jaccard similarity 0.5 share a bucket 97% of the time.
_NUM_BANDS = 12

# Failed retries add this prefix to the downstream message. Stripping it puts both in the same family.
_RETRY_PREFIX_PATTERN = r"\AStatus code: ([0-9]{1,3}), Response: "


def extract_failure_messages(
    delivery_outcomes: DataFrame, retry_outcomes: DataFrame
) -> DataFrame:
    """Return ``(message, status_code, failed_at, is_retry)`` for every failed delivery and retry."""
    failed_deliveries = delivery_outcomes.filter("NOT delivered").selectExpr(
        "coalesce(nullif(response_body, ''), response) AS message",
        "outcome_code AS status_code",
        "finished_at AS failed_at",
        "false AS is_retry",
    )
    downstream_code = regexp_extract("message", _RETRY_PREFIX_PATTERN, 1).try_cast(
        "int"
    )
    failed_retries = retry_outcomes.filter("last_retry_status = 'Failure'").select(
        regexp_replace("message", _RETRY_PREFIX_PATTERN, ""),
        coalesce(downstream_code, "outcome_code"),
        "responded_at",
        lit(True),
    )
    return failed_deliveries.union(failed_retries)


def cluster_failure_messages(
    messages: DataFrame, min_similarity: float = 0.5, tile_patterns: int = 1024
) -> DataFrame:
    """Return one row per message ``pattern`` with its counts, timestamps and ``family_id``.

    MinHash candidate pairs are linked if the Jaccard similarity of their word sets is at least
    ``min_similarity``. Unlinked patterns form singleton families. An empty message uses its status
    code in brackets as its pattern. Pairwise comparisons run on two blocks of about ``tile_patterns``
    patterns at a time; the block size does not affect the result.
    """
    status_pattern = concat(lit("["), col("status_code"), lit("]"))
    pattern = coalesce(
        when(col("message") == "", status_pattern), mask_digits(col("message"))
    )
    patterns = materialize(
        messages.groupBy(pattern.alias("pattern"))
        .agg(
            count("*").alias("failures"),
            count_if("is_retry").alias("in_retries"),
            expr("count_if(status_code BETWEEN 200 AND 299) AS acknowledged"),
            collect_set("status_code").alias("status_codes"),
            F.min("failed_at").alias("first_seen"),
            F.max("failed_at").alias("last_seen"),
        )
        .withColumn("id", md5("pattern"))
    )
    families = _assign_families(
        materialize(_build_lsh_buckets(patterns)), min_similarity, tile_patterns
    )
    return (
        patterns.join(families, "id", "left")
        .withColumn("family_id", coalesce("family_id", "id"))
        .drop("id")
    )


def summarize_families(
    patterns: DataFrame, new_within: timedelta = 7 * DAY
) -> DataFrame:
    """Return one row per family, labeled with its most frequent pattern.

    ``is_new`` flags families first seen within ``new_within`` of the latest failure overall.
    ``acknowledged`` counts 2xx responses, which failed only because they are not configured as success codes.
    """
    families = patterns.groupBy("family_id").agg(
        expr("min_by(pattern, struct(-failures, pattern)) AS typical_pattern"),
        count("*").alias("patterns"),
        F.sum("failures").alias("failures"),
        F.sum("in_retries").alias("in_retries"),
        F.sum("acknowledged").alias("acknowledged"),
        expr(
            "array_join(sort_array(array_distinct(flatten(collect_set(status_codes)))), ',') AS status_codes"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    families = materialize(families)
    total_failures = families.agg(F.sum("failures")).scalar()
    new_cutoff = families.agg(add_duration(F.max("last_seen"), -new_within)).scalar()
    return families.withColumns(
        {
            "failure_share": col("failures") / total_failures,
            "is_new": col("first_seen") > new_cutoff,
        }
    )


def _assign_families(
    buckets: DataFrame, min_similarity: float, tile_patterns: int
) -> DataFrame:
    """Return ``(id, family_id)`` for patterns that share an LSH bucket with a similar pattern.

    Comparing against each bucket's pivot (its lowest-id pattern) resolves most patterns. Only buckets
    that still contain multiple families need pairwise verification.
    """
    pivot_families = connected_components(
        _link_to_bucket_pivots(buckets, min_similarity)
    ).toDF("id", "family_id")
    labeled = buckets.join(pivot_families, "id", "left").withColumn(
        "family_id", coalesce("family_id", "id")
    )
    tiles = _build_unresolved_tiles(labeled, tile_patterns).groupBy(
        "bucket", "left", "right"
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, min_similarity), "id string, other string"
    )
    return connected_components(pivot_families.union(tile_edges)).toDF(
        "id", "family_id"
    )


def _build_lsh_buckets(patterns: DataFrame) -> DataFrame:
    """Return ``(id, words, bucket)`` per pattern and MinHash band, skipping patterns without words."""
    minhash_template = "array_min(transform(words, word -> xxhash64(word, band, {})))"
    return (
        patterns.selectExpr(
            "id", r"array_distinct(regexp_extract_all(pattern, r'\p{L}+', 0)) AS words"
        )
        .selectExpr("id", "transform(words, word -> xxhash64(word)) AS words")
        .selectExpr(
            "*",
            f"explode(IF(size(words) > 0, sequence(1, {_NUM_BANDS}), NULL)) AS band",
        )
        .selectExpr(
            "id",
            "words",
            f"xxhash64({minhash_template.format(1)}, {minhash_template.format(2)}) AS bucket",
        )
    )


def _link_to_bucket_pivots(buckets: DataFrame, min_similarity: float) -> DataFrame:
    with_pivot = with_group_aggregates(
        buckets, ["bucket"], expr("min(struct(id, words)) first"), spread_by="id"
    )
    jaccard = expr(
        "size(array_intersect(words, first.words)) / size(array_union(words, first.words))"
    )
    return (
        with_pivot.filter(jaccard >= min_similarity)
        .select("id", col("first.id").alias("other"))
        .distinct()
    )


def _build_unresolved_tiles(labeled: DataFrame, block_size: int) -> DataFrame:
    """Split multi-family buckets into blocks and replicate each ``block`` to its ``(left, right)`` tiles.

    Blocks of a bucket's largest family are numbered last and are not compared with each other. All
    other block pairs are compared.
    """
    family_sizes = labeled.groupBy("bucket", "family_id").agg(count("*").alias("size"))
    block_counts = family_sizes.groupBy("bucket").agg(
        expr("max(struct(size, family_id)).family_id AS largest"),
        expr(f"ceil((sum(size) - max(size)) / {block_size:d}) AS left_blocks"),
        expr(f"ceil(max(size) / {block_size:d}) AS right_blocks"),
    )
    unresolved = salted_lookup(
        labeled,
        block_counts.filter("left_blocks > 0"),
        ["bucket"],
        spread_by="id",
        how="inner",
    )
    block_sql = "IF(family_id = largest, left_blocks + pmod(hash(id), right_blocks), pmod(hash(id), left_blocks))"
    max_peer_sql = "left_blocks + IF(family_id = largest, 0, right_blocks) - 1"
    replicated = unresolved.selectExpr(
        "bucket",
        "id",
        "family_id",
        "words",
        f"{block_sql} AS block",
        f"explode(sequence(0, {max_peer_sql})) AS meets",
    )
    return replicated.withColumns(
        {"left": least("block", "meets"), "right": greatest("block", "meets")}
    )


def _verify_tile(tile: pa.Table, min_similarity: float) -> pa.Table:
    """Return a spanning forest of the similarity edges between the tile's left and right blocks.

    The result always has fewer rows than the tile.
    """
    ids = tile["id"].to_pylist()
    words = [set(word_hashes) for word_hashes in tile["words"].to_pylist()]
    labels = (
        tile["family_id"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    block_ids = tile["block"].to_numpy()

    edges = []
    is_candidate = block_ids == tile["right"][0].as_py()
    for i in np.flatnonzero(block_ids == tile["left"][0].as_py()).tolist():
        is_candidate[i] = False
        for j in np.flatnonzero(is_candidate & (labels != labels[i])).tolist():
            overlap = len(words[i] & words[j])
            if (
                overlap / (len(words[i]) + len(words[j]) - overlap) >= min_similarity
                and labels[j] != labels[i]
            ):
                labels[labels == labels[j]] = labels[i]
                edges.append({"id": ids[i], "other": ids[j]})
    return pa.Table.from_pylist(
        edges, pa.schema({"id": pa.string(), "other": pa.string()})
    )
