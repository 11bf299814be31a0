"""Exact deduplication by hierarchical block IDs, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer ID.
Adjacent IDs are then paired and the pairs assigned IDs in the same way, level by level, until each text
is reduced to one ID. Two texts are equal if and only if they finish at the same level with the same ID.

Hashes only determine partitioning and sort order; equality is always checked on the bytes, so a hash
collision cannot merge two texts. The text is shuffled once, and each further level has at most half the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from leadflow.functions.evaluation import evaluate_once
from leadflow.llm.batches import extend_schema
from leadflow.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    document_join_condition,
    with_canonical_ids,
    exclude_documents,
)
from leadflow.operators.lookups import broadcast_if_small
from leadflow.session import materialize

BLOCK_BYTES = 1024


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents by normalized text and mark the smallest ID in each group as kept.

    Returns ``doc_id, version, text_sha256, n_rows, keep_id, group_size, kept``. Rows with the same ID
    and text count as one document, listed once with the row count in ``n_rows``. Exactly one document
    per group is kept, even if IDs tie. Null and empty texts form one group. The digest of the normalized
    text is only for comparison across runs and does not affect grouping.
    """
    content_ids = _compute_content_ids(_split_into_blocks(docs, block_bytes))
    return with_canonical_ids(
        content_ids.select("document.*", "level", "name"), ["level", "name"]
    )


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by normalized text, keeping the full row with the smallest ID.

    Ties between rows with the same ID and text are broken by a hash of all columns.
    """
    duplicates = materialize(
        find_duplicates(docs, block_bytes)
        .filter("NOT kept OR n_rows > 1")
        .select(*DOCUMENT_KEY, "kept")
    )
    unique_docs = exclude_documents(docs, duplicates)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    keys = broadcast_if_small(duplicates.filter("kept").select(*DOCUMENT_KEY))
    row = struct(docs["*"])
    tied_rows = docs.join(keys, document_join_condition(docs, keys)).groupBy(
        *(keys[name] for name in DOCUMENT_KEY)
    )
    return unique_docs.union(
        tied_rows.agg(min_by(row, xxhash64(to_json(row))).alias("row")).select("row.*")
    )


def assign_value_ids(df: DataFrame, partition_key: Column | None = None) -> DataFrame:
    """Replace the binary ``value`` column with ``name``, an integer ID unique to each distinct value.

    The ``place`` column identifies the value's source. Rows are range-partitioned by ``partition_key``,
    which can be any function of the value, and salted with ``place`` to handle skew: a value in a third
    of the rows is spread over a third of the tasks. Each task assigns local IDs. Only values with a
    partition's first or last key can occur in another partition, so only those few IDs are reconciled.
    """
    partitioned = (
        df.withColumn(
            "route", xxhash64("value") if partition_key is None else partition_key
        )
        .repartitionByRange("route", xxhash64("place"))
        .sortWithinPartitions("route", "value")
    )
    schema = extend_schema(df.select("place"), "name long, edge binary")
    ranked = materialize(partitioned.mapInArrow(_rank_sorted_range, schema))
    # At most two boundary rows per partition, unless partition keys collide.
    boundary_rows = ranked.filter("edge IS NOT NULL")
    id_mapping = broadcast(
        boundary_rows.select(
            "name", F.min("name").over(Window.partitionBy("edge")).alias("common")
        )
    )
    joined = ranked.filter("edge IS NULL").join(id_mapping, "name", "left")
    return joined.select("place", coalesce("common", "name").alias("name"))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each normalized text into fixed-size blocks. An empty text produces one empty block."""
    normalized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY,
        evaluate_once(normalize_whitespace(col("text")).cast("binary")).alias("data"),
    )
    last_index = expr(f"greatest(length(data) - 1, 0) DIV {block_bytes}").cast("int")
    metadata = struct(
        struct(*DOCUMENT_KEY, sha2("data", 256).alias("text_sha256")).alias("document"),
        last_index.alias("last"),
    )
    positions = normalized.select("data", inline(array(metadata))).withColumn(
        "position", explode(sequence(lit(0), "last"))
    )
    return positions.select(
        struct("document", "last", "position").alias("place"),
        substring("data", col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Return ``(document, level, name)`` with each document's final ID and the level that assigned it."""
    block_counts = assign_value_ids(blocks).groupBy("place", "name").count()
    block_ids = materialize(
        block_counts.select("place.*", "name", "count")
        .withColumn("document", col("document").withField("n_rows", col("count")))
        .drop("count")
    )
    max_level = (block_ids.agg(F.max("last")).first()[0] or 0).bit_length()
    level_results = []
    for level in range(max_level + 1):
        if level:
            block_ids = assign_value_ids(
                _pair_adjacent_ids(block_ids.filter("last > 0"))
            ).select("place.*", "name")
        level_results.append(
            block_ids.filter("last = 0").select(
                "document", lit(level).alias("level"), "name"
            )
        )
    return reduce(DataFrame.unionByName, level_results)


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level's values by pairing each ID at an even position with the following ID, if any."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_cols = [
        shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    pairs = block_ids.groupBy("document", *parent_cols).agg(
        concat_ws(",", left, right).cast("binary").alias("value")
    )
    return pairs.select(struct("document", "last", "position").alias("place"), "value")


def _rank_sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign IDs within a sorted partition, adding an ``edge`` row for each value with its first or last key."""
    last_id = TaskContext.get().partitionId() << 32
    last_value, boundary_rows = None, []
    for batch in batches:
        values, keys = batch["value"], batch["route"].to_numpy()
        changes = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(values[0].as_py() != last_value, changes)
        ids = last_id + np.cumsum(is_new)
        last_id, last_value = ids[-1], values[-1].as_py()

        boundary_keys = (
            boundary_rows[0]["route"] if boundary_rows else keys[0],
            keys[-1],
        )
        boundary_rows = [
            row for row in boundary_rows if row["route"] in boundary_keys
        ] + [
            {"route": keys[i], "name": ids[i], "edge": values[i].as_py()}
            for i in np.flatnonzero(is_new & np.isin(keys, boundary_keys))
        ]
        ranked = pa.record_batch(
            {
                "place": batch["place"],
                "name": ids,
                "edge": pa.nulls(len(ids), values.type),
            }
        )
        yield ranked
    if boundary_rows:
        yield pa.RecordBatch.from_pylist(boundary_rows, ranked.schema)
