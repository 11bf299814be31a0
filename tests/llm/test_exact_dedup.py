"""Tests that block-based exact deduplication groups texts if and only if they are equal. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from leadflow.llm import exact_dedup
from tests.llm.corpus import make_docs_df, sort_rows, with_edge_case_rows


def group_by_text(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        groups[re.sub(r"[ \t-\r]+", " ", text)].append((doc_id, text))
    return {
        text: sorted(group, key=lambda row: (row[0] is None, row[0]))
        for text, group in groups.items()
    }


@pytest.mark.parametrize(
    "block_bytes, long_text",
    [(3, "ab" * 40), (exact_dedup.BLOCK_BYTES, "long \xe9 " * 9000)],
    ids=["tiny", "usual"],
)
def test_duplicate_groups_match_direct_text_comparison(spark, block_bytes, long_text):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "abc", " ", "\t\n", "\xa0"], k=rng.randint(0, 5)))
        for _ in range(200)
    ]
    texts += [
        "x" * (block_bytes * n_blocks + extra_bytes)
        for n_blocks in range(5)
        for extra_bytes in (0, 1)
    ]
    rows = with_edge_case_rows(
        [long_text, long_text, long_text + "!", long_text[:-1] + "!", *texts]
    )
    rows += [(900, "tied  ids"), (900, "tied ids"), (None, "tied\nids"), (1, None)]

    result = exact_dedup.find_duplicates(
        make_docs_df(spark, rows), block_bytes
    ).collect()
    groups = group_by_text(rows)
    row_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (
            row[0],
            group[0][0],
            len(group),
            hashlib.sha256(text.encode()).hexdigest(),
            row_counts[row],
        )
        for text, group in groups.items()
        for row in group
    ]
    assert sort_rows(
        (r.doc_id, r.keep_id, r.group_size, r.text_sha256, r.n_rows) for r in result
    ) == sort_rows(expected)
    assert Counter(row.doc_id for row in result if row.kept) == Counter(
        group[0][0] for group in groups.values()
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    rows = with_edge_case_rows(["same text", "same \n text", "Same text", " same text"])
    docs = make_docs_df(spark, rows)
    deduplicated = exact_dedup.drop_duplicates(docs)
    result = deduplicated.collect()
    assert deduplicated.columns == docs.columns and set(result) <= set(docs.collect())
    assert Counter(row.doc_id for row in result) == Counter(
        group[0][0] for group in group_by_text(rows).values()
    )


@pytest.mark.parametrize("routes", [1, 3, 2**40])
def test_assign_value_ids_handles_hash_collisions_and_skew(
    spark, unmerged_shuffles, configure, routes
):
    configure("spark.sql.shuffle.partitions", "9")
    df = spark.range(1800).selectExpr(
        "id AS place", "binary(string(IF(id % 3 = 0, 0, id % 40))) AS value"
    )
    with_ids = exact_dedup.assign_value_ids(df, pmod(xxhash64("value"), lit(routes)))
    result = with_ids.withColumn("task", spark_partition_id()).collect()
    value_id_pairs = {
        (0 if row.place % 3 == 0 else row.place % 40, row.name) for row in result
    }
    assert (
        len(result) == 1800
        and len(value_id_pairs)
        == len({value_id for _, value_id in value_id_pairs})
        == 40
    )
    assert max(Counter(row.task for row in result).values()) < 1800 / 5
