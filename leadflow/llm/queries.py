"""Queries that run the operators on a corpus directory, each called as ``query(spark, data_dir)``.

The directory holds ``documents (doc_id, text, lang)``, ``labels (doc_id, toxic)`` and ``benchmark
(item_id, text)`` as ``<name>.parquet``. Results have one flat row per document, with digests in place
of long values, so that runs can be compared. The SQL constants are the equivalent DuckDB queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from leadflow.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    near_dedup,
    pii,
    token_counts,
    toxicity,
)
from leadflow.llm.pii_labelers import PII_KINDS
from leadflow.llm.vocabulary import Vocabulary

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
ahead AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM split)
),
windows AS (SELECT id, words FROM ahead WHERE is_item AND len(words) = least(n_words, 10)),
probes AS (
    SELECT id, place, words[:size] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS size FROM windows) ON size <= len(words) WHERE NOT is_item
),
hits AS (
    SELECT probes.id, windows.id::VARCHAR AS item, unnest(range(place, place + len(words))) AS place
    FROM probes JOIN windows USING (words)
),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family of each document, or ``unknown``."""
    docs = table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.fit(docs)).withColumn(
        "families", array_join("families", ",")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(table(spark, data_dir, "documents"), Vocabulary.load())


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = False
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, plus ``token_ids`` if ``with_ids`` is set.

    The token ids are hashed in their packed binary form.
    """
    id_cols = ["token_ids"] if with_ids else []
    return bpe.encode(
        docs, vocabulary, forms=["packed_ids", "decoded", *id_cols]
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *id_cols,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    duplicate_groups = exact_dedup.find_duplicates(table(spark, data_dir, "documents"))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from 0 (harmless) to 2 (severe)."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score(
        docs, toxicity.fit_on_flags(docs, table(spark, data_dir, "labels"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its canonical (smallest) document id."""
    clusters = near_dedup.find_near_duplicates(table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def tokens_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, broken down by headline and paragraphs."""

    def sum_sections(metric: str, field: str) -> Column:
        return expr(
            f"aggregate(filter(sections, s -> s.field = '{field}'), 0L, (n, s) -> n + bigint(s.{metric}))"
        )

    return token_counts.count_tokens(
        table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        "n_tokens",
        sum_sections("n_tokens", "headline").alias("headline_tokens"),
        sum_sections("n_tokens", "paragraph").alias("paragraph_tokens"),
        sum_sections("n_crossing", "headline").alias("tokens_crossing_headline"),
        _array_size("sections").alias("n_sections"),
        concat_ws(
            ",", col("sections.n_tokens").cast("array<long>").cast("array<string>")
        ).alias("section_tokens"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = table(spark, data_dir, "documents")
    rule_based_kinds = [kind.name for kind in PII_KINDS if kind.rule]
    return pii.find_pii_spans(docs, pii.fit(docs)).select(
        "doc_id",
        *(
            _array_size(expr(f"filter(spans, span -> span.kind = '{name}')")).alias(
                f"n_{name}"
            )
            for name in rule_based_kinds
        ),
        sha2(format_spans(F.filter("spans", lambda span: span.by_rule)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching items."""
    benchmark = decontamination.index_benchmark(table(spark, data_dir, "benchmark"))
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third of the corpus from training."""
    docs = table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    predicted_lang = col("likeliest").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "score", "rejected"
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
