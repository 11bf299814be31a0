"""Shared helpers for reading, identifying, filtering and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from leadflow.operators.lookups import broadcast_if_small
from leadflow.operators.skew import with_group_aggregates
from leadflow.session import materialize

# Composite key identifying a document across shuffles. The version only distinguishes texts that share an ID.
DOCUMENT_KEY = ("doc_id", "version")


def clean_text(docs_df: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(docs_df["text"], lit("")))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text`` for each row."""
    return docs_df.select("doc_id", clean_text(docs_df).alias("text"))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and the cleaned ``text`` for each row."""
    return docs_df.select(
        "doc_id",
        _version_hash(docs_df).alias("version"),
        clean_text(docs_df).alias("text"),
    )


def document_join_condition(docs_df: DataFrame, keys_df: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to ``keys_df`` on ``DOCUMENT_KEY``."""
    return docs_df["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        _version_hash(docs_df) == keys_df["version"]
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``DOCUMENT_KEY``, preserving all columns."""
    keys_df = broadcast_if_small(excluded_df.select(*DOCUMENT_KEY))
    return docs_df.join(keys_df, document_join_condition(docs_df, keys_df), "left_anti")


def with_canonical_ids(members_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Replace the ``group_columns`` of distinct documents with ``keep_id``, ``group_size`` and ``kept``.

    Each group keeps the document with the smallest ID, breaking ties by smallest version. Groups may be any size.
    """
    ranked_df = materialize(members_df).withColumn(
        "rank", struct(isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    )
    grouped_df = with_group_aggregates(
        ranked_df,
        group_columns,
        F.min("rank").alias("keeper"),
        count("*").alias("group_size"),
        spread_by="rank",
    )
    other_columns = [name for name in members_df.columns if name not in group_columns]
    return grouped_df.selectExpr(
        *other_columns,
        "keeper.doc_id AS keep_id",
        "group_size",
        "rank <=> keeper AS kept",
    )


def _version_hash(docs_df: DataFrame) -> Column:
    return xxhash64(coalesce(docs_df["text"], lit("")))
