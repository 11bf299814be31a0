"""Detect and remove benchmark contamination in training text, using only built-in functions.

The benchmark's word n-grams (windows) are broadcast as a hash set. Each document n-gram is hashed and
looked up map-side, and matches are verified word by word to rule out hash collisions. Only matches,
plus one row per document, are shuffled. A benchmark too large to broadcast falls back to a sort-merge
join, with the same result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from leadflow.functions.evaluation import bind, evaluate_once
from leadflow.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    document_join_condition,
    clean_text,
    exclude_documents,
)
from leadflow.operators.lookups import broadcast_if_small
from leadflow.session import materialize

# Non-alphanumeric ASCII characters separate words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's distinct n-grams as ``(hash, window, items)`` rows, and their distinct lengths in words."""

    windows: DataFrame
    lengths: tuple[int, ...]


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def index_benchmark(
    benchmark_df: DataFrame, size: int = 10, max_broadcast_bytes: int = 256 << 20
) -> BenchmarkIndex:
    """Index the n-grams of ``size`` words in ``(item_id, text)`` rows. A shorter item becomes a single n-gram.

    Items without words are skipped. Rows with the same ID, including null, are treated as one item.
    """
    items_df = benchmark_df.select(
        "item_id",
        evaluate_once(tokenize_words(clean_text(benchmark_df))).alias("words"),
    ).filter(F.size("words") > 0)
    starts_df = items_df.withColumn(
        "start", explode(sequence(lit(0), greatest(F.size("words") - size, lit(0))))
    )
    windows_df = materialize(
        starts_df.groupBy(F.slice("words", col("start") + 1, size).alias("window"))
        .agg(collect_set(struct("item_id")).alias("items"))
        .withColumn("hash", xxhash64("window"))
    )
    row_bytes = (
        64
        + 16 * F.size("window")
        + octet_length(array_join("window", ""))
        + 32 * F.size("items")
    )
    bytes_by_length = dict(
        windows_df.groupBy(F.size("window")).agg(F.sum(row_bytes)).collect()
    )
    can_broadcast = sum(bytes_by_length.values()) <= max_broadcast_bytes
    return BenchmarkIndex(
        broadcast(windows_df) if can_broadcast else windows_df.hint("merge"),
        tuple(sorted(bytes_by_length)) or (size,),
    )


def find_contamination(docs_df: DataFrame, benchmark: BenchmarkIndex) -> DataFrame:
    """Return ``(doc_id, version, n_words, n_hit, item_ids, spans)`` for each document.

    ``spans`` are the maximal ``(start, end)`` word ranges covered by matching n-grams (zero-based, end
    exclusive), and ``n_hit`` is the number of words they cover. ``item_ids`` are the sorted IDs of the
    matched benchmark items. Rows with the same ID and text are deduplicated into one document.
    Null or empty text has no words.
    """
    candidates_df = _build_candidate_windows(docs_df, benchmark.lengths)
    windows_df = benchmark.windows
    is_match = (candidates_df["hash"] == windows_df["hash"]) & (
        candidates_df["candidate"] == windows_df["window"]
    )
    # Keep each document's first candidate even if unmatched, to preserve its word count.
    matches_df = candidates_df.join(windows_df, is_match, "left").filter(
        isnotnull("items") | (col("start") == 0)
    )
    match_span = struct("start", (col("start") + F.size("window")).alias("end"))
    doc_matches_df = matches_df.groupBy(*DOCUMENT_KEY, "n_words").agg(
        collect_set(when(isnotnull("items"), match_span)).alias("hits"),
        collect_set("items").alias("items"),
    )
    covered_positions = flatten(
        transform("hits", lambda span: sequence(span["start"], span["end"] - 1))
    )
    return doc_matches_df.withColumn(
        "covered", evaluate_once(sort_array(array_distinct(covered_positions)))
    ).select(
        *DOCUMENT_KEY,
        col("n_words").cast("long"),
        F.size("covered").cast("long").alias("n_hit"),
        sort_array(array_distinct(flatten("items")["item_id"])).alias("item_ids"),
        _positions_to_spans(col("covered")).alias("spans"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: BenchmarkIndex, max_share: float = 0.0
) -> DataFrame:
    """Drop rows whose fraction of contaminated words exceeds ``max_share``, preserving all columns."""
    return exclude_documents(
        docs_df,
        find_contamination(docs_df, benchmark).filter(
            col("n_hit") > max_share * col("n_words")
        ),
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark: BenchmarkIndex
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, preserving all rows and columns.

    Rows without a match, including those with null text, are unchanged. Columns derived from the text are not updated.
    """
    spans_df = broadcast_if_small(
        find_contamination(docs_df, benchmark)
        .filter("n_hit > 0")
        .select(*DOCUMENT_KEY, "spans")
    )
    # Element 0 is the text before the first word, and element n is word n with its trailing separators.
    text_parts = split(
        concat(lit(" "), clean_text(docs_df)),
        f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])",
    )

    def remove_spans(parts: Column) -> Column:
        slice_starts = array_prepend(
            transform(spans_df["spans"]["end"], lambda end: end + 2), 1
        )
        slice_ends = array_append(
            transform(spans_df["spans"]["start"], lambda start: start + 1),
            F.size(parts),
        )
        clean_slices = zip_with(
            slice_starts,
            slice_ends,
            lambda first, last: F.slice(parts, first, last - first + 1),
        )
        return substr(array_join(flatten(clean_slices), ""), lit(2))

    text = when(spans_df["spans"].isNull(), docs_df["text"]).otherwise(
        bind(text_parts, remove_spans)
    )
    row = struct(docs_df["*"]).withField("text", text)
    return docs_df.join(
        spans_df, document_join_condition(docs_df, spans_df), "left"
    ).select(inline(array(row)))


def _build_candidate_windows(docs_df: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Return one row per start position and n-gram length. Codegen evaluates ``candidate`` only on a hash match."""
    words_df = select_keyed_texts(docs_df).select(
        inline(array(struct(*DOCUMENT_KEY, tokenize_words(col("text")).alias("words"))))
    )
    last_start = greatest(F.size("words") - lengths[0], lit(0))
    starts_df = words_df.withColumn("start", explode(sequence(lit(0), last_start)))
    words = [get("words", col("start") + offset) for offset in range(lengths[-1])]
    hashes = [
        struct(lit(length).alias("length"), xxhash64(*words[:length]).alias("hash"))
        for length in lengths
    ]
    return starts_df.select("*", inline(array(*hashes))).select(
        *DOCUMENT_KEY,
        F.size("words").alias("n_words"),
        "start",
        "hash",
        F.slice("words", col("start") + 1, "length").alias("candidate"),
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous ``(start, end)`` spans, with ``end`` exclusive."""
    starts = F.filter(
        positions, lambda value, index: ~get(positions, index - 1).eqNullSafe(value - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda value, index: ~get(positions, index + 1).eqNullSafe(value + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
